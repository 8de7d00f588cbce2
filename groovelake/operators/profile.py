"""Profiles of delivered text columns, taken before any rule is applied."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groovelake.sources.feeds import ARTIST_COLUMNS, TRACK_COLUMNS


def column_profile(table: DataFrame, name: str, columns: list[str]) -> DataFrame:
    """One row per text column: how full, how varied and how long its values are.

    Values are counted once per column before anything else, so a value that
    prevails is reduced inside each task and never gathers in one. Text compares
    exactly; an empty string is a value. Equally frequent values rank in
    code-point order. Columns of an empty table get a row of zeros and nulls.
    """
    cells = table.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])).alias("c")).select("c.*")
    counted = cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    value, n = F.col("value"), F.col("n")
    found = counted.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(value.isNull(), n)).alias("null_values"),
        F.sum(F.when(value == "", n)).alias("empty_values"),
        F.count("value").alias("distinct_values"),
        F.min(F.when(value.isNotNull(), F.struct((-n).alias("rank"), "value"))).alias("top"),
        F.min(F.length("value")).alias("min_length"), F.max(F.length("value")).alias("max_length"))
    listed = table.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, columns))).alias("column_name"))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    return listed.join(found, "column_name", "left").select(
        F.lit(name).alias("table_name"), "column_name",
        *[count(F.col(c)).alias(c) for c in ("rows", "null_values", "empty_values", "distinct_values")],
        F.col("top.value").alias("top_value"), count(-F.col("top.rank")).alias("top_count"), "min_length", "max_length")


def _profile_sql(table: str, column: str) -> str:
    counted = f'SELECT "{column}" AS v, count(*) AS n FROM {table} WHERE "{column}" IS NOT NULL GROUP BY 1'
    top = f"FROM ({counted}) ORDER BY n DESC, v LIMIT 1"
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS rows,
       count(*) - count("{column}") AS null_values, count(*) FILTER ("{column}" = '') AS empty_values,
       count(DISTINCT "{column}") AS distinct_values, (SELECT v {top}) AS top_value,
       coalesce((SELECT n {top}), 0) AS top_count,
       min(length("{column}"))::INT AS min_length, max(length("{column}"))::INT AS max_length
FROM {table}"""


RAW_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    [_profile_sql("track_feed", c) for c in TRACK_COLUMNS] + [_profile_sql("artist_feed", c) for c in ARTIST_COLUMNS])
