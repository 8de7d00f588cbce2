"""Changes in how a delivery's values are distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from groovelake.operators.joins import join_dimension
from groovelake.operators.validate import AUDIO_FEATURES, SILVER_TRACKS_SQL
from groovelake.session import materialize

# Records that one task compares, on average, and lines of a file that stay together.
TASK_RECORDS, BLOCK_LINES = 1 << 16, 1 << 14


def running_counts(counts: DataFrame, group: list[str], value: str, measures: list[str], tasks: int) -> DataFrame:
    """Add `up_to_<measure>` and `all_<measure>`: sums over the group's rows at
    or below this row's `value`, and over the whole group.

    Rows are range-partitioned over `tasks` and summed within their partition;
    what lies before a partition comes from one row per partition and group. No
    task has to hold a whole group.
    """
    parts = materialize(counts.repartitionByRange(tasks, *group, value).withColumn("part", F.spark_partition_id()), "ranges")
    inside = Window.partitionBy("part", *group).orderBy(value)
    across = Window.partitionBy(*group)
    earlier = across.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = parts.groupBy("part", *group).agg(*[F.sum(m).alias(m) for m in measures]).select(
        "part", *group, *[F.coalesce(F.sum(m).over(earlier), F.lit(0)).alias(f"before_{m}") for m in measures],
        *[F.sum(m).over(across).alias(f"all_{m}") for m in measures])
    summed = parts.repartition(tasks, "part", *group).withColumns({f"up_to_{m}": F.sum(m).over(inside) for m in measures})
    return (join_dimension(summed, sums, ["part", *group])
            .withColumns({f"up_to_{m}": F.col(f"up_to_{m}") + F.col(f"before_{m}") for m in measures})
            .drop("part", *[f"before_{m}" for m in measures]))


def delivery_feature_drift(silver: DataFrame, files: DataFrame, features: list[str] = AUDIO_FEATURES) -> DataFrame:
    """Compare each delivery's audio features with those of the delivery before.

    Deliveries are the files of the manifest that hold a valid record, in order
    of their snapshot time, then file_id. One row per delivery and feature:
    file_id, feature, previous_file_id, sample_size (values other than NULL and
    NaN), ks_statistic, the largest difference between the two deliveries'
    shares of values at or below any x. It is NULL when one of them has none.
    """
    known = files.select("file_id", "extracted_at")
    order = Window.orderBy("extracted_at", "file_id")  # one row per file
    deliveries = materialize(
        known.join(silver.groupBy("file_id").agg(F.count(F.lit(1)).alias("records")), "file_id")
        .withColumns({"previous_file_id": F.lag("file_id").over(order), "next_file_id": F.lead("file_id").over(order)}), "deliveries")
    tasks = 1 + (deliveries.agg(F.sum("records")).first()[0] or 0) // TASK_RECORDS
    # Blocks of lines are dealt out once. Loads of the same line share a block, so each task
    # drops repeated ones and counts the values of its blocks by itself.
    block = ["file_id", "next_file_id", "block"]
    records = (join_dimension(silver.select("file_id", "line_no", *features), deliveries.select("file_id", "next_file_id"), "file_id")
               .withColumn("block", F.expr(f"line_no div {BLOCK_LINES}")).repartition(tasks, *block).dropDuplicates([*block, "line_no"]))
    # Unlike unpivot, explode keeps the dealing.
    each = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features]))
    values = materialize(
        records.select(*block, each.alias("each")).select(*block, "each.*").where("value is not null and not isnan(value)")
        .groupBy(*block, "feature", "value").agg(F.count(F.lit(1)).alias("n")), "values")
    # Every value counts for its own delivery and for the comparison of the next one.
    sides = F.array(F.struct("file_id", F.col("n").alias("now"), F.lit(0).cast("long").alias("earlier")),
                    F.struct(F.col("next_file_id").alias("file_id"), F.lit(0).cast("long").alias("now"), F.col("n").alias("earlier")))
    compared = (values.select("feature", "value", F.explode(sides).alias("side")).select("feature", "value", "side.*")
                .where("file_id is not null"))
    shares = running_counts(compared, ["file_id", "feature"], "value", ["now", "earlier"], tasks)
    apart = F.abs(F.try_divide("up_to_now", "all_now") - F.try_divide("up_to_earlier", "all_earlier"))
    found = shares.groupBy("file_id", "feature").agg(F.max("all_now").alias("sample_size"), F.max(apart).alias("ks_statistic"))
    rows = deliveries.select("file_id", "previous_file_id", F.explode(F.array(*map(F.lit, features))).alias("feature"))
    return rows.join(found, ["file_id", "feature"], "left").select(
        "file_id", "feature", "previous_file_id", F.coalesce("sample_size", F.lit(0)).alias("sample_size"), "ks_statistic")


# ------------------------------------------------------- reference SQL ----

DELIVERY_FEATURE_DRIFT_SQL = f"""
WITH records AS (
  SELECT DISTINCT ON (s.file_id, s.line_no) s.*, f.extracted_at
  FROM ({SILVER_TRACKS_SQL}) s JOIN feed_files f USING (file_id)),
deliveries AS (
  SELECT file_id, lag(file_id) OVER (ORDER BY extracted_at, file_id) AS previous_file_id
  FROM (SELECT DISTINCT file_id, extracted_at FROM records)),
features AS (SELECT unnest({AUDIO_FEATURES}) AS feature),
sample AS (
  {" UNION ALL ".join(f"SELECT file_id, '{c}' AS feature, {c} AS v FROM records WHERE NOT isnan({c})" for c in AUDIO_FEATURES)}),
compared AS (
  SELECT d.file_id, s.feature, s.v, count(*) FILTER (s.file_id = d.file_id) AS a, count(*) FILTER (s.file_id = d.previous_file_id) AS b
  FROM deliveries d JOIN sample s ON s.file_id = d.file_id OR s.file_id = d.previous_file_id GROUP BY ALL),
shares AS (
  SELECT file_id, feature, sum(a) OVER up_to AS a, sum(b) OVER up_to AS b, sum(a) OVER g AS all_a, sum(b) OVER g AS all_b
  FROM compared WINDOW g AS (PARTITION BY file_id, feature), up_to AS (PARTITION BY file_id, feature ORDER BY v))
SELECT d.file_id, f.feature, d.previous_file_id, CAST(coalesce(max(all_a), 0) AS BIGINT) AS sample_size,
       max(abs(s.a / all_a - s.b / all_b)) FILTER (all_a > 0 AND all_b > 0) AS ks_statistic
FROM deliveries d CROSS JOIN features f LEFT JOIN shares s USING (file_id, feature)
GROUP BY d.file_id, f.feature, d.previous_file_id
"""
