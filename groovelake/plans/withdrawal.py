"""Take faulty track deliveries back out of all tables.

The corrected tables are written to a folder of their own, and the tables they
start from stay as they are. A rerun, also after a stop part-way, therefore
gives the same tables; readers change over once `withdraw` has returned.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groovelake.operators import gold, versions
from groovelake.operators.joins import join_dimension
from groovelake.operators.versions import TRACK_LATEST_VERSION_SQL
from groovelake.sources.feeds import read_table, write_table


def last_delivered(files: DataFrame, entity: str = "tracks") -> list[int]:
    """The id of the file of `entity` delivered last; empty when there is none."""
    last = files.where(F.col("entity") == entity).agg(F.max(F.struct("delivered_at", "file_id")).alias("f")).first().f
    return [] if last is None else [last.file_id]


def withdraw(spark: SparkSession, tables_dir: str, files: DataFrame, withdrawn: list[int], out_dir: str) -> DataFrame:
    """Write all tables as if the files `withdrawn` had never been delivered.

    `tables_dir` holds `silver_tracks`, `rejected_tracks` and
    `current_tracks`; `out_dir` receives these three and the gold summaries.
    Only tracks with a record in a withdrawn file are looked up again in the
    silver table; the rest of the catalogue is copied.

    Returns one row per track whose current record came from a withdrawn file:
    `change` is 'reverted' when another file holds a valid record, which then
    stands, and 'removed' otherwise.
    """
    def stored(name: str) -> DataFrame:
        return read_table(spark, os.path.join(tables_dir, name))

    def corrected(name: str) -> DataFrame:
        return read_table(spark, os.path.join(out_dir, name))

    faulty = F.col("file_id").isin(withdrawn)
    for name in ("silver_tracks", "rejected_tracks"):
        write_table(stored(name).where(~faulty), os.path.join(out_dir, name))

    write_table(stored("silver_tracks").where(faulty).select("id").distinct(), os.path.join(out_dir, "affected_tracks"))
    affected = corrected("affected_tracks")
    remaining = join_dimension(corrected("silver_tracks"), affected, "id", "left_semi")
    again = versions.latest_version(remaining, files.where(~faulty))
    current = stored("current_tracks")
    untouched = join_dimension(current, affected, "id", "left_anti")
    write_table(untouched.unionByName(again), os.path.join(out_dir, "current_tracks"))

    base = gold.gold_base(corrected("silver_tracks"))
    for name, summarize in gold.GOLD_TABLES.items():
        write_table(summarize(base), os.path.join(out_dir, name))

    before = current.where(faulty).select("id", F.col("popularity").alias("withdrawn_popularity"))
    now = join_dimension(corrected("current_tracks"), affected, "id", "left_semi").select(
        "id", F.col("file_id").alias("restored_file_id"), F.col("line_no").alias("restored_line_no"),
        F.col("popularity").alias("restored_popularity"))
    change = F.when(F.col("restored_file_id").isNull(), "removed").otherwise("reverted")
    return before.join(now, "id", "left").select(
        "id", change.alias("change"), "withdrawn_popularity", "restored_file_id", "restored_line_no",
        "restored_popularity")


# ------------------------------------------------------- reference SQL ----

_WITHDRAWN = """(SELECT file_id FROM feed_files WHERE entity = 'tracks'
                 ORDER BY delivered_at DESC, file_id DESC LIMIT 1)"""
_REMAINING = TRACK_LATEST_VERSION_SQL.replace(
    "JOIN feed_files f", f"JOIN (SELECT * FROM feed_files WHERE file_id NOT IN {_WITHDRAWN}) f")

WITHDRAW_DELIVERY_SQL = f"""
SELECT o.id, CASE WHEN n.id IS NULL THEN 'removed' ELSE 'reverted' END AS change,
       o.popularity AS withdrawn_popularity, n.file_id AS restored_file_id,
       n.line_no AS restored_line_no, n.popularity AS restored_popularity
FROM ({TRACK_LATEST_VERSION_SQL}) o LEFT JOIN ({_REMAINING}) n ON n.id = o.id
WHERE o.file_id IN {_WITHDRAWN}
"""
