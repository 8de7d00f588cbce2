"""Versioned views of re-delivered records: current row, history, as-of.

A record's version is ordered by the snapshot time of its file
(`extracted_at` from the delivery manifest), then `file_id`, then `line_no`.
Arrival time plays no part, so a late file never overrides a newer snapshot
and the result does not depend on the order files are merged in.

Every "latest" or "first" pick is a `max`/`min` over a struct whose leading
fields are the version order. That is an ordinary hash aggregate with a
partial phase in every task, so a key with many versions is reduced before
the shuffle; no window has to hold all versions of a key in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from groovelake.operators.joins import join_dimension
from groovelake.operators.validate import (
    SILVER_ARTIST_COLUMNS, SILVER_ARTISTS_SQL, SILVER_TRACK_COLUMNS, SILVER_TRACKS_SQL)

VERSION_ORDER = ["extracted_at", "file_id", "line_no"]


def file_snapshots(files: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """`file_id` and `extracted_at` of each delivered file, optionally only
    the files snapshotted at or before `as_of`."""
    snaps = files.select("file_id", "extracted_at")
    if as_of is not None:
        snaps = snaps.where(F.col("extracted_at") <= F.lit(as_of))
    return snaps


def latest_version(silver: DataFrame, files: DataFrame, key: str = "id",
                   as_of: dt.datetime | None = None) -> DataFrame:
    """One row per key: the last valid record in version order, its file's
    `extracted_at`, and `versions`, the number of distinct files holding a
    valid record of the key. Records of files missing from the manifest (or
    snapshotted after `as_of`) take no part."""
    columns = silver.columns
    payload = [c for c in columns if c not in (key, "file_id", "line_no")]
    # Records are wide, so they are shuffled once: the last one of each key,
    # together with the distinct files that hold the key.
    latest = (join_dimension(silver, file_snapshots(files, as_of), "file_id").groupBy(key)
              .agg(F.max(F.struct(*VERSION_ORDER, *payload)).alias("v"),
                   F.size(F.collect_set("file_id")).cast("bigint").alias("versions")))
    return latest.select(key, *[F.col(f"v.{c}").alias(c) for c in columns if c != key],
                         F.col("v.extracted_at").alias("extracted_at"), "versions")


def history(silver: DataFrame, files: DataFrame, measures: list[str], key: str = "id") -> DataFrame:
    """Slowly changing history: one row per (key, file) with a valid record,
    represented by the file's last line, valid from the file's snapshot time
    until the next version's, NULL for the current row.

    The window is keyed by the record key; a key has at most one row per
    delivered file, so no window partition grows with the data.
    """
    per_file = (silver.groupBy(key, "file_id")
                .agg(F.max(F.struct("line_no", *measures)).alias("v"))
                .select(key, "file_id", "v.*"))
    versioned = join_dimension(per_file, file_snapshots(files), "file_id")
    order = Window.partitionBy(key).orderBy(*VERSION_ORDER)
    nxt = F.lead("extracted_at").over(order)
    return versioned.select(
        key, "file_id", F.col("extracted_at").alias("valid_from"), nxt.alias("valid_to"),
        *measures, F.lead(F.lit(1)).over(order).isNull().alias("is_current"))


def first_last_changes(silver: DataFrame, files: DataFrame, measure: str,
                       key: str = "id") -> DataFrame:
    """Per key delivered in two or more files: the measure of its first and
    latest valid record in version order, their difference and the number of
    files."""
    per_file = (silver.groupBy(key, "file_id")
                .agg(F.min(F.struct("line_no", measure)).alias("lo"),
                     F.max(F.struct("line_no", measure)).alias("hi")))
    versioned = join_dimension(per_file, file_snapshots(files), "file_id")
    agg = (versioned.groupBy(key)
           .agg(F.min(F.struct("extracted_at", "file_id", "lo")).alias("first"),
                F.max(F.struct("extracted_at", "file_id", "hi")).alias("last"),
                F.count(F.lit(1)).alias("files"))
           .where(F.col("files") >= 2))
    first = F.col(f"first.lo.{measure}")
    last = F.col(f"last.hi.{measure}")
    return agg.select(key, first.alias(f"first_{measure}"), last.alias(f"last_{measure}"),
                      (last - first).alias("delta"), "files")


def publication_history(silver: DataFrame, files: DataFrame, measures: list[str], key: str = "id") -> DataFrame:
    """Which record the current table showed for each key, and when.

    A file counts from its `delivered_at` on; files that arrive at the same
    moment arrive together. A record appears when it is later in version order
    than all that arrived before it, and stands until the next one appears. A
    late file overtaken by a newer snapshot therefore leaves no row. The window
    holds at most one row per delivery of a key.
    """
    per_file = (silver.groupBy(key, "file_id")
                .agg(F.max(F.struct("line_no", *measures)).alias("v"))
                .select(key, "file_id", "v.*"))
    arrived = join_dimension(per_file, files.select("file_id", "extracted_at", "delivered_at"), "file_id")
    best = arrived.groupBy(key, "delivered_at").agg(F.max(F.struct(*VERSION_ORDER, *measures)).alias("v"))
    order = Window.partitionBy(key).orderBy("delivered_at")
    earlier = F.max("v").over(order.rowsBetween(Window.unboundedPreceding, -1))
    shown = best.withColumn("earlier", earlier).where(F.col("earlier").isNull() | (F.col("v") > F.col("earlier")))
    return shown.select(key, F.col("delivered_at").alias("shown_from"),
                        F.lead("delivered_at").over(order).alias("shown_to"),
                        *[F.col(f"v.{c}").alias(c) for c in ("file_id", "line_no", *measures)])


def changes_since(silver: DataFrame, files: DataFrame, since: dt.datetime, key: str = "id") -> DataFrame:
    """Keys that are new or have other content than at `since`: their current
    content, `change` ('added' or 'changed') and the names of the columns that
    differ. One aggregate picks the old and the new version together."""
    content = [c for c in silver.columns if c not in (key, "file_id", "line_no")]
    version = F.struct(*VERSION_ORDER, *content)
    picked = (join_dimension(silver, file_snapshots(files), "file_id").groupBy(key)
              .agg(F.max(version).alias("new"), F.max(F.when(F.col("extracted_at") <= F.lit(since), version)).alias("old")))
    differs = [F.when(~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in content]
    added = F.col("old").isNull()
    return (picked.withColumn("changed_columns", F.when(added, F.array().cast("array<string>"))
                              .otherwise(F.array_compact(F.array(*differs))))
            .where(added | (F.size("changed_columns") > 0))
            .select(key, F.when(added, "added").otherwise("changed").alias("change"), "changed_columns",
                    *[F.col(f"new.{c}").alias(c) for c in content]))


# ------------------------------------------------------- reference SQL ----
# DuckDB statements of the same results, written with plain window functions.

def sql_latest(silver_sql: str, columns: list[str], as_of: str | None = None) -> str:
    files = "feed_files" if as_of is None else \
        f"(SELECT * FROM feed_files WHERE extracted_at <= TIMESTAMPTZ '{as_of}')"
    cols = ", ".join(f"v.{c}" for c in columns)
    return f"""
SELECT {cols}, v.extracted_at, n.versions FROM (
  SELECT s.*, f.extracted_at,
         row_number() OVER (PARTITION BY s.id ORDER BY f.extracted_at DESC, s.file_id DESC,
                            s.line_no DESC) AS rn
  FROM ({silver_sql}) s JOIN {files} f ON f.file_id = s.file_id) v
JOIN (SELECT s.id, count(DISTINCT s.file_id) AS versions
      FROM ({silver_sql}) s JOIN {files} f ON f.file_id = s.file_id GROUP BY s.id) n
  ON n.id = v.id
WHERE v.rn = 1
"""


def sql_history(silver_sql: str, measures: list[str]) -> str:
    m = ", ".join(measures)
    return f"""
SELECT id, file_id, extracted_at AS valid_from, lead(extracted_at) OVER w AS valid_to, {m},
       lead(extracted_at) OVER w IS NULL AS is_current
FROM (SELECT p.*, f.extracted_at FROM (
        SELECT id, file_id, line_no, {m},
               row_number() OVER (PARTITION BY id, file_id ORDER BY line_no DESC) AS rn
        FROM ({silver_sql}) s) p
      JOIN feed_files f ON f.file_id = p.file_id WHERE p.rn = 1) v
WINDOW w AS (PARTITION BY id ORDER BY extracted_at, file_id, line_no)
"""


TRACK_LATEST_VERSION_SQL = sql_latest(SILVER_TRACKS_SQL, SILVER_TRACK_COLUMNS)
ARTIST_LATEST_VERSION_SQL = sql_latest(SILVER_ARTISTS_SQL, SILVER_ARTIST_COLUMNS)
CATALOGUE_AS_OF_SQL = sql_latest(SILVER_TRACKS_SQL, SILVER_TRACK_COLUMNS, "2026-01-01 00:00:00+00")
TRACK_HISTORY_SQL = sql_history(SILVER_TRACKS_SQL, ["popularity"])
ARTIST_HISTORY_SQL = sql_history(SILVER_ARTISTS_SQL, ["followers", "popularity"])

POPULARITY_CHANGES_SQL = f"""
WITH v AS (SELECT s.id, s.file_id, s.line_no, s.popularity, f.extracted_at
           FROM ({SILVER_TRACKS_SQL}) s JOIN feed_files f ON f.file_id = s.file_id),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY extracted_at, file_id, line_no) AS a,
             row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC, file_id DESC,
                                line_no DESC) AS b FROM v),
g AS (SELECT id, count(DISTINCT file_id) AS files FROM v GROUP BY id
      HAVING count(DISTINCT file_id) >= 2)
SELECT g.id, fr.popularity AS first_popularity, la.popularity AS last_popularity,
       la.popularity - fr.popularity AS delta, g.files
FROM g JOIN r fr ON fr.id = g.id AND fr.a = 1 JOIN r la ON la.id = g.id AND la.b = 1
"""

_CONTENT = [c for c in SILVER_TRACK_COLUMNS if c not in ("id", "file_id", "line_no")]
CATALOGUE_CHANGES_SINCE_SQL = f"""
SELECT * FROM (
  SELECT n.id, CASE WHEN o.id IS NULL THEN 'added' ELSE 'changed' END AS change,
         CASE WHEN o.id IS NULL THEN [] ELSE list_filter([{", ".join(
             f"CASE WHEN n.{c} IS DISTINCT FROM o.{c} THEN '{c}' END" for c in _CONTENT)}], lambda c: c IS NOT NULL)
         END AS changed_columns, {", ".join(f"n.{c}" for c in _CONTENT)}
  FROM ({TRACK_LATEST_VERSION_SQL}) n
  LEFT JOIN ({sql_latest(SILVER_TRACKS_SQL, SILVER_TRACK_COLUMNS, "2025-10-01 00:00:00+00")}) o ON o.id = n.id) c
WHERE change = 'added' OR len(changed_columns) > 0
"""

# A record appears unless one later in version order had arrived by then.
CATALOGUE_PUBLICATION_HISTORY_SQL = f"""
WITH v AS (SELECT DISTINCT s.id, s.file_id, s.line_no, s.popularity, f.extracted_at, f.delivered_at
           FROM ({SILVER_TRACKS_SQL}) s JOIN feed_files f ON f.file_id = s.file_id)
SELECT id, delivered_at AS shown_from, lead(delivered_at) OVER (PARTITION BY id ORDER BY delivered_at) AS shown_to,
       file_id, line_no, popularity
FROM v WHERE NOT EXISTS (
  SELECT 1 FROM v w WHERE w.id = v.id AND w.delivered_at <= v.delivered_at
    AND (w.extracted_at > v.extracted_at OR (w.extracted_at = v.extracted_at
         AND (w.file_id > v.file_id OR (w.file_id = v.file_id AND w.line_no > v.line_no)))))
"""
