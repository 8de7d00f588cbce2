"""Data-quality reports over raw deliveries and silver tables.

Each report is a single aggregate (one pass over its input) whose small
result is reshaped afterwards; wide per-column counts are computed as many
conditional counts in one aggregate and unpivoted with `stack`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groovelake.functions import exprs as X
from groovelake.operators import validate as V
from groovelake.operators.validate import (
    CLASSIFIED_ARTISTS_SQL, CLASSIFIED_TRACKS_SQL, SILVER_TRACKS_SQL, TRACK_TYPES, sql_typed)
from groovelake.sources.feeds import ARTIST_COLUMNS, TRACK_COLUMNS


def _stack(df: DataFrame, names: list[str], name_col: str, value_col: str) -> DataFrame:
    """Unpivot the one-row frame `df` holding columns `names`."""
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    return df.selectExpr(f"stack({len(names)}, {pairs}) as ({name_col}, {value_col})")


def audit(raw: DataFrame, valid: Column, table_name: str) -> DataFrame:
    """raw_rows, valid_rows and removed_rows of one raw table in one pass.
    A NULL predicate counts as removed."""
    ok = F.coalesce(valid, F.lit(False))
    return raw.agg(F.lit(table_name).alias("table_name"),
                   F.count(F.lit(1)).alias("raw_rows"),
                   F.count_if(ok).alias("valid_rows")) \
        .withColumn("removed_rows", F.col("raw_rows") - F.col("valid_rows"))


def validation_audit(raw_tracks: DataFrame, raw_artists: DataFrame) -> DataFrame:
    return audit(raw_tracks, V.track_reject_reason().isNull(), "track_feed").unionByName(
        audit(raw_artists, V.artist_reject_reason().isNull(), "artist_feed"))


def row_count(df: DataFrame, table_name: str) -> DataFrame:
    """One-row frame (table_name, rows)."""
    return df.agg(F.lit(table_name).alias("table_name"), F.count(F.lit(1)).alias("rows"))


def value_range(df: DataFrame, col: str) -> DataFrame:
    """Smallest and largest value (string order for text)."""
    return df.agg(F.min(col).alias("min_value"), F.max(col).alias("max_value"))


def preview(df: DataFrame, cols: list[str], n: int = 10) -> DataFrame:
    """Up to `n` rows of `cols`, in no defined order."""
    return df.select(*cols).limit(n)


def delivery_audit(files: DataFrame, raw_tracks: DataFrame, raw_artists: DataFrame) -> DataFrame:
    """Per delivered file: records, valid and rejected ones, and whether the
    sender's declared count matches."""
    def per_file(raw: DataFrame, valid: Column, entity: str) -> DataFrame:
        return (raw.groupBy("file_id")
                .agg(F.count(F.lit(1)).alias("records"),
                     F.count_if(F.coalesce(valid, F.lit(False))).alias("valid_records"))
                .withColumn("entity", F.lit(entity)))

    counts = per_file(raw_tracks, V.track_reject_reason().isNull(), "tracks").unionByName(
        per_file(raw_artists, V.artist_reject_reason().isNull(), "artists"))
    joined = files.join(counts, ["file_id", "entity"], "left")
    records = F.coalesce(F.col("records"), F.lit(0)).cast("bigint")
    valid = F.coalesce(F.col("valid_records"), F.lit(0)).cast("bigint")
    return joined.select(
        "file_id", "entity", "file_name", records.alias("records"),
        valid.alias("valid_records"), (records - valid).alias("rejected_records"),
        "declared_rows",
        F.when(F.col("declared_rows").isNotNull(), F.col("declared_rows") != records)
        .alias("count_mismatch"))


def cast_failures_by_column(raw_tracks: DataFrame) -> DataFrame:
    """Conversion failures per numeric column among records whose release
    date passes the shape and calendar checks."""
    dated = raw_tracks.where(X.complete_date("release_date").isNotNull())
    failures = V.track_cast_failures()
    wide = dated.agg(*[F.count_if(f).alias(c) for c, f in failures.items()])
    return _stack(wide, list(failures), "column_name", "failures")


def double_loaded_records(raw_tracks: DataFrame, raw_artists: DataFrame) -> DataFrame:
    """(file_id, line_no) pairs stored more than once, per entity."""
    def copies(raw: DataFrame, entity: str) -> DataFrame:
        return (raw.groupBy("file_id", "line_no").agg(F.count(F.lit(1)).alias("copies"))
                .where(F.col("copies") > 1)
                .select(F.lit(entity).alias("entity"), "file_id", "line_no", "copies"))
    return copies(raw_tracks, "tracks").unionByName(copies(raw_artists, "artists"))


def repeated_lines(raw: DataFrame, columns: list[str] = TRACK_COLUMNS) -> DataFrame:
    """Records repeated inside one file under different line numbers.

    Grouping on the file and every CSV column treats NULL as equal to NULL.
    Line numbers are counted distinctly, so a double-loaded copy adds
    nothing; Spark plans the distinct count with partial aggregation.
    """
    return (raw.groupBy("file_id", *columns)
            .agg(F.count_distinct("line_no").alias("lines"), F.min("line_no").alias("first_line"))
            .where(F.col("lines") >= 2)
            .select("file_id", "first_line", "id", "lines"))


def header_drift(files: DataFrame, canonical: dict[str, list[str]] | None = None) -> DataFrame:
    """Files whose header differs from their entity's canonical column list."""
    canonical = canonical or {"tracks": TRACK_COLUMNS, "artists": ARTIST_COLUMNS}
    canon = None
    for entity, cols in canonical.items():
        arr = F.array(*[F.lit(c) for c in cols])
        canon = F.when(F.col("entity") == entity, arr) if canon is None \
            else canon.when(F.col("entity") == entity, arr)
    header = F.split(F.col("header"), ",")
    moved = F.filter(F.col("canon"),
                     lambda name, i: F.coalesce(F.get(F.col("cols"), i) != name, F.lit(True)))
    return (files.select("file_id", "entity", header.alias("cols"), canon.alias("canon"))
            .where(F.col("canon").isNotNull() & (F.col("cols") != F.col("canon")))
            .select("file_id", "entity",
                    (F.array_sort(F.array_distinct("cols")) == F.array_sort("canon"))
                    .alias("same_columns"),
                    F.get(moved, 0).alias("first_moved")))


UNIT_FEATURES = ["danceability", "energy", "speechiness", "acousticness",
                 "instrumentalness", "liveness", "valence"]


def feature_range_report(silver: DataFrame) -> DataFrame:
    """Silver records breaking the documented value ranges, per rule. NULL
    breaks no rule; NaN breaks the interval and tempo rules."""
    def outside(c: str, lo: float, hi: float) -> Column:
        col = F.col(c)
        return F.coalesce((col < lo) | (col > hi) | F.isnan(col), F.lit(False))

    unit = F.lit(False)
    for c in UNIT_FEATURES:
        unit = unit | outside(c, 0.0, 1.0)
    rules = {
        "popularity_range": F.coalesce((F.col("popularity") < 0) | (F.col("popularity") > 100), F.lit(False)),
        "unit_interval": unit,
        "key_range": F.coalesce((F.col("key") < 0) | (F.col("key") > 11), F.lit(False)),
        "mode_range": F.coalesce(~F.col("mode").isin(0, 1), F.lit(False)),
        "tempo_positive": F.coalesce((F.col("tempo") <= 0) | F.isnan("tempo"), F.lit(False)),
        "duration_positive": F.coalesce(F.col("duration_ms") <= 0, F.lit(False)),
    }
    wide = silver.agg(*[F.count_if(v).alias(k) for k, v in rules.items()])
    return _stack(wide, list(rules), "rule", "violations")


def late_deliveries(files: DataFrame, max_lag_hours: float = 48.0) -> DataFrame:
    """Files delivered more than `max_lag_hours` after their snapshot, with
    the number of same-entity files snapshotted later but delivered earlier.

    A newer snapshot delivered earlier than file f was extracted between f's
    extraction and f's delivery, so candidates are matched on the days of
    that interval (a range join through day buckets) instead of pairing every
    file with every other.
    """
    micros = F.unix_micros("delivered_at") - F.unix_micros("extracted_at")
    f = files.select("file_id", "entity", "extracted_at", "delivered_at",
                     (micros / F.lit(3.6e9)).alias("lag_hours"))
    late = f.where(F.col("lag_hours") > max_lag_hours)
    days = F.sequence(F.to_date("extracted_at"), F.to_date("delivered_at"))
    probes = late.select("file_id", "entity", F.col("extracted_at").alias("f_ext"),
                         F.col("delivered_at").alias("f_del"), F.explode(days).alias("day"))
    others = files.select("entity", F.col("extracted_at").alias("g_ext"),
                          F.col("delivered_at").alias("g_del"),
                          F.to_date("extracted_at").alias("day"))
    newer = (probes.join(others, ["entity", "day"])
             .where((F.col("g_ext") > F.col("f_ext")) & (F.col("g_del") < F.col("f_del")))
             .groupBy("file_id").agg(F.count(F.lit(1)).alias("newer_snapshots")))
    return (late.join(newer, "file_id", "left")
            .select("file_id", "entity", "lag_hours",
                    F.coalesce("newer_snapshots", F.lit(0)).cast("bigint").alias("newer_snapshots")))


def release_precision_by_decade(silver: DataFrame) -> DataFrame:
    """Release dates by precision (year, year-month, full) per decade."""
    from groovelake.operators.gold import released_since
    base = released_since(silver.select("release_date", "release_date_clean"))
    n = F.length("release_date")
    return (base.groupBy(X.floor_to(X.release_year("release_date_clean")).alias("decade"))
            .agg(F.count_if(n == 4).alias("year_only"),
                 F.count_if(n == 7).alias("year_month"),
                 F.count_if(n == 10).alias("full_date"),
                 F.count(F.lit(1)).alias("total")))


def rejects_by_file(rejects: DataFrame, files: DataFrame) -> DataFrame:
    """Rejected records and their distinct lines per file and reason. A file
    stored twice counts its lines once."""
    counts = rejects.groupBy("file_id", "reject_reason").agg(
        F.count(F.lit(1)).alias("rejected_records"), F.count_distinct("line_no").alias("rejected_lines"))
    return counts.join(files.select("file_id", "file_name"), "file_id", "left").select(
        "file_id", "reject_reason", "file_name", "rejected_records", "rejected_lines")


def lost_tracks(raw: DataFrame) -> DataFrame:
    """Track ids whose every record fails validation, with the reasons."""
    records = (raw.where(F.col("id").isNotNull())
               .select("id", "file_id", "line_no", V.track_reject_reason().alias("reason")).distinct())
    return (records.groupBy("id")
            .agg(F.count(F.lit(1)).alias("records"), F.size(F.collect_set("file_id")).cast("bigint").alias("files"),
                 F.array_sort(F.collect_set("reason")).alias("reject_reasons"), F.count("reason").alias("rejected"))
            .where("rejected = records").drop("rejected").select("id", "records", "files", "reject_reasons"))


# ------------------------------------------------------- reference SQL ----

VALIDATION_AUDIT_SQL = f"""
SELECT 'track_feed' AS table_name, count(*) AS raw_rows,
       count(*) FILTER (WHERE reject_reason IS NULL) AS valid_rows,
       count(*) FILTER (WHERE reject_reason IS NOT NULL) AS removed_rows
FROM ({CLASSIFIED_TRACKS_SQL}) t
UNION ALL
SELECT 'artist_feed', count(*), count(*) FILTER (WHERE reject_reason IS NULL),
       count(*) FILTER (WHERE reject_reason IS NOT NULL)
FROM ({CLASSIFIED_ARTISTS_SQL}) a
"""

TABLE_ROW_COUNTS_SQL = """
SELECT 'track_feed' AS table_name, count(*) AS rows FROM track_feed
UNION ALL SELECT 'artist_feed', count(*) FROM artist_feed
UNION ALL SELECT 'feed_files', count(*) FROM feed_files
"""

RELEASE_DATE_RANGE_SQL = f"""
SELECT min(release_date) AS min_value, max(release_date) AS max_value FROM ({SILVER_TRACKS_SQL}) s
"""

DELIVERY_AUDIT_SQL = f"""
WITH c AS (
  SELECT file_id, 'tracks' AS entity, count(*) AS records,
         count(*) FILTER (WHERE reject_reason IS NULL) AS valid
  FROM ({CLASSIFIED_TRACKS_SQL}) t GROUP BY file_id
  UNION ALL
  SELECT file_id, 'artists', count(*), count(*) FILTER (WHERE reject_reason IS NULL)
  FROM ({CLASSIFIED_ARTISTS_SQL}) a GROUP BY file_id)
SELECT f.file_id, f.entity, f.file_name, coalesce(c.records, 0) AS records,
       coalesce(c.valid, 0) AS valid_records,
       coalesce(c.records, 0) - coalesce(c.valid, 0) AS rejected_records, f.declared_rows,
       CASE WHEN f.declared_rows IS NOT NULL THEN f.declared_rows <> coalesce(c.records, 0) END
         AS count_mismatch
FROM feed_files f LEFT JOIN c ON c.file_id = f.file_id AND c.entity = f.entity
"""

CAST_FAILURES_BY_COLUMN_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NOT NULL AND "
    f"{sql_typed(c, t)} IS NULL) AS failures FROM ({CLASSIFIED_TRACKS_SQL}) t "
    f"WHERE reject_reason IS NULL OR reject_reason = 'bad_cast'"
    for c, t in TRACK_TYPES.items())

DOUBLE_LOADED_RECORDS_SQL = """
SELECT 'tracks' AS entity, file_id, line_no, count(*) AS copies FROM track_feed
GROUP BY file_id, line_no HAVING count(*) > 1
UNION ALL
SELECT 'artists', file_id, line_no, count(*) FROM artist_feed
GROUP BY file_id, line_no HAVING count(*) > 1
"""

REPEATED_TRACK_LINES_SQL = f"""
SELECT file_id, min(line_no) AS first_line, id, count(DISTINCT line_no) AS lines
FROM track_feed GROUP BY file_id, {", ".join(TRACK_COLUMNS)}
HAVING count(DISTINCT line_no) >= 2
"""

_SQL_UNIT = " OR ".join(f"{c} < 0 OR {c} > 1 OR isnan({c})" for c in UNIT_FEATURES)
FEATURE_RANGE_REPORT_SQL = f"""
WITH s AS ({SILVER_TRACKS_SQL})
SELECT 'popularity_range' AS rule, count(*) FILTER (WHERE popularity < 0 OR popularity > 100) AS violations FROM s
UNION ALL SELECT 'unit_interval', count(*) FILTER (WHERE {_SQL_UNIT}) FROM s
UNION ALL SELECT 'key_range', count(*) FILTER (WHERE key < 0 OR key > 11) FROM s
UNION ALL SELECT 'mode_range', count(*) FILTER (WHERE mode NOT IN (0, 1)) FROM s
UNION ALL SELECT 'tempo_positive', count(*) FILTER (WHERE tempo <= 0 OR isnan(tempo)) FROM s
UNION ALL SELECT 'duration_positive', count(*) FILTER (WHERE duration_ms <= 0) FROM s
"""

LATE_DELIVERIES_SQL = """
SELECT f.file_id, f.entity,
       (epoch_us(f.delivered_at) - epoch_us(f.extracted_at)) / 3.6e9 AS lag_hours,
       (SELECT count(*) FROM feed_files g WHERE g.entity = f.entity
          AND g.extracted_at > f.extracted_at AND g.delivered_at < f.delivered_at) AS newer_snapshots
FROM feed_files f
WHERE (epoch_us(f.delivered_at) - epoch_us(f.extracted_at)) / 3.6e9 > 48
"""

RELEASE_PRECISION_BY_DECADE_SQL = f"""
SELECT CAST(floor(year(release_date_clean) / 10) * 10 AS BIGINT) AS decade,
       count(*) FILTER (WHERE length(release_date) = 4) AS year_only,
       count(*) FILTER (WHERE length(release_date) = 7) AS year_month,
       count(*) FILTER (WHERE length(release_date) = 10) AS full_date,
       count(*) AS total
FROM ({SILVER_TRACKS_SQL}) s WHERE release_date_clean >= DATE '1920-01-01' GROUP BY 1
"""

_SQL_CANON = ("CASE entity WHEN 'tracks' THEN [" + ", ".join(f"'{c}'" for c in TRACK_COLUMNS)
              + "] WHEN 'artists' THEN [" + ", ".join(f"'{c}'" for c in ARTIST_COLUMNS) + "] END")

HEADER_DRIFT_SQL = f"""
SELECT file_id, entity,
       list_sort(list_distinct(cols)) = list_sort(canon) AS same_columns,
       list_filter(canon, lambda x, i: cols[i] IS DISTINCT FROM x)[1] AS first_moved
FROM (SELECT file_id, entity, string_split(header, ',') AS cols, {_SQL_CANON} AS canon
      FROM feed_files) f
WHERE canon IS NOT NULL AND cols <> canon
"""

TRACK_REJECTS_BY_FILE_AND_REASON_SQL = f"""
SELECT r.file_id, r.reject_reason, any_value(f.file_name) AS file_name, count(*) AS rejected_records,
       count(DISTINCT r.line_no) AS rejected_lines
FROM ({V.TRACK_REJECTS_SQL}) r LEFT JOIN feed_files f ON f.file_id = r.file_id GROUP BY 1, 2
"""

TRACKS_LOST_TO_VALIDATION_SQL = f"""
SELECT id, count(DISTINCT (file_id, line_no)) AS records, count(DISTINCT file_id) AS files,
       list_sort(list(DISTINCT reject_reason)) AS reject_reasons
FROM ({V.TRACK_REJECTS_SQL}) r
WHERE id NOT IN (SELECT id FROM ({V.SILVER_TRACKS_SQL}) s WHERE id IS NOT NULL) GROUP BY id
"""
