"""Gold summaries over silver tracks.

Every summary is one hash aggregate: Spark computes a partial aggregate in
each task and shuffles one row per group and task, so even a decade holding a
third of all tracks costs no more than the others. Sorting happens after the
aggregate, on a handful of rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groovelake.functions import exprs as X
from groovelake.functions.bands import INSTRUMENTALNESS, POPULARITY, Bands
from groovelake.operators.validate import SILVER_TRACKS_SQL

GOLD_BASE_COLUMNS = [
    "id", "file_id", "line_no", "release_date_clean", "popularity", "explicit",
    "duration_ms", "danceability", "energy", "valence", "tempo", "instrumentalness",
]


def released_since(df: DataFrame, date_col: str = "release_date_clean", year: int = 1920) -> DataFrame:
    """Rows released in `year` or later. Compares the stored date with a
    literal so the predicate reaches the Parquet scan."""
    return df.where(F.col(date_col) >= F.lit(dt.date(year, 1, 1)))


def gold_base(silver: DataFrame, min_year: int = 1920) -> DataFrame:
    """Valid tracks released since `min_year` with year, decade and minutes."""
    return (released_since(silver.select(*GOLD_BASE_COLUMNS), year=min_year)
            .withColumns({
                "release_year": X.release_year("release_date_clean"),
                "decade": X.floor_to(X.release_year("release_date_clean"), 10),
                "duration_minutes": X.to_minutes("duration_ms"),
            }))


def decade_summary(base: DataFrame) -> DataFrame:
    """Tracks and mean popularity per decade, ordered by decade."""
    return (base.groupBy("decade")
            .agg(F.count(F.lit(1)).alias("total_tracks"),
                 X.rounded_mean("popularity", 2).alias("average_popularity"))
            .orderBy("decade"))


def explicit_summary(base: DataFrame) -> DataFrame:
    """Explicit tracks and their share per decade. NULL flags stay in the
    denominator; a decade without any flag gets NULL."""
    agg = (base.groupBy("decade")
           .agg(F.count(F.lit(1)).alias("total_tracks"),
                F.sum("explicit").cast("bigint").alias("total_explicit")))
    return (agg.withColumn("explicit_percentage",
                           X.percentage("total_explicit", "total_tracks", 2))
            .orderBy("decade"))


def popularity_summary(base: DataFrame, bands: Bands = POPULARITY) -> DataFrame:
    """Audio feature means per popularity band, highest band first."""
    agg = (base.withColumn("popularity_bucket", bands.label("popularity"))
           .groupBy("popularity_bucket")
           .agg(F.count(F.lit(1)).alias("total_tracks"),
                X.rounded_mean("danceability", 2).alias("avg_danceability"),
                X.rounded_mean("energy", 2).alias("avg_energy"),
                X.rounded_mean("tempo", 2).alias("avg_tempo"),
                X.rounded_mean("duration_minutes", 2).alias("avg_duration_minutes"),
                X.rounded_mean("valence", 2).alias("avg_valence"),
                X.rounded_mean("instrumentalness", 3).alias("avg_instrumentalness")))
    return agg.orderBy(bands.rank("popularity_bucket").desc())


def instrumentalness_summary(base: DataFrame, bands: Bands = INSTRUMENTALNESS) -> DataFrame:
    """Audio feature means per decade and instrumentalness band, ordered by
    decade and then from vocal to instrumental."""
    agg = (base.withColumn("instrumentalness_bucket", bands.label("instrumentalness"))
           .groupBy("decade", "instrumentalness_bucket")
           .agg(F.count(F.lit(1)).alias("total_tracks"),
                X.rounded_mean("popularity", 2).alias("avg_popularity"),
                X.rounded_mean("energy", 2).alias("avg_energy"),
                X.rounded_mean("valence", 2).alias("avg_valence"),
                X.rounded_mean("instrumentalness", 2).alias("avg_instrumentalness"),
                X.rounded_mean("danceability", 2).alias("avg_danceability"),
                X.rounded_mean("duration_minutes", 2).alias("avg_duration_minutes")))
    return agg.orderBy("decade", bands.rank("instrumentalness_bucket"))


GOLD_TABLES = {
    "decade_summary": decade_summary,
    "explicit_summary": explicit_summary,
    "popularity_summary": popularity_summary,
    "instrumentalness_summary": instrumentalness_summary,
}


# ------------------------------------------------------- reference SQL ----

def sql_rounded_mean(x: str, scale: int) -> str:
    """DuckDB: mean settled to 9 places, then rounded half away from zero;
    NaN stays NaN."""
    return (f"CASE WHEN isnan(avg({x})) THEN avg({x}) "
            f"ELSE CAST(round(CAST(avg({x}) AS DECIMAL(38,9)), {scale}) AS DOUBLE) END")


def sql_band(col: str, bands: Bands) -> str:
    """DuckDB CASE expression giving the band label of `col`."""
    whens = " ".join(f"WHEN CAST({col} AS DOUBLE) <= {float(e)} THEN '{lab}'"
                     for e, lab in zip(bands.edges, bands.labels))
    return f"CASE WHEN {col} IS NULL THEN '{bands.labels[0]}' {whens} ELSE '{bands.labels[-1]}' END"


GOLD_BASE_SQL = f"""
SELECT {", ".join(GOLD_BASE_COLUMNS)},
       CAST(year(release_date_clean) AS INTEGER) AS release_year,
       CAST(floor(year(release_date_clean) / 10) * 10 AS BIGINT) AS decade,
       duration_ms / CAST(60000 AS DOUBLE) AS duration_minutes
FROM ({SILVER_TRACKS_SQL}) s
WHERE release_date_clean >= DATE '1920-01-01'
"""

DECADE_SUMMARY_SQL = f"""
SELECT decade, count(*) AS total_tracks, {sql_rounded_mean('popularity', 2)} AS average_popularity
FROM ({GOLD_BASE_SQL}) b GROUP BY decade ORDER BY decade
"""

EXPLICIT_SUMMARY_SQL = f"""
SELECT decade, total_tracks, total_explicit,
       round(CAST(total_explicit AS DOUBLE) / total_tracks * 100, 2) AS explicit_percentage
FROM (SELECT decade, count(*) AS total_tracks, CAST(sum(explicit) AS BIGINT) AS total_explicit
      FROM ({GOLD_BASE_SQL}) b GROUP BY decade) t ORDER BY decade
"""

POPULARITY_SUMMARY_SQL = f"""
SELECT {sql_band('popularity', POPULARITY)} AS popularity_bucket, count(*) AS total_tracks,
       {sql_rounded_mean('danceability', 2)} AS avg_danceability,
       {sql_rounded_mean('energy', 2)} AS avg_energy,
       {sql_rounded_mean('tempo', 2)} AS avg_tempo,
       {sql_rounded_mean('duration_minutes', 2)} AS avg_duration_minutes,
       {sql_rounded_mean('valence', 2)} AS avg_valence,
       {sql_rounded_mean('instrumentalness', 3)} AS avg_instrumentalness
FROM ({GOLD_BASE_SQL}) b GROUP BY 1
"""

INSTRUMENTALNESS_SUMMARY_SQL = f"""
SELECT decade, {sql_band('instrumentalness', INSTRUMENTALNESS)} AS instrumentalness_bucket,
       count(*) AS total_tracks,
       {sql_rounded_mean('popularity', 2)} AS avg_popularity,
       {sql_rounded_mean('energy', 2)} AS avg_energy,
       {sql_rounded_mean('valence', 2)} AS avg_valence,
       {sql_rounded_mean('instrumentalness', 2)} AS avg_instrumentalness,
       {sql_rounded_mean('danceability', 2)} AS avg_danceability,
       {sql_rounded_mean('duration_minutes', 2)} AS avg_duration_minutes
FROM ({GOLD_BASE_SQL}) b GROUP BY 1, 2
"""
