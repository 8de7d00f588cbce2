"""Full refresh of the medallion tables in one Spark application.

raw track deliveries -> silver tracks + rejected tracks
                     -> (read back) gold base -> four gold summaries
raw artist deliveries (optional) -> silver artists + rejected artists

Every table is replaced as a whole, so a rerun after a stop part-way gives
the same tables with no duplicates or leftovers. Row counts are collected
with `observe` while each table is written, so counting costs no extra pass.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from groovelake.operators import artists, gold, validate, versions
from groovelake.operators.gold import (
    DECADE_SUMMARY_SQL, EXPLICIT_SUMMARY_SQL, INSTRUMENTALNESS_SUMMARY_SQL, POPULARITY_SUMMARY_SQL)
from groovelake.operators.validate import (
    ARTIST_REJECTS_SQL, SILVER_ARTISTS_SQL, SILVER_TRACKS_SQL, TRACK_REJECTS_SQL)
from groovelake.sources.feeds import read_table, write_table


def write_counted(df: DataFrame, path: str) -> int:
    """Replace the table at `path` with `df` and return the rows written."""
    obs = Observation()
    write_table(df.observe(obs, F.count(F.lit(1)).alias("rows")), path)
    return int(obs.get["rows"])


def refresh(spark: SparkSession, raw_tracks: DataFrame, out_dir: str,
            raw_artists: DataFrame | None = None, min_year: int = 1920) -> DataFrame:
    """Rebuild silver, rejects and gold under `out_dir`; report rows per table."""
    def path(name: str) -> str:
        return os.path.join(out_dir, name)

    written: dict[str, int] = {}
    silver, rejected = validate.clean_tracks(raw_tracks)
    written["silver_tracks"] = write_counted(silver, path("silver_tracks"))
    written["rejected_tracks"] = write_counted(rejected, path("rejected_tracks"))
    if raw_artists is not None:
        silver_a, rejected_a = validate.clean_artists(raw_artists)
        written["silver_artists"] = write_counted(silver_a, path("silver_artists"))
        written["rejected_artists"] = write_counted(rejected_a, path("rejected_artists"))

    # Gold is built from the silver table as written, not from the raw input.
    base = gold.gold_base(read_table(spark, path("silver_tracks")), min_year)
    for name, summarize in gold.GOLD_TABLES.items():
        written[name] = write_counted(summarize(base), path(name))

    return spark.createDataFrame(list(written.items()), "table_name string, rows bigint")


def refresh_artist_gold(spark: SparkSession, tracks: DataFrame, current_artists: DataFrame, out_dir: str) -> DataFrame:
    """Rebuild the current tables and, from them as written, the artist and
    genre summaries under `out_dir`; report rows per table."""
    written, stored = {}, []
    for name, df in (("current_tracks", tracks), ("current_artists", current_artists)):
        written[name] = write_counted(df, os.path.join(out_dir, name))
        stored.append(read_table(spark, os.path.join(out_dir, name)))
    summaries = {
        "artist_track_summary": artists.artist_track_summary(*stored),
        "main_artist_summary": artists.main_artist_summary(stored[0]),
        "genre_track_summary": artists.genre_track_summary(*stored),
        "genre_decade_share": artists.genre_decade_share(*stored),
        "genre_popularity_trend": artists.genre_popularity_trend(*stored),
    }
    for name, df in summaries.items():
        written[name] = write_counted(df, os.path.join(out_dir, name))
    return spark.createDataFrame(list(written.items()), "table_name string, rows bigint")


# ------------------------------------------------------- reference SQL ----


_TRACK_TABLES_SQL = {
    "silver_tracks": SILVER_TRACKS_SQL, "rejected_tracks": TRACK_REJECTS_SQL,
    "decade_summary": DECADE_SUMMARY_SQL, "explicit_summary": EXPLICIT_SUMMARY_SQL,
    "popularity_summary": POPULARITY_SUMMARY_SQL,
    "instrumentalness_summary": INSTRUMENTALNESS_SUMMARY_SQL,
}
_ARTIST_TABLES_SQL = {"silver_artists": SILVER_ARTISTS_SQL, "rejected_artists": ARTIST_REJECTS_SQL}


def _sql_counts(tables: dict[str, str]) -> str:
    return " UNION ALL ".join(f"SELECT '{name}' AS table_name, count(*) AS rows FROM ({sql}) t"
                              for name, sql in tables.items())


MEDALLION_REFRESH_SQL = _sql_counts(_TRACK_TABLES_SQL)
MEDALLION_REFRESH_WITH_ARTISTS_SQL = _sql_counts({**_TRACK_TABLES_SQL, **_ARTIST_TABLES_SQL})
ARTIST_GOLD_REFRESH_SQL = _sql_counts({
    "current_tracks": versions.TRACK_LATEST_VERSION_SQL, "current_artists": versions.ARTIST_LATEST_VERSION_SQL,
    "artist_track_summary": artists.ARTIST_TRACK_SUMMARY_SQL, "main_artist_summary": artists.MAIN_ARTIST_SUMMARY_SQL,
    "genre_track_summary": artists.GENRE_TRACK_SUMMARY_SQL, "genre_decade_share": artists.GENRE_DECADE_SHARE_SQL,
    "genre_popularity_trend": artists.GENRE_POPULARITY_TREND_SQL})
