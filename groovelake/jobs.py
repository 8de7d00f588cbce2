"""Job entry points: each takes a session and the folder holding the landed
tables, and returns the lazy result of one catalogue query.

These are the functions a scheduler or notebook calls. Each one reads the
tables it needs and composes operators from `groovelake.operators`.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, SparkSession

from groovelake.functions import exprs as X
from groovelake.functions.bands import INSTRUMENTALNESS, POPULARITY
from groovelake.operators import (
    analytics, artists, drift, gold, ml, neighbors, profile, quality, training, validate, versions)
from groovelake.plans import incremental, refresh, withdrawal
from groovelake.session import ensure_checkpoint_dir, materialize, scratch_path
from groovelake.sources import csv_deliveries, feeds


# ---------------------------------------------------------------- silver ----

def silver_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid track records, typed."""
    return validate.silver_tracks(feeds.raw_tracks(spark, base_dir))


def track_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invalid track records as read, with the first failed check."""
    return validate.track_rejects(feeds.raw_tracks(spark, base_dir))


def silver_artists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid artist records, typed."""
    return validate.silver_artists(feeds.raw_artists(spark, base_dir))


def artist_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invalid artist records as read, with the first failed check."""
    return validate.artist_rejects(feeds.raw_artists(spark, base_dir))


# ------------------------------------------------------------------ gold ----

def gold_base(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver tracks released since 1920 with year, decade and minutes."""
    return gold.gold_base(silver_tracks(spark, base_dir))


def decade_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return gold.decade_summary(gold_base(spark, base_dir))


def explicit_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return gold.explicit_summary(gold_base(spark, base_dir))


def popularity_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return gold.popularity_summary(gold_base(spark, base_dir))


def instrumentalness_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return gold.instrumentalness_summary(gold_base(spark, base_dir))


# --------------------------------------------------------- current state ----

def current_tracks(spark: SparkSession, base_dir: str, as_of=None, columns: list[str] | None = None) -> DataFrame:
    """The current catalogue: the latest valid version of every track.

    Picking a version moves whole records, so jobs that need few `columns`
    besides the id and the version say so."""
    silver = silver_tracks(spark, base_dir)
    if columns is not None:
        silver = silver.select("id", *columns, "file_id", "line_no")
    return versions.latest_version(silver,
                                   feeds.feed_files(spark, base_dir), "id", as_of)


def current_artists(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current artist table: the latest valid version of every artist."""
    return versions.latest_version(silver_artists(spark, base_dir),
                                   feeds.feed_files(spark, base_dir), "id")


def track_latest_version(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_tracks(spark, base_dir)


def artist_latest_version(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_artists(spark, base_dir)


DEFAULT_AS_OF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
DEFAULT_SINCE = dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc)


def catalogue_as_of(spark: SparkSession, base_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The catalogue as known from snapshots taken at or before `as_of`."""
    return current_tracks(spark, base_dir, as_of)


def catalogue_changes_since(spark: SparkSession, base_dir: str,
                            since: dt.datetime = DEFAULT_SINCE) -> DataFrame:
    """Tracks added or altered by snapshots taken after `since`."""
    return versions.changes_since(silver_tracks(spark, base_dir), feeds.feed_files(spark, base_dir), since)


def track_history(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the popularity history of all tracks as a table and read it. The
    table is replaced as a whole, so a rerun adds no rows."""
    out_dir = out_dir or scratch_path(spark, "track-history")
    feeds.write_table(versions.history(silver_tracks(spark, base_dir), feeds.feed_files(spark, base_dir),
                                       ["popularity"]), out_dir)
    return feeds.read_table(spark, out_dir)


def catalogue_publication_history(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write which version of each track the catalogue showed at any moment, and
    read it. The table is replaced as a whole, so a rerun adds no rows."""
    out_dir = out_dir or scratch_path(spark, "publication-history")
    feeds.write_table(versions.publication_history(
        silver_tracks(spark, base_dir), feeds.feed_files(spark, base_dir), ["popularity"]), out_dir)
    return feeds.read_table(spark, out_dir)


def artist_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return versions.history(silver_artists(spark, base_dir), feeds.feed_files(spark, base_dir),
                            ["followers", "popularity"])


def track_version_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Re-delivered track versions with what was known at their snapshots."""
    return training.track_version_features(silver_tracks(spark, base_dir), silver_artists(spark, base_dir),
                                           feeds.feed_files(spark, base_dir))


def popularity_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return versions.first_last_changes(silver_tracks(spark, base_dir),
                                       feeds.feed_files(spark, base_dir), "popularity")


def current_decade_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    current = current_tracks(spark, base_dir)
    return gold.decade_summary(analytics.with_decade(current))


# --------------------------------------------------------------- quality ----

def validation_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.validation_audit(feeds.raw_tracks(spark, base_dir),
                                    feeds.raw_artists(spark, base_dir))


def raw_column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """How full, varied and long the values of every delivered column are."""
    tables = {"track_feed": feeds.TRACK_COLUMNS, "artist_feed": feeds.ARTIST_COLUMNS}
    frames = [profile.column_profile(feeds.read_table(spark, feeds.table_path(base_dir, name)), name, columns)
              for name, columns in tables.items()]
    return functools.reduce(DataFrame.unionByName, frames)


def table_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    tables = {"track_feed": feeds.raw_tracks(spark, base_dir),
              "artist_feed": feeds.raw_artists(spark, base_dir),
              "feed_files": feeds.feed_files(spark, base_dir)}
    frames = [quality.row_count(df, name) for name, df in tables.items()]
    return functools.reduce(DataFrame.unionByName, frames)


def release_date_range(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.value_range(silver_tracks(spark, base_dir), "release_date")


def release_date_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.preview(silver_tracks(spark, base_dir), ["release_date"], 10)


def delivery_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.delivery_audit(feeds.feed_files(spark, base_dir),
                                  feeds.raw_tracks(spark, base_dir),
                                  feeds.raw_artists(spark, base_dir))


def cast_failures_by_column(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.cast_failures_by_column(feeds.raw_tracks(spark, base_dir))


def double_loaded_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.double_loaded_records(feeds.raw_tracks(spark, base_dir),
                                         feeds.raw_artists(spark, base_dir))


def repeated_track_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    # Repeats compare the text exactly as delivered, so the empty string is
    # kept apart from NULL here.
    raw = feeds.read_table(spark, feeds.table_path(base_dir, "track_feed"))
    return quality.repeated_lines(raw)


def header_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.header_drift(feeds.feed_files(spark, base_dir))


def track_rejects_by_file_and_reason(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected track records per delivered file and reason, for its sender."""
    return quality.rejects_by_file(track_rejects(spark, base_dir), feeds.feed_files(spark, base_dir))


def tracks_lost_to_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tracks without a single valid record."""
    return quality.lost_tracks(feeds.raw_tracks(spark, base_dir))


def feature_range_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.feature_range_report(silver_tracks(spark, base_dir))


def late_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.late_deliveries(feeds.feed_files(spark, base_dir))


def delivery_feature_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    return drift.delivery_feature_drift(silver_tracks(spark, base_dir), feeds.feed_files(spark, base_dir))


def release_precision_by_decade(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.release_precision_by_decade(silver_tracks(spark, base_dir))


# ------------------------------------------------------------- analytics ----

def top_tracks_per_decade(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.top_tracks_per_decade(current_tracks(spark, base_dir))


def popularity_percentile_in_decade(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.popularity_percentile_in_decade(current_tracks(spark, base_dir))


def yearly_popularity_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.yearly_popularity_trend(current_tracks(spark, base_dir))


def explicit_share_rolling(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.explicit_share_rolling(current_tracks(spark, base_dir))


def decade_feature_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.decade_feature_profile(current_tracks(spark, base_dir))


def feature_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.feature_correlations(current_tracks(spark, base_dir))


def key_mode_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.key_mode_distribution(current_tracks(spark, base_dir))


def tempo_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.tempo_histogram(current_tracks(spark, base_dir))


def duration_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.duration_outliers(current_tracks(spark, base_dir))


def summary_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.summary_cube(gold_base(spark, base_dir))


def instrumentalness_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.instrumentalness_pivot(gold_base(spark, base_dir))


def _base_with_credits(spark: SparkSession, base_dir: str) -> DataFrame:
    silver = silver_tracks(spark, base_dir)
    return analytics.with_decade(silver)


def distinct_artists_per_decade(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.distinct_artists_per_decade(_base_with_credits(spark, base_dir))


def approx_distinct_artists_per_decade(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.approx_distinct_artists_per_decade(_base_with_credits(spark, base_dir))


def popularity_median_by_decade(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.popularity_median_by_decade(gold_base(spark, base_dir))


def popularity_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.popularity_quantiles_approx(gold_base(spark, base_dir))


def heavy_hitter_artists(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.heavy_hitters(feeds.raw_tracks(spark, base_dir))


def stratified_track_sample(spark: SparkSession, base_dir: str, fraction: float = 0.01,
                            seed: int = 42) -> DataFrame:
    return analytics.stratified_track_sample(current_tracks(spark, base_dir), fraction, seed)


# --------------------------------------------------------------- artists ----

def track_artist_credits(spark: SparkSession, base_dir: str) -> DataFrame:
    return artists.track_artist_credits(current_tracks(spark, base_dir))


def main_artist_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return artists.main_artist_summary(current_tracks(spark, base_dir))


def artist_track_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return artists.artist_track_summary(current_tracks(spark, base_dir),
                                        current_artists(spark, base_dir))


def orphan_artist_refs(spark: SparkSession, base_dir: str) -> DataFrame:
    return artists.orphan_artist_refs(current_tracks(spark, base_dir),
                                      feeds.raw_artists(spark, base_dir))


def artists_without_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    return artists.artists_without_tracks(current_tracks(spark, base_dir),
                                          current_artists(spark, base_dir))


def artist_genres(spark: SparkSession, base_dir: str) -> DataFrame:
    return artists.artist_genres(current_artists(spark, base_dir))


def genre_track_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return artists.genre_track_summary(current_tracks(spark, base_dir),
                                       current_artists(spark, base_dir))


def genre_decade_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return artists.genre_decade_share(current_tracks(spark, base_dir),
                                      current_artists(spark, base_dir))


def genre_popularity_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return artists.genre_popularity_trend(current_tracks(spark, base_dir),
                                          current_artists(spark, base_dir))


def artist_popularity_history_by_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    return artists.popularity_history_by_genre(silver_artists(spark, base_dir),
                                               feeds.feed_files(spark, base_dir))


def genre_cooccurrence(spark: SparkSession, base_dir: str) -> DataFrame:
    return artists.genre_cooccurrence(current_artists(spark, base_dir))


def followers_band_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return artists.followers_band_summary(current_artists(spark, base_dir))


def top_artists_by_followers(spark: SparkSession, base_dir: str) -> DataFrame:
    return artists.top_artists_by_followers(current_artists(spark, base_dir))


def artist_name_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return artists.artist_name_conflicts(silver_artists(spark, base_dir))


def near_duplicate_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    return artists.near_duplicate_tracks(current_tracks(spark, base_dir))


def collab_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return artists.collab_pairs(current_tracks(spark, base_dir))


def collab_components(spark: SparkSession, base_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    narrow = current_tracks(spark, base_dir, columns=["artists", "id_artists"])
    return artists.collab_components(materialize(narrow.select("id", "artists", "id_artists"), "credits"))


def artist_influence(spark: SparkSession, base_dir: str) -> DataFrame:
    narrow = current_tracks(spark, base_dir, columns=["artists", "id_artists"])
    return artists.artist_influence(materialize(narrow.select("id", "artists", "id_artists"), "credits"))


# -------------------------------------------------------------- modelling ----

def audio_feature_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    return ml.audio_feature_clusters(current_tracks(spark, base_dir, columns=validate.AUDIO_FEATURES))


def explicit_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    return ml.explicit_classifier(current_tracks(
        spark, base_dir, columns=["explicit", "release_date_clean", *validate.AUDIO_FEATURES]))


def popularity_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    return ml.popularity_regression(current_tracks(
        spark, base_dir, columns=["popularity", "release_date_clean", *validate.AUDIO_FEATURES]))


# ------------------------------------------------------ writes and loads ----

def medallion_refresh(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild silver tracks, rejects and the four gold tables; rows per table."""
    out_dir = out_dir or scratch_path(spark, "medallion")
    return refresh.refresh(spark, feeds.raw_tracks(spark, base_dir), out_dir)


def medallion_refresh_with_artists(spark: SparkSession, base_dir: str,
                                   out_dir: str | None = None) -> DataFrame:
    """The full refresh with artists requested."""
    out_dir = out_dir or scratch_path(spark, "medallion")
    return refresh.refresh(spark, feeds.raw_tracks(spark, base_dir), out_dir,
                           raw_artists=feeds.raw_artists(spark, base_dir))


def withdraw_delivery(spark: SparkSession, base_dir: str, withdrawn: list[int] | None = None,
                      out_dir: str | None = None) -> DataFrame:
    """Build the tables, take the files `withdrawn` (the tracks file delivered
    last unless given) back out of them, and return the tracks that changed."""
    files = feeds.feed_files(spark, base_dir)
    built = scratch_path(spark, "before-withdrawal")
    refresh.refresh(spark, feeds.raw_tracks(spark, base_dir), built)
    silver = feeds.read_table(spark, f"{built}/silver_tracks")
    feeds.write_table(versions.latest_version(silver, files), f"{built}/current_tracks")
    withdrawn = withdrawal.last_delivered(files) if withdrawn is None else withdrawn
    return withdrawal.withdraw(spark, built, files, withdrawn, out_dir or scratch_path(spark, "after-withdrawal"))


def artist_gold_refresh(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the current tables and the artist and genre summaries; rows per table."""
    out_dir = out_dir or scratch_path(spark, "artist-gold")
    return refresh.refresh_artist_gold(spark, current_tracks(spark, base_dir),
                                       current_artists(spark, base_dir), out_dir)


def csv_roundtrip(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write track deliveries as CSV files and read them back by header name."""
    out_dir = out_dir or scratch_path(spark, "csv-deliveries")
    raw = feeds.read_table(spark, feeds.table_path(base_dir, "track_feed"))
    csv_deliveries.write_deliveries(raw, feeds.feed_files(spark, base_dir), "tracks",
                                    feeds.TRACK_COLUMNS, out_dir)
    return csv_deliveries.read_deliveries(spark, out_dir, feeds.feed_files(spark, base_dir), feeds.TRACK_COLUMNS)


def csv_scan_inferred(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Track CSV deliveries read by header name with column types inferred
    from the values, as the first silver step of the catalogue once did."""
    text = csv_roundtrip(spark, base_dir, out_dir)
    return csv_deliveries.scan_inferred(text, scratch_path(spark, "csv-one-order"))


def incremental_silver_tracks(spark: SparkSession, base_dir: str, target: str | None = None,
                              files_per_run: int | None = None) -> DataFrame:
    """Load all pending track files into silver, in one run unless
    `files_per_run` is given; the committed silver."""
    ensure_checkpoint_dir(spark)
    target = target or scratch_path(spark, "incremental")
    incremental.load_all(spark, feeds.raw_tracks(spark, base_dir),
                         feeds.feed_files(spark, base_dir), target, files_per_run)
    return incremental.committed_silver(spark, target)


def similar_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five most similar current tracks of every track by audio features."""
    ensure_checkpoint_dir(spark)
    return neighbors.nearest_neighbours(current_tracks(spark, base_dir, columns=validate.AUDIO_FEATURES), "id", k=5)


# ----------------------------------------------------- single operators ----
# Each building block of the silver and gold steps on its own, over every
# raw or silver record: the record id and the columns the operator produces.

def filter_date_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw track records whose release_date has the YYYY[-MM[-DD]] shape."""
    raw = feeds.raw_tracks(spark, base_dir)
    return raw.where(X.is_partial_date("release_date")).select("id", "release_date", "file_id", "line_no")


def filter_digits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw artist records whose popularity is ASCII digits only."""
    raw = feeds.raw_artists(spark, base_dir)
    return raw.where(X.is_digits("popularity")).select("id", "popularity", "file_id", "line_no")


def filter_min_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver tracks released in 1920 or later."""
    return gold.released_since(silver_tracks(spark, base_dir)).select(
        "id", "release_date_clean", "file_id", "line_no")


def complete_partial_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """The date each raw release_date stands for; NULL when it names none."""
    raw = feeds.raw_tracks(spark, base_dir)
    return raw.select("id", "release_date", X.complete_date("release_date").alias("release_date_clean"),
                      "file_id", "line_no")


def cast_track_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw track record typed by the silver contract (NULL where a
    value does not convert)."""
    raw = feeds.raw_tracks(spark, base_dir)
    return raw.select("id", *[validate.typed(c, t).alias(c) for c, t in validate.TRACK_TYPES.items()],
                      "file_id", "line_no")


def cast_artist_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw artist record's followers and popularity typed."""
    raw = feeds.raw_artists(spark, base_dir)
    return raw.select("id", X.to_integral("followers", "bigint").alias("followers"),
                      X.to_integral("popularity", "int").alias("popularity"), "file_id", "line_no")


def release_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return silver_tracks(spark, base_dir).select(
        "id", X.release_year("release_date_clean").alias("release_year"), "file_id", "line_no")


def decade_bucket(spark: SparkSession, base_dir: str) -> DataFrame:
    return silver_tracks(spark, base_dir).select(
        "id", X.floor_to(X.release_year("release_date_clean"), 10).alias("decade"), "file_id", "line_no")


def duration_minutes(spark: SparkSession, base_dir: str) -> DataFrame:
    return silver_tracks(spark, base_dir).select(
        "id", X.to_minutes("duration_ms").alias("duration_minutes"), "file_id", "line_no")


def popularity_bucket(spark: SparkSession, base_dir: str) -> DataFrame:
    return gold_base(spark, base_dir).select(
        "id", "popularity", POPULARITY.label("popularity").alias("popularity_bucket"), "file_id", "line_no")


def instrumentalness_bucket(spark: SparkSession, base_dir: str) -> DataFrame:
    return gold_base(spark, base_dir).select(
        "id", "instrumentalness", INSTRUMENTALNESS.label("instrumentalness").alias("instrumentalness_bucket"),
        "file_id", "line_no")


def band_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each gold-base record's popularity and instrumentalness bands with
    their ordinals (1 for the lowest band)."""
    base = gold_base(spark, base_dir)
    pop, ins = POPULARITY.label("popularity"), INSTRUMENTALNESS.label("instrumentalness")
    return base.select("id", pop.alias("popularity_bucket"), POPULARITY.rank(pop).alias("popularity_rank"),
                       ins.alias("instrumentalness_bucket"),
                       INSTRUMENTALNESS.rank(ins).alias("instrumentalness_rank"), "file_id", "line_no")


def parquet_overwrite(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write silver tracks twice over the same path and read the table back:
    the second write replaces the first."""
    out_dir = out_dir or scratch_path(spark, "overwrite")
    for _ in range(2):
        feeds.write_table(silver_tracks(spark, base_dir), out_dir)
    return feeds.read_table(spark, out_dir)


# ------------------------------------------------------- reference SQL ----
# DuckDB statements of the single-operator queries above.

def _sql_rank(label_sql: str, labels: tuple[str, ...]) -> str:
    whens = " ".join(f"WHEN '{lab}' THEN {i + 1}" for i, lab in enumerate(labels))
    return f"CAST(CASE {label_sql} {whens} ELSE 1 END AS INTEGER)"


_SHAPE_SQL = "coalesce(regexp_full_match(release_date, '[0-9]{4}(-[0-9]{2}){0,2}'), false)"
_TYPED_SQL = ", ".join(f"{validate.sql_typed(c, t)} AS {c}" for c, t in validate.TRACK_TYPES.items())
_POP_BAND_SQL = gold.sql_band("popularity", POPULARITY)
_INS_BAND_SQL = gold.sql_band("instrumentalness", INSTRUMENTALNESS)

OPERATOR_SQL = {
    "filter_date_shape": f"SELECT id, release_date, file_id, line_no FROM ({validate.RAW_TRACKS_SQL}) r "
                         f"WHERE {_SHAPE_SQL}",
    "filter_digits": f"SELECT id, popularity, file_id, line_no FROM ({validate.RAW_ARTISTS_SQL}) r "
                     "WHERE coalesce(regexp_full_match(popularity, '[0-9]+'), false)",
    "filter_min_year": f"SELECT id, release_date_clean, file_id, line_no FROM ({validate.SILVER_TRACKS_SQL}) s "
                       "WHERE release_date_clean >= DATE '1920-01-01'",
    "complete_partial_date": "SELECT id, release_date, CASE WHEN year(d) >= 1 THEN d END AS release_date_clean, "
                             f"file_id, line_no FROM ({validate.CLASSIFIED_TRACKS_SQL}) c",
    "cast_track_columns": f"SELECT id, {_TYPED_SQL}, file_id, line_no FROM ({validate.RAW_TRACKS_SQL}) r",
    "cast_artist_columns": f"SELECT id, {validate.sql_int('followers', 'BIGINT')} AS followers, "
                           f"{validate.sql_int('popularity')} AS popularity, file_id, line_no "
                           f"FROM ({validate.RAW_ARTISTS_SQL}) r",
    "release_year": "SELECT id, CAST(year(release_date_clean) AS INTEGER) AS release_year, file_id, line_no "
                    f"FROM ({validate.SILVER_TRACKS_SQL}) s",
    "decade_bucket": "SELECT id, CAST(floor(year(release_date_clean) / 10) * 10 AS BIGINT) AS decade, "
                     f"file_id, line_no FROM ({validate.SILVER_TRACKS_SQL}) s",
    "duration_minutes": "SELECT id, duration_ms / CAST(60000 AS DOUBLE) AS duration_minutes, file_id, line_no "
                        f"FROM ({validate.SILVER_TRACKS_SQL}) s",
    "popularity_bucket": f"SELECT id, popularity, {_POP_BAND_SQL} AS popularity_bucket, file_id, line_no "
                         f"FROM ({gold.GOLD_BASE_SQL}) b",
    "instrumentalness_bucket": f"SELECT id, instrumentalness, {_INS_BAND_SQL} AS instrumentalness_bucket, "
                               f"file_id, line_no FROM ({gold.GOLD_BASE_SQL}) b",
    "band_rank": f"SELECT id, {_POP_BAND_SQL} AS popularity_bucket, "
                 f"{_sql_rank(_POP_BAND_SQL, POPULARITY.labels)} AS popularity_rank, "
                 f"{_INS_BAND_SQL} AS instrumentalness_bucket, "
                 f"{_sql_rank(_INS_BAND_SQL, INSTRUMENTALNESS.labels)} AS instrumentalness_rank, "
                 f"file_id, line_no FROM ({gold.GOLD_BASE_SQL}) b",
    "parquet_overwrite": validate.SILVER_TRACKS_SQL,
}
