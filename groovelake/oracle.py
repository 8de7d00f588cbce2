"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state.

Each statement lives beside the code of its query; this module only gathers
them by query name. The statements read the landed tables under their own
names (track_feed, artist_feed, feed_files).
"""

from __future__ import annotations

from groovelake import jobs
from groovelake.operators import analytics, artists, drift, gold, profile, quality, training, validate, versions
from groovelake.plans import refresh, withdrawal
from groovelake.sources import csv_deliveries

ORACLE_SQL: dict[str, str] = {
    "silver_tracks": validate.SILVER_TRACKS_SQL,
    "track_rejects": validate.TRACK_REJECTS_SQL,
    "silver_artists": validate.SILVER_ARTISTS_SQL,
    "artist_rejects": validate.ARTIST_REJECTS_SQL,
    "gold_base": gold.GOLD_BASE_SQL,
    "decade_summary": gold.DECADE_SUMMARY_SQL,
    "explicit_summary": gold.EXPLICIT_SUMMARY_SQL,
    "popularity_summary": gold.POPULARITY_SUMMARY_SQL,
    "instrumentalness_summary": gold.INSTRUMENTALNESS_SUMMARY_SQL,
    "track_latest_version": versions.TRACK_LATEST_VERSION_SQL,
    "artist_latest_version": versions.ARTIST_LATEST_VERSION_SQL,
    "catalogue_as_of": versions.CATALOGUE_AS_OF_SQL,
    "track_history": versions.TRACK_HISTORY_SQL,
    "artist_history": versions.ARTIST_HISTORY_SQL,
    "popularity_changes": versions.POPULARITY_CHANGES_SQL,
    "current_decade_summary": analytics.CURRENT_DECADE_SUMMARY_SQL,
    "validation_audit": quality.VALIDATION_AUDIT_SQL,
    "table_row_counts": quality.TABLE_ROW_COUNTS_SQL,
    "release_date_range": quality.RELEASE_DATE_RANGE_SQL,
    "delivery_audit": quality.DELIVERY_AUDIT_SQL,
    "cast_failures_by_column": quality.CAST_FAILURES_BY_COLUMN_SQL,
    "double_loaded_records": quality.DOUBLE_LOADED_RECORDS_SQL,
    "repeated_track_lines": quality.REPEATED_TRACK_LINES_SQL,
    "feature_range_report": quality.FEATURE_RANGE_REPORT_SQL,
    "header_drift": quality.HEADER_DRIFT_SQL,
    "late_deliveries": quality.LATE_DELIVERIES_SQL,
    "release_precision_by_decade": quality.RELEASE_PRECISION_BY_DECADE_SQL,
    "top_tracks_per_decade": analytics.TOP_TRACKS_PER_DECADE_SQL,
    "popularity_percentile_in_decade": analytics.POPULARITY_PERCENTILE_IN_DECADE_SQL,
    "yearly_popularity_trend": analytics.YEARLY_POPULARITY_TREND_SQL,
    "explicit_share_rolling": analytics.EXPLICIT_SHARE_ROLLING_SQL,
    "decade_feature_profile": analytics.DECADE_FEATURE_PROFILE_SQL,
    "feature_correlations": analytics.FEATURE_CORRELATIONS_SQL,
    "key_mode_distribution": analytics.KEY_MODE_DISTRIBUTION_SQL,
    "tempo_histogram": analytics.TEMPO_HISTOGRAM_SQL,
    "duration_outliers": analytics.DURATION_OUTLIERS_SQL,
    "summary_cube": analytics.SUMMARY_CUBE_SQL,
    "instrumentalness_pivot": analytics.INSTRUMENTALNESS_PIVOT_SQL,
    "distinct_artists_per_decade": analytics.DISTINCT_ARTISTS_PER_DECADE_SQL,
    "popularity_median_by_decade": analytics.POPULARITY_MEDIAN_BY_DECADE_SQL,
    "track_artist_credits": artists.TRACK_ARTIST_CREDITS_SQL,
    "main_artist_summary": artists.MAIN_ARTIST_SUMMARY_SQL,
    "artist_track_summary": artists.ARTIST_TRACK_SUMMARY_SQL,
    "orphan_artist_refs": artists.ORPHAN_ARTIST_REFS_SQL,
    "artists_without_tracks": artists.ARTISTS_WITHOUT_TRACKS_SQL,
    "artist_genres": artists.ARTIST_GENRES_SQL,
    "genre_track_summary": artists.GENRE_TRACK_SUMMARY_SQL,
    "genre_decade_share": artists.GENRE_DECADE_SHARE_SQL,
    "genre_cooccurrence": artists.GENRE_COOCCURRENCE_SQL,
    "followers_band_summary": artists.FOLLOWERS_BAND_SUMMARY_SQL,
    "top_artists_by_followers": artists.TOP_ARTISTS_BY_FOLLOWERS_SQL,
    "artist_name_conflicts": artists.ARTIST_NAME_CONFLICTS_SQL,
    "collab_pairs": artists.COLLAB_PAIRS_SQL,
    "medallion_refresh": refresh.MEDALLION_REFRESH_SQL,
    "medallion_refresh_with_artists": refresh.MEDALLION_REFRESH_WITH_ARTISTS_SQL,
    "csv_roundtrip": csv_deliveries.CSV_ROUNDTRIP_SQL,
    "incremental_silver_tracks": validate.SILVER_TRACKS_SQL,
    "track_rejects_by_file_and_reason": quality.TRACK_REJECTS_BY_FILE_AND_REASON_SQL,
    "tracks_lost_to_validation": quality.TRACKS_LOST_TO_VALIDATION_SQL,
    "catalogue_changes_since": versions.CATALOGUE_CHANGES_SINCE_SQL,
    "genre_popularity_trend": artists.GENRE_POPULARITY_TREND_SQL,
    "artist_popularity_history_by_genre": artists.ARTIST_POPULARITY_HISTORY_BY_GENRE_SQL,
    "artist_gold_refresh": refresh.ARTIST_GOLD_REFRESH_SQL,
    "catalogue_publication_history": versions.CATALOGUE_PUBLICATION_HISTORY_SQL,
    "raw_column_profile": profile.RAW_COLUMN_PROFILE_SQL,
    "delivery_feature_drift": drift.DELIVERY_FEATURE_DRIFT_SQL,
    "track_version_features": training.TRACK_VERSION_FEATURES_SQL,
    "withdraw_delivery": withdrawal.WITHDRAW_DELIVERY_SQL,
    **jobs.OPERATOR_SQL,
}
