"""Training data from re-delivered records, free of later knowledge."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from groovelake.functions import exprs as X
from groovelake.operators import versions
from groovelake.operators.analytics import sql_parse_list
from groovelake.operators.validate import SILVER_TRACKS_SQL
from groovelake.operators.versions import ARTIST_HISTORY_SQL, sql_history

DAY_MICROS = 86_400_000_000


def track_version_features(silver_tracks: DataFrame, silver_artists: DataFrame, files: DataFrame) -> DataFrame:
    """One row per track version that has an earlier one: its popularity, the
    one before, and what was known of track and main artist at its snapshot.

    An artist version is valid from its snapshot until the next, so at most one
    matches each track version. The join is an ordinary one on the artist id:
    adaptive execution splits the compilation artist's tracks over many tasks.
    """
    tracks = versions.history(silver_tracks, files, ["popularity", "release_date_clean", "id_artists"])
    order = Window.partitionBy("id").orderBy("valid_from", "file_id")
    since = F.unix_micros("valid_from") - F.unix_micros(F.lag("valid_from").over(order))
    later = tracks.select(
        "id", "file_id", F.col("valid_from").alias("extracted_at"), "popularity",
        F.lag("popularity").over(order).alias("previous_popularity"),
        (since / F.lit(DAY_MICROS)).alias("days_since_previous"),
        X.release_year("release_date_clean").alias("release_year"),
        X.first_list_item("id_artists").alias("artist_id")).where(F.col("days_since_previous").isNotNull())
    known = versions.history(silver_artists, files, ["followers", "popularity"]).select(
        F.col("id").alias("known_id"), "valid_from", "valid_to", F.col("followers").alias("artist_followers"),
        F.col("popularity").alias("artist_popularity"))
    at_snapshot = ((F.col("artist_id") == F.col("known_id")) & (F.col("valid_from") <= F.col("extracted_at"))
                   & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("extracted_at"))))
    return later.join(known, at_snapshot, "left").drop("artist_id", "known_id", "valid_from", "valid_to")


# ------------------------------------------------------- reference SQL ----

TRACK_VERSION_FEATURES_SQL = f"""
WITH t AS (SELECT *, lag(popularity) OVER w AS previous_popularity, lag(valid_from) OVER w AS previous_from,
                  {sql_parse_list('id_artists')}[1] AS artist_id
           FROM ({sql_history(SILVER_TRACKS_SQL, ["popularity", "release_date_clean", "id_artists"])}) h
           WINDOW w AS (PARTITION BY id ORDER BY valid_from, file_id)),
a AS (SELECT t.id, t.file_id, h.followers, h.popularity,
             row_number() OVER (PARTITION BY t.id, t.file_id ORDER BY h.valid_from DESC, h.file_id DESC) AS rn
      FROM t JOIN ({ARTIST_HISTORY_SQL}) h ON h.id = t.artist_id AND h.valid_from <= t.valid_from)
SELECT t.id, t.file_id, t.valid_from AS extracted_at, t.popularity, t.previous_popularity,
       (epoch_us(t.valid_from) - epoch_us(t.previous_from)) / {DAY_MICROS}.0::DOUBLE AS days_since_previous,
       CAST(year(t.release_date_clean) AS INTEGER) AS release_year,
       a.followers AS artist_followers, a.popularity AS artist_popularity
FROM t LEFT JOIN a ON a.id = t.id AND a.file_id = t.file_id AND a.rn = 1
WHERE t.previous_from IS NOT NULL
"""
