"""Readers and writers for the catalogue's raw deliveries and derived tables.

Raw deliveries arrive as CSV files: every field is text, columns are matched
by header name, and the loader adds `file_id` and `line_no`. Landed copies of
them are stored as Parquet (`track_feed`, `artist_feed`, plus the `feed_files`
manifest). Every reader here is lazy; filters and projections applied later
reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Canonical column order of a track delivery, as the sender documents it.
TRACK_COLUMNS = [
    "id", "name", "popularity", "duration_ms", "explicit", "artists", "id_artists",
    "release_date", "danceability", "energy", "key", "loudness", "mode", "speechiness",
    "acousticness", "instrumentalness", "liveness", "valence", "tempo", "time_signature",
]
# Canonical column order of an artist delivery.
ARTIST_COLUMNS = ["id", "followers", "genres", "name", "popularity"]
# Columns the loader adds to every landed record.
LOADER_COLUMNS = ["file_id", "line_no"]

ENTITY_TABLES = {"tracks": "track_feed", "artists": "artist_feed"}


def table_path(base_dir: str, name: str) -> str:
    """Path of a landed table `name` inside `base_dir`."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Parquet scan of a landed or derived table."""
    return spark.read.parquet(path)


def empty_as_null(column: str) -> Column:
    """Text column with the empty string read as NULL."""
    c = F.col(column)
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c).alias(column)


def normalize_raw(df: DataFrame, text_columns: list[str]) -> DataFrame:
    """Raw records as the jobs expect them: text columns with empty text as
    NULL, then the loader columns as bigint."""
    return df.select(*[empty_as_null(c) for c in text_columns],
                     *[F.col(c).cast("bigint").alias(c) for c in LOADER_COLUMNS])


def _raw(spark: SparkSession, base_dir: str, table: str, text_columns: list[str]) -> DataFrame:
    return normalize_raw(read_table(spark, table_path(base_dir, table)), text_columns)


def raw_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every track record as text, empty fields as NULL, plus loader columns."""
    return _raw(spark, base_dir, "track_feed", TRACK_COLUMNS)


def raw_artists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every artist record as text, empty fields as NULL, plus loader columns."""
    return _raw(spark, base_dir, "artist_feed", ARTIST_COLUMNS)


def feed_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """The delivery manifest: one row per delivered file."""
    return read_table(spark, table_path(base_dir, "feed_files"))


def write_table(df: DataFrame, path: str) -> None:
    """Replace the Parquet table at `path` with `df` (no partitioning)."""
    df.write.mode("overwrite").parquet(path)


def read_csv(spark: SparkSession, path: str, infer: bool = False, **options: str) -> DataFrame:
    """CSV scan by header names.

    Without `infer` every column is text. Options such as `multiLine`,
    `escape` or `quote` pass through to Spark's CSV reader; `multiLine` makes
    each file a single split, so large deliveries should be many files.
    """
    reader = spark.read.option("header", True).option("inferSchema", infer)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.csv(path)


def string_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
