"""Silver validation: type raw deliveries and set invalid records aside.

Both splits are narrow (filter and project only, no shuffle): each task
validates the records of its own input split. The valid and rejected sides
are two lazy views of the same classified input, so they always add up to
the raw row count.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groovelake.functions import exprs as X
from groovelake.sources.feeds import ARTIST_COLUMNS, LOADER_COLUMNS, TRACK_COLUMNS

# Typed track columns: integer columns are decimal text truncated to int,
# audio features are doubles.
TRACK_INT_COLUMNS = ["popularity", "duration_ms", "explicit", "key", "mode", "time_signature"]
AUDIO_FEATURES = ["danceability", "energy", "loudness", "speechiness", "acousticness",
                  "instrumentalness", "liveness", "valence", "tempo"]
TRACK_TYPES = {**{c: "int" for c in TRACK_INT_COLUMNS}, **{c: "double" for c in AUDIO_FEATURES}}

# Column order of the silver tracks table.
SILVER_TRACK_COLUMNS = [
    "id", "name", "popularity", "duration_ms", "explicit", "artists", "id_artists",
    "release_date", "release_date_clean", "danceability", "energy", "key", "loudness",
    "mode", "speechiness", "acousticness", "instrumentalness", "liveness", "valence",
    "tempo", "time_signature", "file_id", "line_no",
]
SILVER_ARTIST_COLUMNS = ["id", "followers", "genres", "name", "popularity", "file_id", "line_no"]

# Reasons a record is set aside, in the order they are checked.
BAD_SHAPE, BAD_CALENDAR, BAD_CAST = "bad_shape", "bad_calendar", "bad_cast"
BAD_POPULARITY = "bad_popularity"


def typed(column: Column | str, spark_type: str) -> Column:
    """Typed value of a text column under the silver conversion rules."""
    if spark_type == "double":
        return X.to_double(column)
    return X.to_integral(column, spark_type)


def track_cast_failures(types: dict[str, str] = TRACK_TYPES) -> dict[str, Column]:
    """Per typed column: true when its non-NULL text does not convert."""
    return {c: X.cast_failed(F.col(c), typed(c, t)) for c, t in types.items()}


def _typed_values(raw: list[str], spark_type: str) -> Column:
    """Typed values of several text columns, as an array."""
    return F.transform(F.array(*raw), lambda text: typed(text, spark_type))


def _columns_by_type(types: dict[str, str]) -> dict[str, list[str]]:
    return {t: [c for c, of in types.items() if of == t] for t in dict.fromkeys(types.values())}


def _first_failure(date: Column, values: dict[str, Column], columns: dict[str, list[str]]) -> Column:
    """First failed check, given the completed date and the typed values."""
    filled = lambda array: F.size(F.array_compact(array))
    lost = [filled(F.array(*names)) != filled(values[t]) for t, names in columns.items()]
    return (F.when(~X.is_partial_date("release_date"), F.lit(BAD_SHAPE))
            .when(date.isNull(), F.lit(BAD_CALENDAR))
            .when(functools.reduce(Column.__or__, lost), F.lit(BAD_CAST)))


def track_reject_reason(types: dict[str, str] = TRACK_TYPES) -> Column:
    """First failed check of a raw track record, NULL when it is valid."""
    columns = _columns_by_type(types)
    return _first_failure(X.complete_date("release_date"), {t: _typed_values(names, t) for t, names in columns.items()}, columns)


def clean_tracks(raw: DataFrame, types: dict[str, str] = TRACK_TYPES) -> tuple[DataFrame, DataFrame]:
    """Split raw track records into (silver, rejected).

    Silver holds the typed columns plus `release_date_clean`; rejected keeps
    every input column as read plus `reject_reason`. Nothing is de-duplicated
    or range-checked.
    """
    columns = _columns_by_type(types)
    values = {f"{t}_values": _typed_values(names, t) for t, names in columns.items()}
    # As the output of a generator, the values are computed once per row: they
    # can't be copied into the filters and projections that use them.
    read = raw.select("*", F.inline(F.array(F.struct(
        X.complete_date("release_date").alias("release_date_clean"), *[v.alias(n) for n, v in values.items()]))))
    read = read.withColumn("reject_reason", _first_failure(
        F.col("release_date_clean"), {t: F.col(f"{t}_values") for t in columns}, columns))
    silver = (read.where(F.col("reject_reason").isNull())
              .withColumns({c: F.get(f"{t}_values", F.lit(i)) for t, names in columns.items() for i, c in enumerate(names)})
              .select(*SILVER_TRACK_COLUMNS))
    rejected = (read.where(F.col("reject_reason").isNotNull())
                .select(*TRACK_COLUMNS, *LOADER_COLUMNS, "reject_reason"))
    return silver, rejected


def silver_tracks(raw: DataFrame) -> DataFrame:
    return clean_tracks(raw)[0]


def track_rejects(raw: DataFrame) -> DataFrame:
    return clean_tracks(raw)[1]


def artist_reject_reason() -> Column:
    """First failed check of a raw artist record, NULL when it is valid."""
    popularity = X.to_integral("popularity", "int")
    followers = X.to_integral("followers", "bigint")
    return (F.when(~X.is_digits("popularity"), F.lit(BAD_POPULARITY))
            .when(popularity.isNull() | X.cast_failed(F.col("followers"), followers),
                  F.lit(BAD_CAST)))


def clean_artists(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw artist records into (silver, rejected).

    `followers` is typed from itself as bigint and `popularity` as int
    ('0042' is 42).
    """
    classified = raw.withColumn("reject_reason", artist_reject_reason())
    silver = (classified.where(F.col("reject_reason").isNull())
              .withColumns({"followers": X.to_integral("followers", "bigint"),
                            "popularity": X.to_integral("popularity", "int")})
              .select(*SILVER_ARTIST_COLUMNS))
    rejected = (classified.where(F.col("reject_reason").isNotNull())
                .select(*ARTIST_COLUMNS, *LOADER_COLUMNS, "reject_reason"))
    return silver, rejected


def silver_artists(raw: DataFrame) -> DataFrame:
    return clean_artists(raw)[0]


def artist_rejects(raw: DataFrame) -> DataFrame:
    return clean_artists(raw)[1]


# ------------------------------------------------------- reference SQL ----
# The same rules in DuckDB SQL over the landed tables, used by the tests as an
# independent statement of what the silver split returns.

def sql_int(c: str, sql_type: str = "INTEGER") -> str:
    return f"try_cast(trunc(try_cast({c} AS DECIMAL(38,18))) AS {sql_type})"


def sql_typed(c: str, spark_type: str) -> str:
    return f"try_cast({c} AS DOUBLE)" if spark_type == "double" else sql_int(c)


_SQL_SHAPE = "coalesce(regexp_full_match(release_date, '[0-9]{4}(-[0-9]{2}){0,2}'), false)"
_SQL_COMPLETED = ("try_cast(CASE length(release_date) WHEN 4 THEN release_date || '-01-01' "
                  "WHEN 7 THEN release_date || '-01' ELSE release_date END AS DATE)")

RAW_TRACKS_SQL = ("SELECT " + ", ".join(f"nullif({c}, '') AS {c}" for c in TRACK_COLUMNS)
                  + ", file_id, line_no FROM track_feed")

CLASSIFIED_TRACKS_SQL = f"""
SELECT *, CASE WHEN NOT shape_ok THEN 'bad_shape'
               WHEN d IS NULL OR year(d) < 1 THEN 'bad_calendar'
               WHEN {" OR ".join(f"({c} IS NOT NULL AND {sql_typed(c, t)} IS NULL)"
                                 for c, t in TRACK_TYPES.items())} THEN 'bad_cast'
          END AS reject_reason
FROM (SELECT *, {_SQL_SHAPE} AS shape_ok,
             CASE WHEN {_SQL_SHAPE} THEN {_SQL_COMPLETED} END AS d
      FROM ({RAW_TRACKS_SQL}) raw) checked
"""

SILVER_TRACKS_SQL = ("SELECT " + ", ".join(
    sql_typed(c, TRACK_TYPES[c]) + f" AS {c}" if c in TRACK_TYPES
    else ("d AS release_date_clean" if c == "release_date_clean" else c)
    for c in SILVER_TRACK_COLUMNS) + f" FROM ({CLASSIFIED_TRACKS_SQL}) c WHERE reject_reason IS NULL")

TRACK_REJECTS_SQL = ("SELECT " + ", ".join(TRACK_COLUMNS + LOADER_COLUMNS + ["reject_reason"])
                     + f" FROM ({CLASSIFIED_TRACKS_SQL}) c WHERE reject_reason IS NOT NULL")

RAW_ARTISTS_SQL = ("SELECT " + ", ".join(f"nullif({c}, '') AS {c}" for c in ARTIST_COLUMNS)
                   + ", file_id, line_no FROM artist_feed")

CLASSIFIED_ARTISTS_SQL = f"""
SELECT *, CASE WHEN NOT coalesce(regexp_full_match(popularity, '[0-9]+'), false) THEN 'bad_popularity'
               WHEN {sql_int('popularity')} IS NULL
                 OR (followers IS NOT NULL AND {sql_int('followers', 'BIGINT')} IS NULL) THEN 'bad_cast'
          END AS reject_reason
FROM ({RAW_ARTISTS_SQL}) raw
"""

SILVER_ARTISTS_SQL = f"""
SELECT id, {sql_int('followers', 'BIGINT')} AS followers, genres, name,
       {sql_int('popularity')} AS popularity, file_id, line_no
FROM ({CLASSIFIED_ARTISTS_SQL}) c WHERE reject_reason IS NULL
"""

ARTIST_REJECTS_SQL = ("SELECT " + ", ".join(ARTIST_COLUMNS + LOADER_COLUMNS + ["reject_reason"])
                      + f" FROM ({CLASSIFIED_ARTISTS_SQL}) c WHERE reject_reason IS NOT NULL")
