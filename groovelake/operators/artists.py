"""Artist, genre and collaboration reports.

Credits are skewed: one compilation artist is the main artist of about a
tenth of all tracks. Every join keyed by artist id therefore happens after
an aggregation to one row per artist (or per artist and decade), so the join
inputs are unique per key and the heavy artist is reduced by partial
aggregation inside each task before anything is shuffled.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from groovelake.functions import exprs as X
from groovelake.operators.analytics import sql_parse_list, with_decade
from groovelake.operators.gold import sql_rounded_mean
from groovelake.operators.validate import SILVER_ARTISTS_SQL
from groovelake.operators.versions import ARTIST_LATEST_VERSION_SQL, TRACK_LATEST_VERSION_SQL
from groovelake.operators.graph import connected_components
from groovelake.operators.influence import page_rank
from groovelake.operators.joins import join_dimension
from groovelake.session import materialize


# ------------------------------------------------------------- credits ----

def track_artist_credits(current: DataFrame) -> DataFrame:
    """One row per track and credited artist id, with its position (1 is the
    main artist) and the artist name at the same position, if any."""
    names = X.parse_list_literal("artists")
    exploded = current.select(F.col("id").alias("track_id"), names.alias("names"),
                              F.posexplode(X.parse_list_literal("id_artists")).alias("pos", "artist_id"))
    return exploded.select("track_id", (F.col("pos") + 1).cast("int").alias("position"),
                           "artist_id", F.get(F.col("names"), F.col("pos")).alias("artist_name"))


def credited_pairs(credits: DataFrame) -> DataFrame:
    """Distinct (track_id, artist_id): an artist credited twice counts once."""
    return credits.select("track_id", "artist_id").distinct()


def with_main_artist(current: DataFrame) -> DataFrame:
    return current.withColumn("main_artist_id", X.first_list_item("id_artists"))


def main_artist_summary(current: DataFrame) -> DataFrame:
    tracks = with_main_artist(current).where(F.col("main_artist_id").isNotNull())
    year = X.release_year("release_date_clean")
    return (tracks.groupBy(F.col("main_artist_id").alias("artist_id"))
            .agg(F.count(F.lit(1)).alias("tracks"),
                 X.rounded_mean("popularity", 2).alias("avg_popularity"),
                 F.count_if(F.col("explicit") == 1).alias("explicit_tracks"),
                 F.min(year).alias("first_year"), F.max(year).alias("last_year")))


def artist_track_summary(current: DataFrame, current_artists: DataFrame) -> DataFrame:
    """Every credited artist with its profile and the mean popularity of the
    distinct tracks crediting it."""
    credits = track_artist_credits(current)
    pops = current.select(F.col("id").alias("track_id"), "popularity")
    per_artist = (credited_pairs(credits).join(pops, "track_id")
                  .groupBy("artist_id")
                  .agg(F.count(F.lit(1)).alias("tracks"),
                       X.rounded_mean("popularity", 2).alias("avg_track_popularity")))
    profile = current_artists.select(F.col("id").alias("artist_id"), "name", "followers",
                                     F.col("popularity").alias("artist_popularity"))
    return per_artist.join(profile, "artist_id", "left").select(
        "artist_id", "name", "followers", "artist_popularity", "tracks", "avg_track_popularity")


def orphan_artist_refs(current: DataFrame, raw_artists: DataFrame) -> DataFrame:
    """Credited artist ids never delivered as artists, with their track count."""
    per_artist = (credited_pairs(track_artist_credits(current))
                  .groupBy("artist_id").agg(F.count(F.lit(1)).alias("tracks")))
    delivered = raw_artists.select(F.col("id").alias("artist_id"))
    return per_artist.join(delivered, "artist_id", "left_anti")


def artists_without_tracks(current: DataFrame, current_artists: DataFrame) -> DataFrame:
    credited = track_artist_credits(current).select(F.col("artist_id").alias("id")).distinct()
    return current_artists.join(credited, "id", "left_anti").select("id", "name", "followers")


# -------------------------------------------------------------- genres ----

def artist_genres(current_artists: DataFrame) -> DataFrame:
    """One row per artist and distinct genre of its list, exactly as written."""
    return (current_artists.select(F.col("id").alias("artist_id"),
                                   F.explode(F.array_distinct(X.parse_list_literal("genres")))
                                   .alias("genre")))


def _tracks_per_main_artist(current: DataFrame, keys: list[Column | str]) -> DataFrame:
    tracks = with_main_artist(current).where(F.col("main_artist_id").isNotNull())
    return (tracks.groupBy(F.col("main_artist_id").alias("artist_id"), *keys)
            .agg(F.count(F.lit(1)).alias("tracks"),
                 F.sum("popularity").alias("pop_sum"),
                 F.count("popularity").alias("pop_n")))


def genre_track_summary(current: DataFrame, current_artists: DataFrame) -> DataFrame:
    """Tracks per genre of their main artist. Each track has one main artist
    and an artist lists a genre once, so per-artist totals add up exactly."""
    per_artist = _tracks_per_main_artist(current, [])
    joined = per_artist.join(artist_genres(current_artists), "artist_id")
    mean = F.sum("pop_sum") / F.sum("pop_n")
    return (joined.groupBy("genre")
            .agg(F.sum("tracks").cast("bigint").alias("tracks"),
                 X.rounded(mean, 2).alias("avg_popularity"),
                 F.count(F.lit(1)).alias("artists")))


def genre_decade_share(current: DataFrame, current_artists: DataFrame) -> DataFrame:
    dated = with_decade(current)
    per_artist = _tracks_per_main_artist(dated, ["decade"])
    per_genre = (per_artist.join(artist_genres(current_artists), "artist_id")
                 .groupBy("decade", "genre").agg(F.sum("tracks").cast("bigint").alias("tracks")))
    totals = dated.groupBy("decade").agg(F.count(F.lit(1)).alias("decade_tracks"))
    return (per_genre.join(totals, "decade")
            .select("decade", "genre", "tracks",
                    F.round(F.col("tracks") / F.col("decade_tracks"), 4).alias("share")))


def genre_popularity_trend(current: DataFrame, current_artists: DataFrame) -> DataFrame:
    """Tracks and their mean popularity per genre of the main artist and release year."""
    per_artist = _tracks_per_main_artist(with_decade(current), ["release_year"])
    return (per_artist.join(artist_genres(current_artists), "artist_id").groupBy("genre", "release_year")
            .agg(F.sum("tracks").cast("bigint").alias("tracks"),
                 X.rounded(F.try_divide(F.sum("pop_sum"), F.sum("pop_n")), 2).alias("avg_popularity")))


def popularity_history_by_genre(silver_artists: DataFrame, files: DataFrame) -> DataFrame:
    """After each delivery, how many artists list each genre and their mean
    popularity, every artist standing as last delivered.

    An artist's version adds to its genres when it is delivered and is taken
    off when the next one replaces it. Summed per genre and delivery, these
    changes are few; running sums over them give the state after each delivery.
    """
    last = (silver_artists.groupBy("id", "file_id").agg(F.max(F.struct("line_no", "popularity", "genres")).alias("v"))
            .select("id", "file_id", "v.popularity", "v.genres"))
    # One row per delivered file is ordered here, not artists.
    deliveries = (files.join(last.select("file_id").distinct(), "file_id", "left_semi").select(
        "file_id", "extracted_at", F.row_number().over(Window.orderBy("extracted_at", "file_id")).alias("at")))
    replaced = F.lead("at").over(Window.partitionBy("id").orderBy("at"))
    changes = (join_dimension(last, deliveries, "file_id").withColumn("replaced", replaced)
               .select("popularity", "at", "replaced", F.explode(F.array_distinct(X.parse_list_literal("genres"))).alias("genre"))
               .select("genre", F.explode(F.array(
                   F.struct("at", F.lit(1).alias("artists"), F.col("popularity").alias("total")),
                   F.struct(F.col("replaced").alias("at"), F.lit(-1).alias("artists"), (-F.col("popularity")).alias("total"))))
                   .alias("c")).where("c.at is not null")
               .groupBy("genre", "c.at").agg(F.sum("c.artists").alias("artists"), F.sum("c.total").alias("total")))
    by_time = Window.partitionBy("genre").orderBy("at")
    states = changes.select("genre", "at", F.lead("at").over(by_time).alias("next"), F.sum("artists").over(by_time).alias("artists"),
                            F.sum("total").over(by_time).alias("total")).where("artists > 0")
    until = F.coalesce(F.col("next") - 1, F.lit(deliveries.count()).cast("int"))
    return (states.withColumn("at", F.explode(F.sequence("at", until))).join(deliveries, "at")
            .select("file_id", "genre", "extracted_at", "artists",
                    X.rounded(F.col("total") / F.col("artists"), 2).alias("avg_popularity")))


def genre_cooccurrence(current_artists: DataFrame) -> DataFrame:
    """Artists listing both genres of each unordered pair. Pairs are built
    inside each artist's own (short) genre list."""
    genres = F.array_sort(F.array_distinct(X.parse_list_literal("genres")))
    pairs = F.expr("""flatten(transform(g, (x, i) ->
                        transform(slice(g, i + 2, size(g)), y -> named_struct('a', x, 'b', y))))""")
    listed = current_artists.select(genres.alias("g")).where(F.size("g") >= 2)
    return (listed.select(F.explode(pairs).alias("p"))
            .groupBy(F.col("p.a").alias("genre_a"), F.col("p.b").alias("genre_b"))
            .agg(F.count(F.lit(1)).alias("artists")))


# ------------------------------------------------------------- artists ----

def followers_band_summary(current_artists: DataFrame) -> DataFrame:
    f = F.col("followers")
    # floor(log10(f)) is the digit count minus one; counting digits is exact
    # where a floating-point logarithm can round up just below a power of 10.
    band = (F.when(f >= 1, F.length(f.cast("string")) - 1).when(f == 0, F.lit(-1))).cast("int")
    return (current_artists.groupBy(band.alias("band"))
            .agg(F.count(F.lit(1)).alias("artists"),
                 X.rounded_mean("popularity", 2).alias("avg_popularity")))


def top_artists_by_followers(current_artists: DataFrame, n: int = 100) -> DataFrame:
    """Global top-n: Spark plans the sort-and-limit as a per-task top-n and a
    final merge, never a full sort."""
    ranked = (current_artists.where(F.col("followers").isNotNull())
              .orderBy(F.col("followers").desc(), F.col("id").asc()).limit(n))
    w = Window.orderBy(F.col("followers").desc(), F.col("id").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "id", "name", "followers")


def artist_name_conflicts(silver_artists: DataFrame) -> DataFrame:
    """Artists delivered under two or more distinct exact names, and whether
    the names differ only in case and surrounding space."""
    names = silver_artists.where(F.col("name").isNotNull()).select("id", "name").distinct()
    folded = _fold_name(F.col("name"))
    return (names.groupBy("id")
            .agg(F.count(F.lit(1)).alias("names"),
                 F.count_distinct(folded).alias("folded"))
            .where(F.col("names") >= 2)
            .select("id", "names", (F.col("folded") == 1).alias("case_only")))


@F.pandas_udf(T.StringType())
def _fold_name(names: pd.Series) -> pd.Series:
    """Case folding and trimming of surrounding white space, with Python's
    Unicode definitions of both."""
    return names.str.casefold().str.strip()


@F.pandas_udf(T.StringType())
def _normalize_title(titles: pd.Series) -> pd.Series:
    """NFKC, case folding, trimming and single spaces, with Python's Unicode
    definitions of case and white space."""
    folded = titles.str.normalize("NFKC").str.casefold()
    return folded.str.split().str.join(" ")


def near_duplicate_tracks(current: DataFrame) -> DataFrame:
    """Distinct track ids sharing normalised title and main artist."""
    keyed = (with_main_artist(current)
             .select("id", _normalize_title(F.col("name")).alias("group_title"), "main_artist_id")
             .where((F.col("group_title") != "") & F.col("main_artist_id").isNotNull()))
    sizes = (keyed.groupBy("group_title", "main_artist_id")
             .agg(F.count(F.lit(1)).alias("group_size"))
             .where(F.col("group_size") >= 2))
    return keyed.join(sizes, ["group_title", "main_artist_id"]) \
        .select("id", "group_title", "main_artist_id", "group_size")


# -------------------------------------------------------- collaboration ----

def collab_pairs(current: DataFrame) -> DataFrame:
    """Distinct tracks crediting both artists of each unordered pair. Pairs
    come from each track's own artist list."""
    ids = F.array_sort(F.array_distinct(X.parse_list_literal("id_artists")))
    pairs = F.expr("""flatten(transform(a, (x, i) ->
                        transform(slice(a, i + 2, size(a)), y -> named_struct('a', x, 'b', y))))""")
    listed = current.select(ids.alias("a")).where(F.size("a") >= 2)
    return (listed.select(F.explode(pairs).alias("p"))
            .groupBy(F.col("p.a").alias("artist_a"), F.col("p.b").alias("artist_b"))
            .agg(F.count(F.lit(1)).alias("tracks")))


def collab_components(current: DataFrame) -> DataFrame:
    """Connected components of the co-credit graph, labelled by their smallest
    artist id. An artist without co-credits is a component alone."""
    credited = track_artist_credits(current).select(F.col("artist_id").alias("node")).distinct()
    linked = connected_components(collab_pairs(current), "artist_a", "artist_b")
    labels = materialize(credited.join(linked, "node", "left")
                         .select("node", F.coalesce("component", "node").alias("label")), "collab-labels")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("artist_id"), F.col("label").alias("component_id"), "component_size")


def artist_influence(current: DataFrame) -> DataFrame:
    """How central each credited artist is in the network of collaborations:
    the artist's PageRank, collaborations weighted by their tracks."""
    credited = track_artist_credits(current).select("artist_id").distinct()
    pairs = collab_pairs(current).toDF("a", "b", "weight")
    return page_rank(credited, pairs).toDF("artist_id", "influence")


# ------------------------------------------------------- reference SQL ----

_CURRENT = f"({TRACK_LATEST_VERSION_SQL})"
_ARTISTS = f"({ARTIST_LATEST_VERSION_SQL})"

TRACK_ARTIST_CREDITS_SQL = f"""
SELECT id AS track_id, CAST(i AS INTEGER) AS position, ids[i] AS artist_id, names[i] AS artist_name
FROM (SELECT id, {sql_parse_list('id_artists')} AS ids, {sql_parse_list('artists')} AS names
      FROM {_CURRENT} c) t, LATERAL generate_series(1, len(ids)) g(i)
"""

_CREDITS = f"({TRACK_ARTIST_CREDITS_SQL})"
_MAIN = f"""(SELECT *, {sql_parse_list('id_artists')}[1] AS main_artist_id FROM {_CURRENT} c)"""

MAIN_ARTIST_SUMMARY_SQL = f"""
SELECT main_artist_id AS artist_id, count(*) AS tracks,
       {sql_rounded_mean('popularity', 2)} AS avg_popularity,
       count(*) FILTER (WHERE explicit = 1) AS explicit_tracks,
       CAST(min(year(release_date_clean)) AS INTEGER) AS first_year,
       CAST(max(year(release_date_clean)) AS INTEGER) AS last_year
FROM {_MAIN} m WHERE main_artist_id IS NOT NULL GROUP BY main_artist_id
"""

ARTIST_TRACK_SUMMARY_SQL = f"""
WITH p AS (SELECT DISTINCT track_id, artist_id FROM {_CREDITS} c),
t AS (SELECT p.artist_id, count(*) AS tracks, {sql_rounded_mean('c.popularity', 2)} AS avg_track_popularity
      FROM p JOIN {_CURRENT} c ON c.id = p.track_id GROUP BY p.artist_id)
SELECT t.artist_id, a.name, a.followers, a.popularity AS artist_popularity, t.tracks,
       t.avg_track_popularity
FROM t LEFT JOIN {_ARTISTS} a ON a.id = t.artist_id
"""

ORPHAN_ARTIST_REFS_SQL = f"""
SELECT artist_id, count(DISTINCT track_id) AS tracks FROM {_CREDITS} c
WHERE artist_id NOT IN (SELECT id FROM artist_feed WHERE id IS NOT NULL)
GROUP BY artist_id
"""

ARTISTS_WITHOUT_TRACKS_SQL = f"""
SELECT id, name, followers FROM {_ARTISTS} a
WHERE id NOT IN (SELECT artist_id FROM {_CREDITS} c WHERE artist_id IS NOT NULL)
"""

ARTIST_GENRES_SQL = f"""
SELECT DISTINCT id AS artist_id, unnest({sql_parse_list('genres')}) AS genre FROM {_ARTISTS} a
"""

GENRE_TRACK_SUMMARY_SQL = f"""
SELECT g.genre, count(DISTINCT m.id) AS tracks, {sql_rounded_mean('m.popularity', 2)} AS avg_popularity,
       count(DISTINCT m.main_artist_id) AS artists
FROM {_MAIN} m JOIN ({ARTIST_GENRES_SQL}) g ON g.artist_id = m.main_artist_id
GROUP BY g.genre
"""

GENRE_DECADE_SHARE_SQL = f"""
WITH d AS (SELECT *, CAST(floor(year(release_date_clean) / 10) * 10 AS BIGINT) AS decade
           FROM {_MAIN} m WHERE release_date_clean >= DATE '1920-01-01'),
tot AS (SELECT decade, count(*) AS n FROM d GROUP BY decade)
SELECT d.decade, g.genre, count(*) AS tracks, round(count(*) / any_value(tot.n), 4) AS share
FROM d JOIN ({ARTIST_GENRES_SQL}) g ON g.artist_id = d.main_artist_id JOIN tot ON tot.decade = d.decade
GROUP BY d.decade, g.genre
"""

GENRE_POPULARITY_TREND_SQL = f"""
SELECT g.genre, CAST(year(m.release_date_clean) AS INTEGER) AS release_year, count(*) AS tracks,
       {sql_rounded_mean('m.popularity', 2)} AS avg_popularity
FROM {_MAIN} m JOIN ({ARTIST_GENRES_SQL}) g ON g.artist_id = m.main_artist_id
WHERE m.release_date_clean >= DATE '1920-01-01' GROUP BY 1, 2
"""

ARTIST_POPULARITY_HISTORY_BY_GENRE_SQL = f"""
WITH v AS (SELECT s.*, f.extracted_at FROM ({SILVER_ARTISTS_SQL}) s JOIN feed_files f ON f.file_id = s.file_id),
d AS (SELECT DISTINCT file_id, extracted_at FROM v),
state AS (SELECT d.file_id, d.extracted_at, v.id, v.popularity, v.genres
          FROM d JOIN v ON (v.extracted_at, v.file_id) <= (d.extracted_at, d.file_id)
          QUALIFY row_number() OVER (PARTITION BY d.file_id, v.id
                                     ORDER BY v.extracted_at DESC, v.file_id DESC, v.line_no DESC) = 1)
SELECT file_id, genre, any_value(extracted_at) AS extracted_at, count(*) AS artists,
       {sql_rounded_mean('popularity', 2)} AS avg_popularity
FROM (SELECT file_id, extracted_at, popularity, unnest(list_distinct({sql_parse_list('genres')})) AS genre FROM state) g
GROUP BY file_id, genre
"""

GENRE_COOCCURRENCE_SQL = f"""
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS artists
FROM ({ARTIST_GENRES_SQL}) a JOIN ({ARTIST_GENRES_SQL}) b
  ON a.artist_id = b.artist_id AND a.genre < b.genre
GROUP BY 1, 2
"""

FOLLOWERS_BAND_SUMMARY_SQL = f"""
SELECT CAST(CASE WHEN followers >= 1 THEN length(CAST(followers AS VARCHAR)) - 1
                 WHEN followers = 0 THEN -1 END AS INTEGER) AS band,
       count(*) AS artists, {sql_rounded_mean('popularity', 2)} AS avg_popularity
FROM {_ARTISTS} a GROUP BY 1
"""

TOP_ARTISTS_BY_FOLLOWERS_SQL = f"""
SELECT CAST(rk AS INTEGER) AS rank, id, name, followers FROM (
  SELECT *, row_number() OVER (ORDER BY followers DESC, id) AS rk
  FROM {_ARTISTS} a WHERE followers IS NOT NULL) t WHERE rk <= 100
"""

ARTIST_NAME_CONFLICTS_SQL = f"""
SELECT id, count(DISTINCT name) AS names, count(DISTINCT lower(trim(name))) = 1 AS case_only
FROM ({SILVER_ARTISTS_SQL}) s WHERE name IS NOT NULL GROUP BY id HAVING count(DISTINCT name) >= 2
"""

COLLAB_PAIRS_SQL = f"""
SELECT a.artist_id AS artist_a, b.artist_id AS artist_b, count(DISTINCT a.track_id) AS tracks
FROM {_CREDITS} a JOIN {_CREDITS} b ON a.track_id = b.track_id AND a.artist_id < b.artist_id
GROUP BY 1, 2
"""
