"""Analytical reports over the current catalogue and the gold base.

Patterns used throughout, chosen so no single task ever holds a whole decade
(a decade may hold a third of all tracks):

* distributions (ranks, medians, percentiles) are computed on per-value
  counts, which are bounded by the number of distinct values, and joined back
  to the tracks when a per-track answer is needed;
* per-group top-k uses a `row_number` filter, which Spark plans with a
  partial group limit before the shuffle;
* windows over time run on per-year aggregates, never on track rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groovelake.functions import exprs as X
from groovelake.functions.bands import INSTRUMENTALNESS, POPULARITY
from groovelake.operators.gold import GOLD_BASE_SQL, released_since, sql_band, sql_rounded_mean
from groovelake.operators.joins import join_dimension
from groovelake.operators.validate import AUDIO_FEATURES, SILVER_TRACKS_SQL
from groovelake.operators.versions import TRACK_LATEST_VERSION_SQL


def with_decade(df: DataFrame, min_year: int = 1920) -> DataFrame:
    """Rows released since `min_year` with `release_year` and `decade`."""
    year = X.release_year("release_date_clean")
    return released_since(df, year=min_year).withColumns(
        {"release_year": year, "decade": X.floor_to(year, 10)})


def top_per_group(df: DataFrame, group: str, order: list[Column], n: int) -> DataFrame:
    """The first `n` rows of each group in `order`, with `rank` from 1."""
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def top_tracks_per_decade(current: DataFrame, n: int = 10) -> DataFrame:
    tracks = with_decade(current).where(F.col("popularity").isNotNull())
    top = top_per_group(tracks, "decade", [F.col("popularity").desc(), F.col("id").asc()], n)
    return top.select("decade", F.col("rank").cast("int"), "id", "name", "popularity")


def value_counts(df: DataFrame, group: str, value: str) -> DataFrame:
    """Rows per (group, value) with the running count of smaller values and
    the group size. Bounded by the distinct values per group."""
    counts = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("cnt"))
    upto = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    return counts.withColumns({
        "cum": F.sum("cnt").over(upto),
        "group_n": F.sum("cnt").over(Window.partitionBy(group)),
    }).withColumn("below", F.col("cum") - F.col("cnt"))


def popularity_percentile_in_decade(current: DataFrame) -> DataFrame:
    """pct_rank = tracks of the decade with lower popularity / (tracks - 1)."""
    tracks = with_decade(current).where(F.col("popularity").isNotNull()) \
        .select("id", "decade", "popularity")
    dist = value_counts(tracks, "decade", "popularity").select(
        "decade", "popularity",
        F.when(F.col("group_n") > 1, F.col("below") / (F.col("group_n") - 1))
        .otherwise(F.lit(0.0)).alias("pct_rank"))
    return join_dimension(tracks, dist, ["decade", "popularity"]) \
        .select("id", "decade", "popularity", "pct_rank")


def yearly_popularity_trend(current: DataFrame) -> DataFrame:
    years = (with_decade(current).groupBy("release_year")
             .agg(F.count(F.lit(1)).alias("tracks"),
                  F.avg("popularity").alias("avg_popularity")))
    ordered = Window.orderBy("release_year")
    last5 = Window.orderBy("release_year").rangeBetween(-4, 0)
    return years.select(
        "release_year", "tracks", "avg_popularity",
        (F.col("avg_popularity") - F.lag("avg_popularity").over(ordered)).alias("prev_change"),
        F.avg("avg_popularity").over(last5).alias("moving_avg_5y"))


def explicit_share_rolling(current: DataFrame) -> DataFrame:
    years = (with_decade(current).where(F.col("explicit").isNotNull())
             .groupBy("release_year")
             .agg(F.count(F.lit(1)).alias("tracks"),
                  F.count_if(F.col("explicit") == 1).alias("explicit_tracks")))
    last10 = Window.orderBy("release_year").rangeBetween(-9, 0)
    return years.select(
        "release_year", "tracks", "explicit_tracks",
        (F.col("explicit_tracks") / F.col("tracks")).alias("share"),
        (F.sum("explicit_tracks").over(last10) / F.sum("tracks").over(last10))
        .alias("rolling_share_10y"))


def decade_feature_profile(current: DataFrame, features: list[str] = AUDIO_FEATURES) -> DataFrame:
    """n, mean, sample stddev, min and max of each feature per decade over
    values that are neither NULL nor NaN. One aggregate, then unpivoted."""
    base = with_decade(current)
    aggs = []
    for f in features:
        v = F.when(X.is_number(f), F.col(f))
        aggs += [F.count(v).alias(f"{f}__n"), F.avg(v).alias(f"{f}__mean"),
                 F.stddev_samp(v).alias(f"{f}__sd"), F.min(v).alias(f"{f}__min"),
                 F.max(v).alias(f"{f}__max")]
    wide = base.groupBy("decade").agg(*aggs)
    rows = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"{f}__n").alias("n"),
                              F.col(f"{f}__mean").alias("mean"),
                              F.when(F.col(f"{f}__n") >= 2, F.col(f"{f}__sd")).alias("stddev"),
                              F.col(f"{f}__min").alias("min"), F.col(f"{f}__max").alias("max"))
                     for f in features])
    return wide.select("decade", F.inline(rows))


def feature_correlations(current: DataFrame, features: list[str] = AUDIO_FEATURES) -> DataFrame:
    """Pearson correlation of every feature pair over tracks where both are
    numbers; all 36 pairs in one aggregate."""
    pairs = [(a, b) for i, a in enumerate(features) for b in features[i + 1:]]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        both = X.is_number(a) & X.is_number(b)
        aggs += [F.count_if(both).alias(f"n{i}"),
                 F.corr(F.when(both, F.col(a)), F.when(both, F.col(b))).alias(f"r{i}")]
    wide = current.agg(*aggs)
    rows = []
    for i, (a, b) in enumerate(pairs):
        r = F.col(f"r{i}")
        ok = (F.col(f"n{i}") >= 2) & r.isNotNull() & ~F.isnan(r)
        rows.append(F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"),
                             F.col(f"n{i}").alias("n"), F.when(ok, r).alias("correlation")))
    return wide.select(F.inline(F.array(*rows)))


def key_mode_distribution(current: DataFrame) -> DataFrame:
    counts = current.groupBy("key", "mode").agg(F.count(F.lit(1)).alias("tracks"))
    total = F.sum("tracks").over(Window.partitionBy())
    return counts.withColumn("share", F.round(F.col("tracks") / total, 4))


def tempo_histogram(current: DataFrame, width: int = 10) -> DataFrame:
    tracks = with_decade(current).where(X.is_number("tempo") & (F.col("tempo") > 0))
    bin_start = (F.floor(F.col("tempo") / width) * width).cast("int")
    return tracks.groupBy("decade", bin_start.alias("bin_start")) \
        .agg(F.count(F.lit(1)).alias("tracks"))


def duration_outliers(current: DataFrame, threshold: float = 3.0) -> DataFrame:
    tracks = with_decade(current).where(F.col("duration_ms").isNotNull()) \
        .select("id", "decade", "duration_ms")
    stats = (tracks.groupBy("decade")
             .agg(F.count(F.lit(1)).alias("n"), F.avg("duration_ms").alias("mu"),
                  F.stddev_samp("duration_ms").alias("sd"))
             .where((F.col("n") >= 2) & (F.col("sd") > 0)))
    z = (F.col("duration_ms") - F.col("mu")) / F.col("sd")
    return (join_dimension(tracks, stats, "decade")
            .select("id", "decade", "duration_ms", z.alias("z"))
            .where(F.abs("z") > threshold))


def summary_cube(base: DataFrame) -> DataFrame:
    """Counts and mean popularity over all grouping sets of decade, explicit
    flag and popularity band. grouping_id bits: 4 decade, 2 explicit, 1 band."""
    banded = base.withColumn("popularity_bucket", POPULARITY.label("popularity"))
    return (banded.cube("decade", "explicit", "popularity_bucket")
            .agg(F.grouping_id().cast("int").alias("grouping_id"),
                 F.count(F.lit(1)).alias("total_tracks"),
                 X.rounded_mean("popularity", 2).alias("avg_popularity")))


def instrumentalness_pivot(base: DataFrame) -> DataFrame:
    """Decades by instrumentalness band counts, one column per band."""
    labels = list(INSTRUMENTALNESS.labels)
    names = ["mostly_vocal", "slightly_instrum", "balanced", "mostly_instrum", "instrumental"]
    banded = base.withColumn("band", INSTRUMENTALNESS.label("instrumentalness"))
    wide = banded.groupBy("decade").pivot("band", labels).agg(F.count(F.lit(1)))
    return wide.select("decade", *[F.coalesce(F.col(f"`{lab}`"), F.lit(0)).cast("bigint").alias(n)
                                   for lab, n in zip(labels, names)])


def credits_by_decade(base: DataFrame) -> DataFrame:
    """(decade, position, artist_id) for every credit of the base rows; a row
    without credits keeps its decade, with NULLs."""
    return base.select("decade", F.posexplode_outer(X.parse_list_literal("id_artists"))
                       .alias("pos", "artist_id"))


def distinct_artists_per_decade(base: DataFrame) -> DataFrame:
    credits = credits_by_decade(base)
    return credits.groupBy("decade").agg(
        F.count_distinct("artist_id").alias("credited_artists"),
        F.count_distinct(F.when(F.col("pos") == 0, F.col("artist_id"))).alias("main_artists"))


def approx_distinct_artists_per_decade(base: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct credited artists per decade."""
    credits = credits_by_decade(base)
    return credits.groupBy("decade").agg(
        F.approx_count_distinct("artist_id", rsd).cast("double").alias("credited_estimate"))


def popularity_median_by_decade(base: DataFrame) -> DataFrame:
    """Exact median from per-value counts: the values at positions
    floor((n+1)/2) and floor(n/2)+1 of the sorted decade."""
    counts = value_counts(base.where(F.col("popularity").isNotNull()), "decade", "popularity")
    n = F.col("group_n")
    lo_pos, hi_pos = F.floor((n + 1) / 2), F.floor(n / 2) + 1

    def value_at(pos: Column) -> Column:
        return F.max(F.when((F.col("below") < pos) & (F.col("cum") >= pos), F.col("popularity")))

    return counts.groupBy("decade").agg(
        F.max("group_n").alias("n"),
        ((value_at(lo_pos) + value_at(hi_pos)) / 2.0).alias("median"))


def popularity_quantiles_approx(base: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna quantiles; rank error at most n / accuracy."""
    q = F.percentile_approx("popularity", [0.25, 0.5, 0.75, 0.9], accuracy)
    agg = base.where(F.col("popularity").isNotNull()).groupBy("decade").agg(q.alias("q"))
    return agg.select("decade", *[F.col("q")[i].cast("int").alias(name)
                                  for i, name in enumerate(["p25", "p50", "p75", "p90"])])


def heavy_hitters(raw_tracks: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Main artists holding at least `min_share` of all delivered records.

    Exact: a partial-aggregated count per main artist (the heaviest artist
    collapses to one row per task before the shuffle) against the total row
    count, which Spark answers from Parquet metadata.
    """
    total = raw_tracks.count()
    main = X.first_list_item("id_artists")
    counts = (raw_tracks.select(main.alias("artist_id")).where(F.col("artist_id").isNotNull())
              .groupBy("artist_id").agg(F.count(F.lit(1)).alias("records")))
    share = F.col("records") / F.lit(float(max(total, 1)))
    return counts.select("artist_id", share.alias("share")).where(F.col("share") >= min_share)


def bernoulli_sample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability `fraction`, decided by a
    seeded 64-bit hash of its key, so the sample is the same for the same
    seed whatever the partitioning, and different for another seed."""
    u = F.xxhash64(F.col(key), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
    return df.where(u < F.lit(fraction))


def stratified_track_sample(current: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """About `fraction` of the current tracks of every decade."""
    return bernoulli_sample(with_decade(current), "id", fraction, seed).select("id", "decade")


# ------------------------------------------------------- reference SQL ----
# DuckDB statements over the current catalogue, using plain window functions
# and exact aggregates.

def sql_parse_list(col: str) -> str:
    """DuckDB list of the items of a list literal."""
    pattern = "'[^']*'|\"[^\"]*\""
    return (f"list_transform(regexp_extract_all(coalesce({col}, ''), '{pattern.replace(chr(39), chr(39) * 2)}'), "
            f"lambda item: substring(item, 2, length(item) - 2))")


_CURRENT = f"({TRACK_LATEST_VERSION_SQL})"
_DATED = f"""(SELECT *, CAST(year(release_date_clean) AS INTEGER) AS release_year,
       CAST(floor(year(release_date_clean) / 10) * 10 AS BIGINT) AS decade
FROM {_CURRENT} c WHERE release_date_clean >= DATE '1920-01-01')"""

TOP_TRACKS_PER_DECADE_SQL = f"""
SELECT decade, CAST(rk AS INTEGER) AS rank, id, name, popularity FROM (
  SELECT *, row_number() OVER (PARTITION BY decade ORDER BY popularity DESC, id) AS rk
  FROM {_DATED} d WHERE popularity IS NOT NULL) t WHERE rk <= 10
"""

POPULARITY_PERCENTILE_IN_DECADE_SQL = f"""
SELECT id, decade, popularity,
       percent_rank() OVER (PARTITION BY decade ORDER BY popularity) AS pct_rank
FROM {_DATED} d WHERE popularity IS NOT NULL
"""

YEARLY_POPULARITY_TREND_SQL = f"""
SELECT release_year, tracks, avg_popularity,
       avg_popularity - lag(avg_popularity) OVER (ORDER BY release_year) AS prev_change,
       avg(avg_popularity) OVER (ORDER BY release_year RANGE BETWEEN 4 PRECEDING AND CURRENT ROW)
         AS moving_avg_5y
FROM (SELECT release_year, count(*) AS tracks, avg(popularity) AS avg_popularity
      FROM {_DATED} d GROUP BY release_year) y
"""

EXPLICIT_SHARE_ROLLING_SQL = f"""
SELECT release_year, tracks, explicit_tracks, explicit_tracks / tracks AS share,
       sum(explicit_tracks) OVER w / sum(tracks) OVER w AS rolling_share_10y
FROM (SELECT release_year, count(*) AS tracks, count(*) FILTER (WHERE explicit = 1) AS explicit_tracks
      FROM {_DATED} d WHERE explicit IS NOT NULL GROUP BY release_year) y
WINDOW w AS (ORDER BY release_year RANGE BETWEEN 9 PRECEDING AND CURRENT ROW)
"""

DECADE_FEATURE_PROFILE_SQL = " UNION ALL ".join(f"""
SELECT decade, '{f}' AS feature, count(v) AS n, avg(v) AS mean,
       CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS stddev, min(v) AS min, max(v) AS max
FROM (SELECT decade, CASE WHEN NOT isnan({f}) THEN {f} END AS v FROM {_DATED} d) t GROUP BY decade
""" for f in AUDIO_FEATURES)

FEATURE_CORRELATIONS_SQL = " UNION ALL ".join(f"""
SELECT '{a}' AS feature_a, '{b}' AS feature_b, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS correlation
FROM (SELECT {a} AS x, {b} AS y FROM {_CURRENT} c
      WHERE {a} IS NOT NULL AND NOT isnan({a}) AND {b} IS NOT NULL AND NOT isnan({b})) t
""" for i, a in enumerate(AUDIO_FEATURES) for b in AUDIO_FEATURES[i + 1:])

KEY_MODE_DISTRIBUTION_SQL = f"""
SELECT key, mode, count(*) AS tracks,
       round(count(*) / sum(count(*)) OVER (), 4) AS share
FROM {_CURRENT} c GROUP BY key, mode
"""

TEMPO_HISTOGRAM_SQL = f"""
SELECT decade, CAST(floor(tempo / 10) * 10 AS INTEGER) AS bin_start, count(*) AS tracks
FROM {_DATED} d WHERE tempo > 0 AND NOT isnan(tempo) GROUP BY 1, 2
"""

DURATION_OUTLIERS_SQL = f"""
WITH d AS (SELECT id, decade, duration_ms FROM {_DATED} x WHERE duration_ms IS NOT NULL),
s AS (SELECT decade, avg(duration_ms) AS mu, stddev_samp(duration_ms) AS sd FROM d GROUP BY decade
      HAVING count(*) >= 2 AND stddev_samp(duration_ms) > 0)
SELECT id, d.decade, duration_ms, (duration_ms - mu) / sd AS z FROM d JOIN s USING (decade)
WHERE abs((duration_ms - mu) / sd) > 3
"""

SUMMARY_CUBE_SQL = f"""
SELECT decade, explicit, popularity_bucket,
       CAST(GROUPING(decade, explicit, popularity_bucket) AS INTEGER) AS grouping_id,
       count(*) AS total_tracks, {sql_rounded_mean('popularity', 2)} AS avg_popularity
FROM (SELECT *, {sql_band('popularity', POPULARITY)} AS popularity_bucket FROM ({GOLD_BASE_SQL}) b) t
GROUP BY CUBE (decade, explicit, popularity_bucket)
"""

INSTRUMENTALNESS_PIVOT_SQL = f"""
SELECT decade, {", ".join(f"count(*) FILTER (WHERE band = '{lab}') AS {name}" for lab, name in zip(
    INSTRUMENTALNESS.labels, ["mostly_vocal", "slightly_instrum", "balanced", "mostly_instrum", "instrumental"]))}
FROM (SELECT decade, {sql_band('instrumentalness', INSTRUMENTALNESS)} AS band FROM ({GOLD_BASE_SQL}) b) t
GROUP BY decade
"""

_SILVER_DATED_CREDITS = f"""(
SELECT decade, i AS pos, ids[i] AS artist_id FROM (
  SELECT CAST(floor(year(release_date_clean) / 10) * 10 AS BIGINT) AS decade,
         {sql_parse_list('id_artists')} AS ids
  FROM ({SILVER_TRACKS_SQL}) s WHERE release_date_clean >= DATE '1920-01-01') t,
  LATERAL generate_series(1, len(ids)) g(i))"""

DISTINCT_ARTISTS_PER_DECADE_SQL = f"""
SELECT decade, count(DISTINCT artist_id) AS credited_artists,
       count(DISTINCT CASE WHEN pos = 1 THEN artist_id END) AS main_artists
FROM (SELECT DISTINCT decade FROM ({GOLD_BASE_SQL}) b) d LEFT JOIN {_SILVER_DATED_CREDITS} c USING (decade)
GROUP BY decade
"""

POPULARITY_MEDIAN_BY_DECADE_SQL = f"""
SELECT decade, count(*) AS n, median(popularity) AS median
FROM ({GOLD_BASE_SQL}) b WHERE popularity IS NOT NULL GROUP BY decade
"""

CURRENT_DECADE_SUMMARY_SQL = f"""
SELECT decade, count(*) AS total_tracks, {sql_rounded_mean('popularity', 2)} AS average_popularity
FROM {_DATED} d GROUP BY decade
"""
