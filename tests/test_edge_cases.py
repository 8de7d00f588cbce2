"""Edge cases of validation, typing, banding and rounding."""

import math

from pyspark.sql import functions as F

from groovelake.functions import exprs as X
from groovelake.functions.bands import INSTRUMENTALNESS, POPULARITY
from groovelake.operators import gold, validate
from fixtures import raw_artists_df, raw_tracks_df


def _artist_split(spark, rows):
    silver, rejected = validate.clean_artists(raw_artists_df(spark, rows))
    return ({r.id: r for r in silver.collect()},
            {r.id: r.reject_reason for r in rejected.collect()})


def test_artist_popularity_digits_only(spark):
    rows = [{"id": "a", "popularity": "42"}, {"id": "b", "popularity": "007"},
            {"id": "c", "popularity": "-4"}, {"id": "d", "popularity": "4.5"},
            {"id": "e", "popularity": " 42"}, {"id": "f", "popularity": "pop"},
            {"id": "g", "popularity": None}, {"id": "h", "popularity": ""},
            {"id": "i", "popularity": "99999999999"}]
    silver, rejected = _artist_split(spark, rows)
    assert {k: v.popularity for k, v in silver.items()} == {"a": 42, "b": 7}
    assert rejected == {"c": "bad_popularity", "d": "bad_popularity", "e": "bad_popularity",
                        "f": "bad_popularity", "g": "bad_popularity", "h": "bad_popularity",
                        "i": "bad_cast"}


def test_followers_keep_their_own_value(spark):
    rows = [{"id": "a", "popularity": "42", "followers": "3000000000"},
            {"id": "b", "popularity": "1", "followers": "1234.0"},
            {"id": "c", "popularity": "1", "followers": ""},
            {"id": "d", "popularity": "1", "followers": "many"}]
    silver, rejected = _artist_split(spark, rows)
    assert silver["a"].followers == 3000000000
    assert silver["b"].followers == 1234
    assert silver["c"].followers is None
    assert rejected == {"d": "bad_cast"}


def test_integer_text_truncates(spark):
    df = spark.createDataFrame([("12.0",), ("12.9",), ("-3.7",), ("99999999999",), ("3:45",),
                                ("True",), ("NaN",), (None,)], "v string")
    got = [r[0] for r in df.select(X.to_integral("v")).collect()]
    assert got == [12, 12, -3, None, None, None, None, None]


def test_calendar_rejects_impossible_dates(spark):
    rows = [{"id": "a", "release_date": "1987-13"}, {"id": "b", "release_date": "1987-00-00"},
            {"id": "c", "release_date": "0000"}, {"id": "d", "release_date": "2020-02-29"},
            {"id": "e", "release_date": "1999\n"}, {"id": "f", "release_date": " 1999"},
            {"id": "g", "release_date": "1999-05-03T00:00:00Z"}]
    silver, rejected = validate.clean_tracks(raw_tracks_df(spark, rows))
    reasons = {r.id: r.reject_reason for r in rejected.collect()}
    assert reasons == {"a": "bad_calendar", "b": "bad_calendar", "c": "bad_calendar",
                       "e": "bad_shape", "f": "bad_shape", "g": "bad_shape"}
    assert [str(r.release_date_clean) for r in silver.collect()] == ["2020-02-29"]


def test_partial_dates_complete_to_first_day(spark):
    rows = [{"id": "y", "release_date": "1987"}, {"id": "m", "release_date": "1987-06"}]
    silver, _ = validate.clean_tracks(raw_tracks_df(spark, rows))
    got = {r.id: str(r.release_date_clean) for r in silver.collect()}
    assert got == {"y": "1987-01-01", "m": "1987-06-01"}


def test_bands_edges_null_and_nan(spark):
    df = spark.createDataFrame([(20.0,), (20.5,), (90.0,), (90.1,), (None,)], "p double")
    assert [r[0] for r in df.select(POPULARITY.label("p")).collect()] == \
        ["Low", "Medium", "Hits", "Top Hits", "Low"]
    df = spark.createDataFrame([(0.8,), (0.8000001,), (float("nan"),), (None,)], "i double")
    assert [r[0] for r in df.select(INSTRUMENTALNESS.label("i")).collect()] == \
        ["Mostly Instrum.", "Instrumental", "Instrumental", "Mostly Vocal"]


def test_nan_makes_band_mean_nan(spark):
    rows = [{"id": "a", "release_date": "2000", "instrumentalness": "NaN", "popularity": "50"},
            {"id": "b", "release_date": "2000", "instrumentalness": "0.9", "popularity": "50"}]
    base = gold.gold_base(validate.silver_tracks(raw_tracks_df(spark, rows)))
    (row,) = gold.instrumentalness_summary(base).collect()
    assert row.instrumentalness_bucket == "Instrumental" and row.total_tracks == 2
    assert math.isnan(row.avg_instrumentalness)


def test_percentage_divides_before_multiplying(spark):
    df = spark.createDataFrame([(23, 160)], "p long, t long")
    assert df.select(X.percentage("p", "t")).first()[0] == 14.37


def test_rounded_mean_settles_ties(spark):
    df = spark.createDataFrame([(1.005,), (1.005,), (1.005,)], "x double")
    assert df.agg(X.rounded_mean("x", 2)).first()[0] == 1.01


def test_empty_input_gives_empty_tables_with_schema(spark):
    raw = raw_tracks_df(spark, [])
    base = gold.gold_base(validate.silver_tracks(raw))
    for fn in gold.GOLD_TABLES.values():
        out = fn(base)
        assert out.count() == 0 and len(out.columns) >= 3


def test_list_literals(spark):
    df = spark.createDataFrame([("['a', \"b's\", 'c']",), ("[]",), ("",), (None,)], "s string")
    got = [r[0] for r in df.select(X.parse_list_literal("s")).collect()]
    assert got == [["a", "b's", "c"], [], [], []]


def test_silver_split_is_narrow(spark):
    raw = raw_tracks_df(spark, [{"id": "a", "release_date": "2000"}])
    silver, rejected = validate.clean_tracks(raw)
    for df in (silver, rejected):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan and "Python" not in plan


def test_where_on_release_year_reaches_scan(spark, workdir):
    raw = raw_tracks_df(spark, [{"id": "a", "release_date": "2000"}])
    validate.silver_tracks(raw).write.parquet(workdir + "/silver")
    base = gold.gold_base(spark.read.parquet(workdir + "/silver"))
    plan = base._jdf.queryExecution().executedPlan().toString()
    assert "release_date_clean" in plan.split("PushedFilters")[1].split("]")[0]
    assert F is not None


def test_header_drift_finds_moved_and_missing_columns(spark):
    from groovelake.operators import quality
    from groovelake.sources.feeds import ARTIST_COLUMNS
    # Made-up manifest rows.
    rows = [(1, "artists", ",".join(ARTIST_COLUMNS)),
            (2, "artists", "id,genres,followers,name,popularity"),
            (3, "artists", "id,followers,genres,name"),
            (4, "artists", "id,followers,genres,name,popularity,extra")]
    files = spark.createDataFrame(rows, "file_id bigint, entity string, header string")
    got = {r.file_id: (r.same_columns, r.first_moved) for r in quality.header_drift(files).collect()}
    assert got == {2: (True, "followers"), 3: (False, "popularity"), 4: (False, None)}
