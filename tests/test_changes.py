"""Change feed and genre history on small made-up deliveries, worked out by hand."""

import datetime as dt

from groovelake.operators import artists, quality, validate, versions
from fixtures import raw_artists_df, raw_tracks_df


def day(n):
    return dt.datetime(2025, 1, n, tzinfo=dt.timezone.utc)


def manifest(spark, *days):
    return spark.createDataFrame([(i + 1, day(d)) for i, d in enumerate(days)], "file_id bigint, extracted_at timestamp")


def test_change_feed(spark):
    same, old = {"id": "same", "release_date": "2000"}, {"id": "moved", "release_date": "2000", "popularity": "1"}
    # File 2 arrives last but was taken first, so it changes nothing.
    raw = (raw_tracks_df(spark, [same, old], 1).union(raw_tracks_df(spark, [{**old, "popularity": "9"}], 2))
           .union(raw_tracks_df(spark, [same, {**old, "popularity": "2"}, {"id": "new", "release_date": "2001"},
                                        {"id": "Same", "release_date": "bad"}], 3)))
    found = versions.changes_since(validate.silver_tracks(raw), manifest(spark, 5, 1, 9), day(6)).collect()
    assert {r.id: (r.change, r.changed_columns, r.popularity) for r in found} == {
        "moved": ("changed", ["popularity"], 2), "new": ("added", [], None)}
    (lost,) = quality.lost_tracks(raw).collect()
    assert tuple(lost) == ("Same", 1, 1, ["bad_shape"])


def test_genre_history_keeps_absent_artists(spark):
    def artist(key, popularity, genres):
        return {"id": key, "popularity": popularity, "genres": genres}

    raw = (raw_artists_df(spark, [artist("a", "10", "['x', 'x']"), artist("b", "20", "['x']")], 1)
           .union(raw_artists_df(spark, [artist("a", "40", "['y']")], 2))
           .union(raw_artists_df(spark, [artist("c", "5", "[]")], 3)))
    found = artists.popularity_history_by_genre(validate.silver_artists(raw), manifest(spark, 1, 2, 3)).collect()
    assert {(r.file_id, r.genre): (r.artists, r.avg_popularity) for r in found} == {
        (1, "x"): (2, 15.0), (2, "x"): (1, 20.0), (2, "y"): (1, 40.0), (3, "x"): (1, 20.0), (3, "y"): (1, 40.0)}
