"""Hand-derived expected results for a fourteen-record delivery."""

import pytest

from groovelake.operators import gold, quality, validate
from fixtures import golden_rows, raw_tracks_df


@pytest.fixture(scope="module")
def base(spark):
    raw = raw_tracks_df(spark, golden_rows())
    silver, _ = validate.clean_tracks(raw)
    return gold.gold_base(silver)


def test_audit_and_reasons(spark):
    raw = raw_tracks_df(spark, golden_rows())
    audit = quality.audit(raw, validate.track_reject_reason().isNull(), "track_feed").first()
    assert (audit.raw_rows, audit.valid_rows, audit.removed_rows) == (14, 9, 5)
    reasons = {r.id: r.reject_reason for r in validate.track_rejects(raw).collect()}
    assert reasons == {"t10": "bad_shape", "t11": "bad_shape", "t12": "bad_shape",
                       "t13": "bad_calendar", "t14": "bad_cast"}


def test_gold_base_drops_pre_1920(base):
    ids = {r.id for r in base.collect()}
    assert "t01" not in ids and len(ids) == 8


def test_decade_summary(base):
    rows = [tuple(r) for r in gold.decade_summary(base).collect()]
    assert rows == [(1920, 3, 27.0), (1990, 3, 70.0), (2020, 2, 90.5)]


def test_explicit_summary(base):
    rows = [tuple(r) for r in gold.explicit_summary(base).collect()]
    assert rows == [(1920, 3, 1, 33.33), (1990, 3, 2, 66.67), (2020, 2, None, None)]


def test_popularity_summary_order(base):
    rows = [(r.popularity_bucket, r.total_tracks, r.avg_instrumentalness)
            for r in gold.popularity_summary(base).collect()]
    assert rows == [("Top Hits", 1, 0.0), ("Hits", 1, 0.81), ("Very High", 1, 0.8),
                    ("High", 1, 0.6), ("Medium", 2, 0.305), ("Low", 2, 0.2)]


def test_instrumentalness_summary_order(base):
    rows = [(r.decade, r.instrumentalness_bucket, r.total_tracks, r.avg_popularity)
            for r in gold.instrumentalness_summary(base).collect()]
    assert rows == [(1920, "Mostly Vocal", 1, 20.0), (1920, "Slightly Instrum.", 2, 30.5),
                    (1990, "Mostly Vocal", 1, None), (1990, "Balanced", 1, 60.0),
                    (1990, "Mostly Instrum.", 1, 80.0), (2020, "Mostly Vocal", 1, 91.0),
                    (2020, "Instrumental", 1, 90.0)]


def test_totals_agree_across_gold_tables(base):
    totals = {name: sum(r.total_tracks for r in fn(base).collect())
              for name, fn in gold.GOLD_TABLES.items()}
    assert set(totals.values()) == {base.count()}
