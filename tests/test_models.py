"""Queries without a closed-form SQL answer, checked against brute force,
exact counts or optimality conditions on the smallest scale."""

import math
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest

from groovelake import jobs
from groovelake.operators.validate import AUDIO_FEATURES


@pytest.fixture(scope="module")
def current(spark, small_dir):
    return jobs.current_tracks(spark, small_dir).persist()


def _matrix(df, cols):
    rows = df.select("id", *cols).orderBy("id").collect()
    return [r["id"] for r in rows], np.array([[r[c] for c in cols] for r in rows], dtype=float)


def _standardize(x):
    sd = x.std(axis=0)
    return (x - x.mean(axis=0)) / np.where(sd > 0, sd, 1.0)


def test_approx_distinct_within_five_percent(spark, small_dir):
    exact = {r.decade: r.credited_artists for r in jobs.distinct_artists_per_decade(spark, small_dir).collect()}
    approx = {r.decade: r.credited_estimate for r in jobs.approx_distinct_artists_per_decade(spark, small_dir).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_quantiles_are_values_within_rank_tolerance(spark, small_dir):
    base = jobs.gold_base(spark, small_dir).where("popularity IS NOT NULL")
    values = defaultdict(list)
    for r in base.select("decade", "popularity").collect():
        values[r.decade].append(r.popularity)
    for r in jobs.popularity_quantiles_approx(spark, small_dir).collect():
        v = sorted(values[r.decade])
        n = len(v)
        for q, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_heavy_hitters_exact(spark, small_dir):
    raw = jobs.feeds.raw_tracks(spark, small_dir)
    mains = [r[0] for r in raw.selectExpr("id_artists").collect()]
    counts = Counter()
    for s in mains:
        first = _first_item(s)
        if first is not None:
            counts[first] += 1
    total = len(mains)
    expected = {a for a, c in counts.items() if c / total >= 0.01}
    got = {r.artist_id: r.share for r in jobs.heavy_hitter_artists(spark, small_dir).collect()}
    assert set(got) == expected
    assert all(abs(got[a] - counts[a] / total) < 1e-12 for a in got)


def _first_item(s):
    if not s:
        return None
    s = s.strip()
    for i, ch in enumerate(s):
        if ch in "'\"":
            end = s.index(ch, i + 1)
            return s[i + 1:end]
    return None


def test_sample_is_seeded_and_within_bounds(spark, small_dir):
    current = jobs.current_tracks(spark, small_dir)
    from groovelake.operators import analytics
    a = {r.id for r in analytics.stratified_track_sample(current, 0.1, seed=1).collect()}
    b = {r.id for r in analytics.stratified_track_sample(current, 0.1, seed=1).collect()}
    c = {r.id for r in analytics.stratified_track_sample(current, 0.1, seed=2).collect()}
    assert a == b and a != c
    sizes = Counter(r.decade for r in analytics.with_decade(current).collect())
    drawn = Counter(r.decade for r in analytics.stratified_track_sample(current, 0.1, seed=1).collect())
    for decade, n in sizes.items():
        m = 0.1 * n
        assert m - 3 * math.sqrt(m) - 2 <= drawn.get(decade, 0) <= m + 3 * math.sqrt(m) + 2


def test_components_match_union_find(spark, small_dir):
    pairs = [(r.artist_a, r.artist_b) for r in jobs.collab_pairs(spark, small_dir).collect()]
    nodes = {r.artist_id for r in jobs.track_artist_credits(spark, small_dir).collect()}
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    expected = {n: (min(g), len(g)) for g in groups.values() for n in g}
    got = {r.artist_id: (r.component_id, r.component_size)
           for r in jobs.collab_components(spark, small_dir).collect()}
    assert got == expected


def test_near_duplicates_match_python_normalisation(spark, small_dir):
    current = jobs.current_tracks(spark, small_dir).select("id", "name", "id_artists").collect()
    keyed = defaultdict(set)
    for r in current:
        title = " ".join(unicodedata.normalize("NFKC", r.name).casefold().split()) if r.name else ""
        main = _first_item(r.id_artists)
        if title and main is not None:
            keyed[(title, main)].add(r.id)
    expected = {i: (t, m, len(ids)) for (t, m), ids in keyed.items() if len(ids) >= 2 for i in ids}
    got = {r.id: (r.group_title, r.main_artist_id, r.group_size)
           for r in jobs.near_duplicate_tracks(spark, small_dir).collect()}
    assert got == expected


def test_jobs_move_only_the_columns_they_need(spark, small_dir):
    """Latest versions are picked without the columns that nobody reads, in one shuffle."""
    plan = jobs.current_tracks(spark, small_dir, columns=["popularity"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(") == 1 and "id_artists" not in plan.split("hashpartitioning(")[0]
    narrow = jobs.current_tracks(spark, small_dir, columns=["popularity"])
    full = jobs.current_tracks(spark, small_dir).select(*narrow.columns)
    assert sorted(map(tuple, narrow.collect())) == sorted(map(tuple, full.collect()))
