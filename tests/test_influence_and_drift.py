"""PageRank against a dense solution, and distribution drift against numpy.

All edges and deliveries are made up for these tests.
"""

import datetime as dt
import random

import numpy as np
import pytest

from groovelake import jobs
from groovelake.operators import drift, influence
from groovelake.operators.drift import delivery_feature_drift
from groovelake.operators.influence import page_rank


def dense_ranks(nodes, edges, damping=0.85):
    place = {n: i for i, n in enumerate(nodes)}
    steps = np.zeros((len(nodes), len(nodes)))
    for a, b, w in edges:
        steps[place[a], place[b]] = steps[place[b], place[a]] = w
    out = steps.sum(1, keepdims=True)
    steps = np.where(out > 0, damping * steps / np.maximum(out, 1) + (1 - damping) / len(nodes), 1 / len(nodes))
    ranks = np.linalg.solve(np.vstack([(np.eye(len(nodes)) - steps.T)[1:], np.ones(len(nodes))]), np.eye(len(nodes))[-1])
    return dict(zip(nodes, ranks))


def chain_and_hub():
    r = random.Random(5)
    edges = [(f"c{i:02d}", f"c{i + 1:02d}", 1 + i % 3) for i in range(40)] + [("hub", f"s{i:03d}", 1) for i in range(120)]
    edges += [(f"s{i:03d}", f"c{r.randrange(40):02d}", 50) for i in range(0, 120, 9)] + [("p", "q", 7)]
    return sorted({n for e in edges for n in e[:2]} | {"alone", "alone too"}), edges


@pytest.mark.parametrize("nodes,edges", [chain_and_hub(), (["x", "y"], []), (["x", "y", "z"], [("x", "y", 3)])])
def test_ranks_match_dense_solution(spark, nodes, edges):
    found = page_rank(spark.createDataFrame([(n,) for n in nodes], "id string"),
                      spark.createDataFrame(edges, "a string, b string, weight long"))
    found = {r.node: r["rank"] for r in found.collect()}
    want = dense_ranks(nodes, edges)
    assert found.keys() == want.keys() and abs(sum(found.values()) - 1) < 1e-5
    assert all(abs(found[n] - want[n]) <= 1e-5 * want[n] for n in nodes)


def test_no_nodes(spark):
    assert page_rank(spark.createDataFrame([], "id string"), spark.createDataFrame([], "a string, b string, weight long")).count() == 0


def test_artist_influence_covers_all_credits(spark, small_dir):
    found = {r.artist_id: r.influence for r in jobs.artist_influence(spark, small_dir).collect()}
    pairs = [tuple(r) for r in jobs.collab_pairs(spark, small_dir).collect()]
    credited = {r.artist_id for r in jobs.track_artist_credits(spark, small_dir).select("artist_id").distinct().collect()}
    want = dense_ranks(sorted(credited), pairs)
    assert found.keys() == credited and all(abs(found[n] - want[n]) <= 1e-5 * want[n] for n in want)


def test_drift_with_ties_and_missing_values(spark):
    r = np.random.default_rng(1)
    nan = float("nan")
    samples = {3: r.integers(0, 20, 300) / 20, 1: r.integers(5, 25, 211) / 20, 2: [nan, None], 7: [0.5], 8: [0.5, 0.25, -0.0, 0.0]}
    day = {3: 1, 1: 2, 2: 3, 7: 4, 8: 4, 9: 5}
    rows = [(f, i, None if v is None else float(v)) for f, vs in samples.items() for i, v in enumerate(vs)]
    silver = spark.createDataFrame(rows + rows[:50] + [(99, 1, 0.1)], "file_id long, line_no long, tempo double")
    files = spark.createDataFrame([(f, dt.datetime(2025, 1, d)) for f, d in day.items()], "file_id long, extracted_at timestamp")
    found = {r.file_id: (r.previous_file_id, r.sample_size, r.ks_statistic) for r in delivery_feature_drift(silver, files, ["tempo"]).collect()}
    a, b = (np.sort(samples[k]) for k in (3, 1))
    at = np.concatenate([a, b])
    apart = np.abs(np.searchsorted(a, at, "right") / len(a) - np.searchsorted(b, at, "right") / len(b)).max()
    assert found == {3: (None, 300, None), 1: (3, 211, pytest.approx(apart, abs=1e-15)), 2: (1, 0, None), 7: (2, 1, None), 8: (7, 4, 0.75)}


def test_drift_is_dealt_over_tasks_by_its_records(spark, monkeypatch):
    monkeypatch.setattr(drift, "TASK_RECORDS", 40)
    monkeypatch.setattr(drift, "BLOCK_LINES", 16)
    dealt, deal = [], drift.running_counts
    monkeypatch.setattr(drift, "running_counts", lambda *a: dealt.append(a[-1]) or deal(*a))
    rows = [(f, i, float(i % 7 + f)) for f in (1, 2) for i in range(200)]
    silver = spark.createDataFrame(rows + rows[150:250], "file_id long, line_no long, tempo double")
    files = spark.createDataFrame([(f, dt.datetime(2025, 1, f)) for f in (1, 2)], "file_id long, extracted_at timestamp")
    found = {r.file_id: (r.sample_size, r.ks_statistic) for r in delivery_feature_drift(silver, files, ["tempo"]).collect()}
    assert found == {1: (200, None), 2: (200, pytest.approx(29 / 200, abs=1e-15))} and dealt == [13]


def test_ranks_are_never_broadcast(spark, monkeypatch):
    monkeypatch.setattr(influence.F, "broadcast", lambda df: pytest.fail("ranks grow with the graph"))
    nodes = spark.createDataFrame([("a",), ("b",), ("c",), ("d",)], "node string")
    edges = spark.createDataFrame([("a", "b", 1), ("b", "c", 1)], "a string, b string, weight int")
    ranks = {r["node"]: r["rank"] for r in influence.page_rank(nodes, edges).collect()}
    assert sum(ranks.values()) == pytest.approx(1, abs=1e-4)
    assert ranks["b"] > ranks["a"] == pytest.approx(ranks["c"]) and min(ranks, key=ranks.get) == "d"
