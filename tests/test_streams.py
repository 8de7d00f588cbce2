"""Stream jobs over backlogs of many small deliveries."""

import datetime as dt
import os

import pytest

from groovelake.operators import validate
from groovelake.sources.feeds import ARTIST_COLUMNS
from groovelake.streaming import deliveries as S

FILES = 9


@pytest.fixture()
def backlog(spark, tmp_path):
    """(landing folder, manifest): nine deliveries of made-up artists; each has
    artist `all`, one of its own, and one that the next delivery repeats."""
    landing = str(tmp_path / "landing")
    for i in range(FILES):
        rows = [(name, str(100 + i), "[]", name.upper(), str(i), i, line)
                for line, name in enumerate(["all", f"own{i}", f"pair{i // 2}"], 2)]
        spark.createDataFrame(rows, S.raw_schema(ARTIST_COLUMNS)).coalesce(1).write.mode("append").parquet(landing)
    day = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    times = [(i, day + dt.timedelta(days=i), day + dt.timedelta(days=i, hours=5)) for i in range(FILES)]
    return landing, spark.createDataFrame(times, "file_id long, extracted_at timestamp, delivered_at timestamp")


def test_small_deliveries_share_a_batch(spark, backlog, tmp_path):
    landing, files = backlog
    out = str(tmp_path / "out")
    S.day_counts_stream(S.delivery_stream(spark, landing, ARTIST_COLUMNS), files, out, str(tmp_path / "ckpt")).awaitTermination()
    assert len(S.complete_batches(spark, os.path.join(out, "state"))) == 1
    assert [tuple(r)[1:] for r in S.day_counts(spark, out).orderBy("day").collect()] == [(3, 0)] * FILES


def test_days_are_emitted_once_over_many_batches(spark, backlog, tmp_path):
    landing, files = backlog
    out = str(tmp_path / "out")
    stream = S.delivery_stream(spark, landing, ARTIST_COLUMNS, files_per_batch=1)
    S.day_counts_stream(stream, files, out, str(tmp_path / "ckpt")).awaitTermination()
    emitted = S.read_batches(spark, os.path.join(out, "emitted")).orderBy("day").collect()
    # The last delivery arrives on day 9 at 5:00, 72 hours after the end of day 5 and before that of day 6.
    assert [(r["day"].day, r["on_time_records"]) for r in emitted] == [(d, 3) for d in range(1, 6)]


def test_upserts_over_many_batches_keep_few_runs(spark, backlog, tmp_path):
    landing, files = backlog
    out = str(tmp_path / "out")
    stream = S.delivery_stream(spark, landing, ARTIST_COLUMNS, files_per_batch=1)
    S.upsert_stream(stream, files, out, str(tmp_path / "ckpt"), clean=validate.silver_artists).awaitTermination()
    # Two merged runs of four deliveries each, and the last delivery.
    assert S.latest_version(spark, os.path.join(out, "layout")).count() == 3
    got = {r["id"]: (r["file_id"], r["versions"]) for r in S.current_table(spark, out).collect()}
    want = {"all": (FILES - 1, FILES)} | {f"own{i}": (i, 1) for i in range(FILES)}
    want |= {f"pair{i // 2}": (i, 1 + i % 2) for i in range(FILES)}
    assert got == want
