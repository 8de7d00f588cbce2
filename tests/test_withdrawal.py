"""Tables after a withdrawal equal tables built without the withdrawn files."""

import os

from groovelake import jobs
from groovelake.operators import versions
from groovelake.plans import refresh, withdrawal
from groovelake.sources import feeds


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_tables_are_as_if_the_files_had_never_come(spark, small_dir, workdir):
    files = feeds.feed_files(spark, small_dir)
    tracks = sorted(r.file_id for r in files.where("entity = 'tracks'").collect())
    gone = tracks[:2]
    out, want = os.path.join(workdir, "out"), os.path.join(workdir, "want")
    # Leftovers of a run that stopped part-way must not stay.
    spark.range(3).write.parquet(os.path.join(out, "decade_summary"))
    changed = jobs.withdraw_delivery(spark, small_dir, gone, out).collect()

    raw = feeds.raw_tracks(spark, small_dir).where(~feeds.F.col("file_id").isin(gone))
    refresh.refresh(spark, raw, want)
    for name in ("silver_tracks", "rejected_tracks", "decade_summary", "explicit_summary", "popularity_summary",
                 "instrumentalness_summary"):
        assert _rows(feeds.read_table(spark, f"{out}/{name}")) == _rows(feeds.read_table(spark, f"{want}/{name}")), name
    current = versions.latest_version(feeds.read_table(spark, f"{want}/silver_tracks"), files)
    assert _rows(feeds.read_table(spark, f"{out}/current_tracks").select(*current.columns)) == _rows(current)
    before = {r.id: r.file_id for r in jobs.current_tracks(spark, small_dir).collect()}
    assert {r.id for r in changed} == {i for i, f in before.items() if f in gone} and changed


def test_nothing_to_withdraw_changes_nothing(spark, small_dir, workdir):
    files = feeds.feed_files(spark, small_dir)
    assert withdrawal.last_delivered(files.where("false")) == []
    assert jobs.withdraw_delivery(spark, small_dir, [], workdir).collect() == []
    assert _rows(feeds.read_table(spark, f"{workdir}/current_tracks")) == _rows(jobs.current_tracks(spark, small_dir))
