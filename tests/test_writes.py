"""Refresh, CSV delivery round trip and incremental loads: laws and reruns."""

import os

from pyspark.sql import functions as F

from groovelake import jobs
from groovelake.plans import incremental, refresh
from groovelake.sources import csv_deliveries, feeds
from fixtures import raw_tracks_df


def _table(spark, path):
    return sorted((tuple(r) for r in spark.read.parquet(path).collect()), key=repr)


def test_refresh_laws_and_rerun(spark, small_dir, workdir):
    first = {r.table_name: r.rows for r in jobs.medallion_refresh(spark, small_dir, workdir).collect()}
    raw = feeds.raw_tracks(spark, small_dir).count()
    assert first["silver_tracks"] + first["rejected_tracks"] == raw
    totals = {name: spark.read.parquet(os.path.join(workdir, name)).agg(F.sum("total_tracks")).first()[0]
              for name in ("decade_summary", "explicit_summary", "popularity_summary",
                           "instrumentalness_summary")}
    assert len(set(totals.values())) == 1
    before = {n: _table(spark, os.path.join(workdir, n)) for n in first}
    second = {r.table_name: r.rows for r in jobs.medallion_refresh(spark, small_dir, workdir).collect()}
    assert first == second
    assert before == {n: _table(spark, os.path.join(workdir, n)) for n in first}


def test_refresh_with_artists_reports_eight_tables(spark, small_dir, workdir):
    rows = {r.table_name: r.rows for r in
            jobs.medallion_refresh_with_artists(spark, small_dir, workdir).collect()}
    assert set(rows) == {"silver_tracks", "rejected_tracks", "silver_artists", "rejected_artists",
                         "decade_summary", "explicit_summary", "popularity_summary",
                         "instrumentalness_summary"}
    assert rows["silver_artists"] + rows["rejected_artists"] == feeds.raw_artists(spark, small_dir).count()


def test_refresh_of_nothing_keeps_schemas(spark, workdir):
    out = refresh.refresh(spark, raw_tracks_df(spark, []), workdir)
    assert {r.rows for r in out.collect()} == {0}
    assert spark.read.parquet(os.path.join(workdir, "popularity_summary")).columns[0] == "popularity_bucket"


def test_csv_round_trip_keeps_awkward_text(spark, workdir):
    # Made-up records: quotes, commas, line breaks, padding and non-ASCII.
    names = ['Take "Five", live', "line one\nline two", "  padded  ", "Café Ａﬁ",
             "", None, 'x","y', "carriage\r\nreturn"]
    rows = [{"id": f"t{i}", "name": n, "release_date": "2000"} for i, n in enumerate(names)]
    raw = raw_tracks_df(spark, rows, file_id=7).drop("name").join(
        spark.createDataFrame([(f"t{i}", n) for i, n in enumerate(names)], "id string, name string"), "id")
    files = spark.createDataFrame(
        [(7, "tracks", ",".join(reversed(feeds.TRACK_COLUMNS)))], "file_id bigint, entity string, header string")
    csv_deliveries.write_deliveries(raw, files, "tracks", feeds.TRACK_COLUMNS, workdir)
    back = {r.id: r.name for r in csv_deliveries.read_deliveries(spark, workdir, files, feeds.TRACK_COLUMNS).collect()}
    expected = {f"t{i}": (n if n else None) for i, n in enumerate(names)}
    assert back == expected


def test_csv_files_with_moved_missing_and_additional_columns(spark, workdir):
    # Made-up deliveries.
    for file_id, lines in {1: "b,a\n2,1\n", 2: "x,y,a,b\n8,9,3,4\n", 3: "a\n5\n"}.items():
        os.makedirs(f"{workdir}/file_id={file_id}")
        with open(f"{workdir}/file_id={file_id}/part.csv", "w") as f:
            f.write(lines)
    files = spark.createDataFrame([(1, "b,a"), (2, "x,y,a,b"), (3, "a")], "file_id bigint, header string")
    back = csv_deliveries.read_deliveries(spark, workdir, files, ["a", "b"])
    assert sorted(tuple(r) for r in back.collect()) == [("1", "2", 1), ("3", "4", 2), ("5", None, 3)]


def test_csv_types_are_inferred(spark, small_dir):
    types = dict(jobs.csv_scan_inferred(spark, small_dir).dtypes)
    assert (types["id"], types["danceability"], types["key"], types["name"]) == ("string", "double", "int", "string")
    assert jobs.csv_scan_inferred(spark, small_dir).count() == jobs.csv_roundtrip(spark, small_dir).count()


def test_history_table_gains_no_rows_in_a_rerun(spark, small_dir, workdir):
    first = jobs.track_history(spark, small_dir, workdir).count()
    assert jobs.track_history(spark, small_dir, workdir).count() == first == spark.read.parquet(workdir).count() > 0


def test_incremental_load_resumes_after_a_stop(spark, small_dir, workdir):
    raw = feeds.raw_tracks(spark, small_dir)
    files = feeds.feed_files(spark, small_dir)
    assert incremental.load_run(spark, raw, files, workdir, max_files=1) == 1
    # A run that wrote its data but stopped before committing leaves nothing visible.
    incremental.load_run(spark, raw, files, workdir, max_files=1, commit=False)
    incremental.load_all(spark, raw, files, workdir)
    assert incremental.load_run(spark, raw, files, workdir) == 0
    got = sorted((tuple(r) for r in incremental.committed_silver(spark, workdir).collect()), key=repr)
    want = sorted((tuple(r) for r in jobs.silver_tracks(spark, small_dir).collect()), key=repr)
    assert got == want
    rejected = incremental.committed_quarantine(spark, workdir).count()
    assert rejected == jobs.track_rejects(spark, small_dir).count()
