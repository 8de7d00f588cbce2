"""CSV deliveries whose headers differ from the documented columns."""

from groovelake.sources.csv_deliveries import read_deliveries, write_deliveries


def test_moved_missing_unknown_and_repeated_columns(spark, tmp_path):
    # Made-up records and headers.
    raw = spark.createDataFrame([("a", 'say "x", y', 1, 2), ("a", 'say "x", y', 1, 2), ("b", None, 1, 3), ("c", " z", 2, 2),
                                 ("d", "w", 3, 2)], "id string, name string, file_id long, line_no long")
    files = spark.createDataFrame([(1, "tracks", "name,id,name"), (2, "tracks", "label,id,name"), (3, "tracks", "id")],
                                  "file_id long, entity string, header string")
    out = str(tmp_path / "csv")
    write_deliveries(raw, files, "tracks", ["id", "name"], out)
    lines = [r["value"] for r in spark.read.text(f"{out}/file_id=1").collect()]
    assert lines == ["name,id,name", '"say ""x"", y",a,"say ""x"", y"', ",b,"]
    got = read_deliveries(spark, out, files, ["id", "name"]).collect()
    assert sorted(map(tuple, got)) == [("a", 'say "x", y', 1), ("b", None, 1), ("c", " z", 2), ("d", None, 3)]


def test_the_header_comes_before_records_without_a_line_number(spark, tmp_path):
    raw = spark.createDataFrame([("a", 1, None), ("a", 1, None), ("b", 1, 0), ("c", 1, 2)], "id string, file_id long, line_no long")
    files = spark.createDataFrame([(1, "tracks", "id")], "file_id long, entity string, header string")
    out = str(tmp_path / "csv")
    write_deliveries(raw, files, "tracks", ["id"], out)
    assert [r["value"] for r in spark.read.text(f"{out}/file_id=1").collect()] == ["id", "a", "b", "c"]
