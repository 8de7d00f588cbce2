"""Publication history and column profiles on small rows made up for these tests."""

import datetime as dt

from groovelake.operators.profile import column_profile
from groovelake.operators.versions import publication_history


def day(n):
    return dt.datetime(2025, 1, n)


def test_late_files_show_only_where_nothing_newer_stood(spark):
    files = spark.createDataFrame(
        [(1, day(1), day(2)), (2, day(5), day(6)), (3, day(3), day(8)), (4, day(9), day(9)), (5, day(7), day(9))],
        "file_id long, extracted_at timestamp, delivered_at timestamp")
    silver = spark.createDataFrame(
        [("a", 1, 1, 10), ("a", 2, 1, 20), ("a", 2, 1, 20), ("a", 3, 1, 30), ("a", 4, 1, 40), ("a", 5, 1, 50),
         ("b", 3, 1, 1), ("b", 3, 2, None), ("c", 9, 1, 7)],
        "id string, file_id long, line_no long, popularity int")
    found = publication_history(silver, files, ["popularity"]).orderBy("id", "shown_from").collect()
    assert [tuple(r) for r in found] == [
        ("a", day(2), day(6), 1, 1, 10), ("a", day(6), day(9), 2, 1, 20), ("a", day(9), None, 4, 1, 40),
        ("b", day(8), None, 3, 2, None)]


def test_profile_counts_values_as_delivered(spark):
    rows = spark.createDataFrame([("b", None), ("a", None), ("a", None), ("b", None), ("", None), (" a\U0001F600", None)],
                                 "x string, y string")
    found = {r.column_name: tuple(r)[2:] for r in column_profile(rows, "t", ["x", "y"]).collect()}
    assert found == {"x": (6, 0, 1, 4, "a", 2, 0, 3), "y": (6, 6, 0, 0, None, 0, None, None)}
    assert column_profile(rows.limit(0), "t", ["x", "y"]).where("rows = 0 and top_value is null").count() == 2
