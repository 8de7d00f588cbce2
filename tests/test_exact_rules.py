"""Results worked out by hand for rules that the delivered tables rarely touch."""

from pyspark.sql import functions as F

from groovelake.functions import exprs as X
from groovelake.operators.analytics import distinct_artists_per_decade
from groovelake.operators.graph import connected_components


def test_long_chain_is_one_component(spark):
    edges = [(f"a{i:04d}", f"a{i + 1:04d}") for i in range(130)] + [("x", "y"), ("z", "z"), (None, "q")]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "src string, dst string")).collect()}
    assert {found[f"a{i:04d}"] for i in range(131)} == {"a0000"}
    assert found["y"] == found["x"] == "x" and "z" not in found and "q" not in found


def test_number_and_date_text(spark):
    rows = [("41.9999999999999999999", 41), ("0042", 42), (" 42 ", 42), ("-1.5", -1), (".5", 0), ("1e3", 1000),
            ("4.19999999999999999999e1", 41), ("-4.19999999999999999999E1", -41), ("123.9e-1", 12), ("9e-1", 0), ("2147483647.9e0", 2147483647),
            ("1e10", None), ("0e9", 0), (".", None), ("e5", None), ("+7.", 7), ("1.5e", None),
            ("99999999999", None), ("3:45", None), ("", None), (None, None)]
    df = spark.createDataFrame(rows, "raw string, want int")
    assert df.where(~X.to_integral("raw").eqNullSafe(F.col("want"))).count() == 0
    doubles = spark.createDataFrame([("0.5", 0.5), ("0.5f", None), ("1d", None), ("x", None), (None, None)], "raw string, want double")
    assert doubles.where(~X.to_double("raw").eqNullSafe(F.col("want"))).count() == 0
    dates = spark.createDataFrame([("1987", "1987-01-01"), ("1987-06", "1987-06-01"), ("2011-02-30", None), ("0000", None),
                                   ("1987-13", None), ("1987-1-5", None), (None, None)], "raw string, want string")
    assert dates.where(~X.complete_date("raw").cast("string").eqNullSafe(F.col("want"))).count() == 0


def test_decade_without_credits_stays(spark):
    base = spark.createDataFrame([(1990, "['a', 'b']"), (1990, "['b']"), (1950, "[]"), (1950, None)], "decade long, id_artists string")
    found = {r.decade: (r.credited_artists, r.main_artists) for r in distinct_artists_per_decade(base).collect()}
    assert found == {1990: (2, 2), 1950: (0, 0)}
