"""Every query with reference SQL returns the same rows as DuckDB running
that SQL over the same landed tables (smallest scale and the odd tables)."""

import pytest

from groovelake import jobs
from groovelake.oracle import ORACLE_SQL
from oracle_support import duckdb_rows, first_difference

NAMES = sorted(ORACLE_SQL)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_small(spark, small_dir, name):
    df = getattr(jobs, name)(spark, small_dir)
    cols, rows = duckdb_rows(ORACLE_SQL[name], small_dir)
    assert first_difference(df.columns, [tuple(r) for r in df.collect()], cols, rows) is None


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_odd(spark, odd_dir, name):
    df = getattr(jobs, name)(spark, odd_dir)
    cols, rows = duckdb_rows(ORACLE_SQL[name], odd_dir)
    assert first_difference(df.columns, [tuple(r) for r in df.collect()], cols, rows) is None
