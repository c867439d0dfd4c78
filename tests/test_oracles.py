"""Every job with a DuckDB restatement returns the same rows as DuckDB on the stored tables."""

import pytest

from tests.compare import diff, duck, duck_rows, normalize, spark_rows
from tests.conftest import data_folder
from tests.oracle_cases import CASES


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, name, scale):
    base = data_folder(scale)
    job, sql = CASES[name]
    got = normalize(spark_rows(job(spark, base)))
    want = normalize(duck_rows(duck(base), sql))
    assert got == want, diff(got, want)
