"""Every query that has reference SQL returns exactly what the SQL returns."""

import pytest

from tickwise import jobs
from tickwise.sql import reference_sql
from tests.duck import connect, duck_rows, spark_rows

NAMES = sorted(reference_sql())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_dir, folder, name):
    base = f"{data_dir}/{folder}"
    con = connect(base)
    exp_cols, expected = duck_rows(con, reference_sql()[name])
    got_cols, got = spark_rows(getattr(jobs, name)(spark, base))
    assert got_cols == exp_cols
    assert got == expected
