"""Every query that has reference SQL returns the same rows as DuckDB, at sf0.01 and on odd rows."""

import pytest

from tests.compare import diff, duck, rows_of_duck, rows_of_spark, same_rows
from tests.conftest import data_dir
from tillflow.plans import jobs
from tillflow.plans.reference_sql import all_reference_sql

CASES = sorted(all_reference_sql())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_reference(spark, name, scale):
    d = data_dir(scale)
    sql = all_reference_sql()[name]
    got = rows_of_spark(getattr(jobs, name)(spark, d))
    want = rows_of_duck(duck(d), sql)
    assert same_rows(got, want), diff(got, want)
