"""Every job that declares an equivalent SQL query returns the same rows as that query."""

import pytest

from auscult.catalog import get_equivalent_sql, jobs
from tests.comparing import assert_same_rows

JOBS_WITH_SQL = {name: job for name, job in jobs().items() if get_equivalent_sql(job)}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_equivalent_sql(spark, data_dir, duck, name):
    job = JOBS_WITH_SQL[name]
    result = job(spark, data_dir).toArrow()
    assert result.num_rows > 0
    assert_same_rows(result, duck.sql(get_equivalent_sql(job)).to_arrow_table())
