"""Every job with DuckDB SQL returns what DuckDB computes over the same tables."""

import pytest

from starloom import jobs
from starloom.plans import sql as stated_sql

from .compare import diff

# Job functions whose name differs from the SQL that states their result.
JOB_FOR = {"load_star": jobs.load_star_job, "resume_star_load": jobs.fact_order_lines}


@pytest.mark.parametrize("name", stated_sql.available())
def test_matches_stated_sql(spark, small, name):
    job = JOB_FOR.get(name) or getattr(jobs, name)
    assert diff(job(spark, small), small, stated_sql.with_star(name)) is None
