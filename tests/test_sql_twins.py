"""Each job with a SQL file returns the same rows as that SQL in DuckDB."""

import os

import pytest

from tests.compare import assert_same, duck
from tests.conftest import data_dir
from vidlake.plans import catalog
from vidlake.plans.sql import load_all

SQL = load_all()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql(spark, name, scale):
    tables = os.path.join(data_dir(), scale)
    con = duck(tables)
    job = catalog.JOBS[name]
    assert_same(job(spark, tables), con, SQL[name], f"{name}@{scale}")
