"""Every plan with a SQL statement of its result must agree with it in DuckDB."""

import os

import pytest

from compare import assert_same
from tidewatch.plans import reference_sql, reference_sql_names
from tidewatch.plans.catalog import plan

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", reference_sql_names())
def test_plan_matches_sql(spark, data_root, name, folder):
    path = os.path.join(data_root, folder)
    assert_same(plan(name)(spark, path), path, reference_sql(name))
