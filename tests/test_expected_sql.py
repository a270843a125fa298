"""Every query with expected SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from lakeshore.plans.sql import RUN_TIME_COLUMNS, expected_names, expected_sql
from tests.compare import compare
from tests.queries import query


@pytest.mark.parametrize("name", expected_names())
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, data_dir, name, folder):
    root = os.path.join(data_dir, folder)
    skip = (RUN_TIME_COLUMNS[name],) if name in RUN_TIME_COLUMNS else ()
    ok, msg = compare(query(name)(spark, root), root, expected_sql(name), skip=skip)
    assert ok, msg
