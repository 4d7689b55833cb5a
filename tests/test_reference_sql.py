"""Each report against its reference SQL, run by DuckDB over the same tables."""

import os

import pytest

from pixelflow.operators.sql import names, reference_sql
from pixelflow.plans import reports
from tests.compare import diff


@pytest.mark.parametrize("name", names())
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_reference_sql(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    problem = diff(getattr(reports, name)(spark, path), path, reference_sql(name))
    assert problem == ""
