"""Refreshing the stored daily analytics after a load."""

import datetime as dt
import uuid

import pytest

from tickvault import catalog, schemas
from tickvault.plans import restated

from .helpers import assert_matches_sql


def prices(spark, rows):
    return spark.createDataFrame([(t, d, None, None, None, float(c), None, 1, None) for t, d, c in rows], schemas.STOCK_PRICES)


def written(tmp_path):
    """When each stored year was last written."""
    return {path.parent.name: path.stat().st_mtime_ns for path in tmp_path.glob("wh/analytics/stored_metrics/trade_year=*/*.parquet")}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_restated_rows_match_expected_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_matches_sql(catalog.restated_metrics(spark, folder), folder, restated.RESTATED_METRICS_SQL)
