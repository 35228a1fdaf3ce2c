"""Writing jobs against DuckDB expected-result SQL, leaving out the run's timestamps."""

import pytest

from tickvault import catalog
from tickvault.operators import cleaning
from tickvault.plans import daily

from .helpers import assert_matches_sql

CASES = {
    "history_clean": (catalog.history_clean, cleaning.HISTORY_CLEAN_SQL, False, ("ingested_at",)),
    "history_stamp": (catalog.history_stamp, cleaning.HISTORY_CLEAN_SQL, False, ("ingested_at",)),
    "staging_replace": (catalog.staging_replace, daily.STAGING_REPLACE_SQL, False, ("ingested_at",)),
    "prices_upsert": (catalog.prices_upsert, daily.PRICES_UPSERT_SQL, False, ("ingested_at",)),
    "history_backfill": (catalog.history_backfill, daily.HISTORY_BACKFILL_SQL, False, ("ingested_at",)),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_expected_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    query, sql, ordered, drop = CASES[name]
    assert_matches_sql(query(spark, folder), folder, sql, ordered=ordered, drop=drop)


def test_stamp_is_one_value_per_run(spark, sf001):
    assert catalog.history_clean(spark, sf001).select("ingested_at").distinct().count() == 1
