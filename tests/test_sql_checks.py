"""Jobs compared with the brute-force SQL that states their result."""

from __future__ import annotations

import pytest

from sitescope import jobs
from sitescope.plans import sql

from helpers import duck

CASES = [
    ("latest_demographics", "latest_demographics"),
    ("ingest_manifest", "ingest_manifest"),
    ("quality_trend", "quality_trend"),
    ("test_runtime_trend", "test_runtime_trend"),
    ("latest_test_status", "latest_test_status"),
    ("source_freshness", "source_freshness"),
    ("update_volume_anomalies", "update_volume_anomalies"),
    ("demographic_retention", "demographic_retention"),
    ("staged_demographics", "staged_demographics"),
    ("fitness_facilities", "fitness_facilities"),
    ("relationship_checks", "relationship_checks"),
    ("accepted_values_checks", "accepted_values_checks"),
    ("staged_places", "staged_places"),
    ("unique_checks", "unique_checks"),
    ("not_null_checks", "not_null_checks"),
    ("demographics_upsert", "demographics_upsert"),
]


def test_approx_category_counts_within_five_percent(spark, sf001):
    got = {r["basic_category"]: r["approx_places"] for r in jobs.approx_category_counts(spark, sf001).collect()}
    exact = dict(duck(sf001).execute(sql.load("approx_category_counts_exact")).fetchall())
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= max(1, 0.05 * n), (k, got[k], n)
