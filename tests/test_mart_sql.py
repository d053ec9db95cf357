"""The mart and the dashboard summaries against brute-force DuckDB SQL."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sitescope import jobs
from sitescope.plans import sql

from helpers import duck


def _close(a, b):
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and a == pytest.approx(b, rel=1e-9, abs=1e-6)
    return a == b


def _same(got, want, nkey):
    g = {tuple(r[:nkey]): tuple(r[nkey:]) for r in got}
    w = {tuple(r[:nkey]): tuple(r[nkey:]) for r in want}
    assert set(g) == set(w)
    for k in w:
        assert all(_close(a, b) for a, b in zip(g[k], w[k])), (k, g[k], w[k])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_flat_mart_matches_sql(spark, scale):
    location = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    mart = jobs.accessibility_mart(spark, location)
    cols = [c for c in mart.columns if c not in ("geography", "geometry_json", "nearest_gym")]
    flat = mart.select(*cols[:14], F.col("nearest_gym.name"), F.col("nearest_gym.type"), *cols[14:])
    _same([tuple(r) for r in flat.collect()], duck(location).execute(sql.mart_flat()).fetchall(), 1)


CASES = [
    ("tier_summary", lambda: sql.over_filtered("tier_summary_given_filtered"), 1),
    ("rating_summary", lambda: sql.over_filtered("rating_summary_given_filtered"), 1),
    ("kpi_summary", lambda: sql.over_filtered("kpi_summary_given_filtered"), 1),
    ("top_opportunities", lambda: sql.over_filtered("top_opportunities_given_filtered"), 1),
    ("coverage_curve", lambda: sql.over_mart("coverage_curve_given_mart"), 1),
    ("nearest_type_share", lambda: sql.over_mart("nearest_type_share_given_mart"), 1),
    ("county_accessibility_summary", lambda: sql.over_all_region_mart("county_summary_given_mart"), 2),
    ("county_top_opportunities", lambda: sql.over_all_region_mart("county_top_given_mart"), 3),
    ("facility_catchment", sql.facility_catchment, 1),
    ("filter_domains", lambda: sql.over_mart("filter_domains_given_mart"), 0),
    ("metric_domain", lambda: sql.over_filtered("metric_domain_given_filtered"), 1),
    ("choropleth_layer", lambda: sql.over_filtered("choropleth_layer_given_filtered"), 1),
    ("dashboard_refresh", lambda: sql.over_mart("dashboard_refresh_given_mart"), 1),
    ("category_accessibility", sql.category_accessibility, 1),
]


@pytest.mark.parametrize("job,query,nkey", CASES)
def test_dashboard_jobs_match_sql(spark, sf001, job, query, nkey):
    got = [tuple(r) for r in getattr(jobs, job)(spark, sf001).collect()]
    _same(got, duck(sf001).execute(query()).fetchall(), nkey)
