"""Stored dashboard outputs: the feature layer and one refresh's side tables."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from sitescope import jobs
from sitescope.plans import reporting
from sitescope.plans.context import Run
from sitescope.sources import store


def test_feature_layer_reads_back(spark, sf001):
    features = jobs.feature_layer(spark, sf001)
    filtered = jobs.explore_filter(spark, sf001)
    facilities = jobs.fitness_facilities(spark, sf001)
    counts = {r["feature_type"]: r["count"] for r in features.groupBy("feature_type").count().collect()}
    assert counts == {"area": filtered.count(), "facility": facilities.count()}
    for r in features.limit(50).collect():
        g = json.loads(r["geometry"])
        assert g["type"] in ("Polygon", "MultiPolygon", "Point")
        assert len(r["popup"]) == (10 if r["feature_type"] == "area" else 2)


def test_refresh_tables_share_one_snapshot(spark, sf001):
    tiers = jobs.dashboard_refresh(spark, sf001)
    run = Run.of(spark, sf001)
    kpis = store.read_table(spark, run.root, "dashboard_kpis").first()
    ratings = store.read_table(spark, run.root, "dashboard_ratings")
    top = store.read_table(spark, run.root, "dashboard_top")
    areas = tiers.agg(F.sum("areas")).first()[0] or 0
    assert kpis["areas"] == areas == (ratings.agg(F.sum("areas")).first()[0] or 0)
    assert top.count() == min(10, areas)
    assert set(r["opportunity_tier"] for r in tiers.collect()) <= {"High Opportunity", "Medium Opportunity"}
    assert top.columns == list(reporting.TOP_COLUMNS)
