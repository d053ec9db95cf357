"""Column contracts and source checks catch planted defects.

All rows here are made up for the tests.
"""

from __future__ import annotations

import hashlib

from sitescope import jobs
from sitescope.plans import maintenance


def test_masking_keeps_shape_and_joins(spark):
    rows = [(["555", None], [{"freeform": "1 Main", "locality": "X"}]), (["555"], None), (None, [])]
    df = spark.createDataFrame(rows, "phones array<string>, addresses array<struct<freeform:string,locality:string>>")
    out = maintenance.mask_contacts(df, "salt:").collect()
    assert out[0]["phones"][0] == out[1]["phones"][0] and len(out[0]["phones"][0]) == 64
    assert out[0]["phones"][0] == hashlib.sha256(b"salt:555").hexdigest()
    assert out[0]["phones"][1] is None and out[2]["phones"] is None
    assert out[0]["addresses"][0]["locality"] == "X" and out[0]["addresses"][0]["freeform"] != "1 Main"
    assert out[1]["addresses"] is None and out[2]["addresses"] == []


def test_column_drift(spark):
    target = spark.createDataFrame([("k", 1, "x")], "key string, a int, gone string")
    batch = spark.createDataFrame([("k", 2, 5.0)], "key string, a bigint, new double")
    drift = {(r["column_name"], r["change"]) for r in maintenance.column_drift(target, batch).collect()}
    assert drift == {("new", "added"), ("gone", "removed"), ("a", "retyped")}


def test_report_holds_every_rule_of_every_model(spark, sf0001):
    """The rules by name: keys are unique and filled, verdicts and flags hold known values."""
    filled = {
        "staged_areas": "census_block_group geography", "staged_demographics": "census_block_group total_population",
        "staged_places": "place_id geography latitude longitude", "facilities": "place_id display_name gym_type geography",
        "demand_metrics": "census_block_group demand_score is_high_demand_area geography",
        "accessibility_mart": "census_block_group geography geometry_json total_population demand_score gyms_within_1_mile"
        " gyms_within_half_mile accessibility_rating is_underserved opportunity_score opportunity_tier",
    }
    known = {
        "facilities": "gym_type", "demand_metrics": "is_high_demand_area",
        "accessibility_mart": "is_underserved accessibility_rating opportunity_tier",
    }
    wanted = {(m, c, "not_null") for m, columns in filled.items() for c in columns.split()}
    wanted |= {(m, columns.split()[0], "unique") for m, columns in filled.items()}
    wanted |= {(m, c, "accepted_values") for m, columns in known.items() for c in columns.split()}
    report = jobs.data_quality_report(spark, sf0001).collect()
    assert len(report) == len(wanted) == 38
    assert {(r["model"], r["column_name"], r["test_name"]) for r in report} == wanted
    by_rule = {(r["model"], r["column_name"], r["test_name"]): r["failures"] for r in report}
    areas = jobs.staged_areas(spark, sf0001)
    assert by_rule["staged_areas", "geography", "not_null"] == areas.where("geography is null").count()
    places = jobs.staged_places(spark, sf0001).groupBy("place_id").count().where("count > 1").count()
    assert by_rule["staged_places", "place_id", "unique"] == places
