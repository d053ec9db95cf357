"""Dashboard summaries, percentiles and colours on small hand-made marts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sitescope.operators.lineage import ordered_parts
from sitescope.operators.stats import exact_percentiles
from sitescope.plans import layers, reporting

COLS = ("census_block_group string, opportunity_score double, gyms_within_half_mile bigint, "
        "distance_to_nearest_gym_miles double, opportunity_tier string, total_population bigint")


def test_percentiles_interpolate(spark):
    df = spark.createDataFrame([(v,) for v in (1.0, 2.0, 3.0, 10.0)] + [(None,)], "v double")
    r = exact_percentiles(df, "v", [0.05, 0.95]).first()
    assert (r["p0"], r["p1"]) == (pytest.approx(1.15), pytest.approx(8.95))


def test_percentiles_large_group_with_ties(spark):
    values = [float(i % 37) for i in range(20000)] + [5.0] * 10000
    df = spark.createDataFrame([("g", v) for v in values], "k string, v double")
    got = exact_percentiles(df, "v", [0.05, 0.5, 0.95], ["k"]).first()
    s = sorted(values)

    def want(p):
        pos = p * (len(s) - 1)
        lo = int(pos)
        hi = min(lo + 1, len(s) - 1)
        return s[lo] + (s[hi] - s[lo]) * (pos - lo)

    assert [got["p0"], got["p1"], got["p2"]] == [pytest.approx(want(p)) for p in (0.05, 0.5, 0.95)]


def test_percentiles_of_many_groups_keep_no_group_in_one_task(spark):
    rows = [("big", float(i * 7919 % 50_000)) for i in range(50_000)] + [(f"g{i % 40}", float(i % 11)) for i in range(900)] + [("none", None)]
    df = spark.createDataFrame(rows, "k string, v double")
    found = {r["k"]: r["p0"] for r in exact_percentiles(df, "v", [0.5], ["k"]).collect()}
    assert found == {r["k"]: r["m"] for r in df.groupBy("k").agg(F.median("v").alias("m")).collect() if r["k"] != "none"}
    parts = ordered_parts(df.where("v is not null"), "k", "v").where("k = 'big'").groupBy("_part").count()
    assert parts.count() > 1
    assert exact_percentiles(df.where("v < 0"), "v", [0.5]).first()["p0"] is None


def test_metric_domain_and_colours(spark):
    rows = [("a", 1.0, 0, 0.5, "Low Priority", 10), ("b", 2.0, 2, 1.5, "Low Priority", 20),
            ("c", 3.0, 1, None, "High Opportunity", 30), ("d", 10.0, 4, 0.25, "High Opportunity", 40)]
    f = spark.createDataFrame(rows, COLS)
    dom = {r["metric"]: (r["vmin"], r["vmax"]) for r in reporting.metric_domain(f).collect()}
    assert dom["opportunity_score"] == (pytest.approx(1.15), pytest.approx(8.95))
    assert dom["gyms_within_half_mile"] == (0.0, 4.0)
    assert dom["distance_to_nearest_gym_miles"] == (0.0, 1.5)
    colours = {r["census_block_group"]: r["fill_color"] for r in layers.choropleth_layer(f, reporting.metric_domain(f)).collect()}
    assert colours["a"] == "#ff0000"  # below vmin clamps to the first stop
    assert colours["d"] == "#008000"  # above vmax clamps to the last stop


def test_tier_summary_rounds_half_even(spark):
    rows = [("a", 2.0, 0, 0.1, "T", 1), ("b", 3.0, 0, 0.1, "T", 2), ("c", 3.0, 0, 0.1, "U", 3), ("d", 4.0, 0, 0.1, "U", 4)]
    out = {r["opportunity_tier"]: r["avg_score"] for r in reporting.tier_summary(spark.createDataFrame(rows, COLS)).collect()}
    assert out == {"T": 2.0, "U": 4.0}


def test_kpis_of_empty_view(spark):
    mart = spark.createDataFrame([("a", 1.0, 0, 0.1, "T", 5)], COLS).withColumn("is_underserved", __import__("pyspark.sql.functions", fromlist=["lit"]).lit(True))
    empty = mart.limit(0)
    r = reporting.kpi_summary(empty, mart).first()
    assert (r["areas"], r["areas_delta"], r["total_population"], r["avg_gyms_half_mile"], r["underserved_areas"]) == (0, -1, 0, None, 0)
