"""Verdicts within the census margins of error, against a plain loop over the tables."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from sitescope import jobs
from sitescope.config import DEFAULTS
from sitescope.plans.context import Run

KEY = "census_block_group"


def tier(demand, inner):
    if demand >= 450 and inner <= 2:
        return "High Opportunity"
    if (demand >= 350 and inner <= 5) or (demand >= 550 and inner <= 8):
        return "Medium Opportunity"
    return "Saturated" if inner >= 15 else "Low Priority"


def test_confidence_equals_a_loop(spark, sf001):
    tables = {}
    for name in ("age_sex", "household_income", "labor_force"):
        read = duckdb.sql(f"from read_parquet('{os.path.join(sf001, name)}.parquet')")
        columns = read.columns
        for row in read.fetchall():
            tables.setdefault(row[0], {}).update(zip(columns, row, strict=True))
    got = {r[KEY]: r for r in jobs.verdict_confidence(spark, sf001).collect()}
    mart = Run.of(spark, sf001).multi_region_mart.select(KEY, "demand_score", "gyms_within_half_mile", "gyms_within_1_mile", "opportunity_tier", "is_underserved").collect()
    assert len(got) == len(mart)
    known = 0
    for area in mart:
        census, row, inner = tables[area[KEY]], got[area[KEY]], area.gyms_within_half_mile
        assert (row.demand_score, row.opportunity_tier, row.is_underserved) == (area.demand_score, area.opportunity_tier, area.is_underserved)
        estimates = [*DEFAULTS.cohort_columns, "B19013e1", "B23025e3"]
        values, margins = [census.get(e) for e in estimates], [census.get(e.replace("e", "m")) for e in estimates]
        if any(v is None or v < 0 for v in values + margins):
            assert tuple(row)[2] is None and row.tier_at_low is row.tier_at_high is row.surely_underserved is row.possibly_underserved is None
            continue
        known += 1
        cohort = math.sqrt(sum(m * m for m in margins[:14]))
        margin = math.sqrt((0.4 * cohort) ** 2 + (0.3 * margins[14] / 1000) ** 2 + (0.3 * margins[15]) ** 2)
        assert row.demand_margin == pytest.approx(margin)
        assert (row.tier_at_low, row.tier_at_high) == (tier(area.demand_score - margin, inner), tier(area.demand_score + margin, inner))
        for sign, flag in ((-1, row.surely_underserved), (1, row.possibly_underserved)):
            high = sum(values[:14]) + sign * cohort > 500 and values[14] + sign * margins[14] > 75_000 and values[15] + sign * margins[15] > 300
            assert flag == (high and inner == 0 and area.gyms_within_1_mile <= 1)
        assert row.surely_underserved <= row.is_underserved <= row.possibly_underserved
    assert known > 100
