"""Views, stored models and marts follow their source tables, and are not rebuilt while those stay the same."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from sitescope import jobs
from sitescope.plans.context import Run
from sitescope.sources.readers import scan_source


@pytest.fixture()
def tables(sf0001, tmp_path):
    """A copy of the source tables that a test may change."""
    for name in os.listdir(sf0001):
        shutil.copy(os.path.join(sf0001, name), tmp_path / name)
    return str(tmp_path)


def versions(spark, run, name):
    return spark.read.parquet(f"{run.root}/{name}/_commits/*").count()


def double_population(spark, tables):
    doubled = scan_source(spark, tables, "age_sex").withColumn("B01001e1", F.col("B01001e1") * 2)
    doubled.write.parquet(f"{tables}/new")
    os.remove(f"{tables}/age_sex.parquet")
    os.rename(f"{tables}/new", f"{tables}/age_sex.parquet")


def residents(frame):
    return frame.agg(F.sum("total_population")).first()[0]


def test_changed_census_is_seen_everywhere(spark, tables):
    before = {
        "demand": residents(jobs.area_demand(spark, tables)),
        "mart": residents(jobs.exclude_areas(spark, tables)),
        "counties": jobs.county_accessibility_summary(spark, tables).agg(F.sum("population")).first()[0],
    }
    extract = residents(jobs.dashboard_extract(spark, tables))
    jobs.refreshed_mart(spark, tables)
    double_population(spark, tables)
    assert residents(jobs.dashboard_extract(spark, tables)) == extract  # the stored mart as it is
    after = {
        "demand": residents(jobs.area_demand(spark, tables)),
        "mart": residents(jobs.exclude_areas(spark, tables)),
        "counties": jobs.county_accessibility_summary(spark, tables).agg(F.sum("population")).first()[0],
    }
    assert after == {name: 2 * n for name, n in before.items()}
    assert residents(spark.table("area_demand")) == after["demand"]
    changed = sorted(jobs.tier_changes(spark, tables).collect())
    jobs.accessibility_mart(spark, tables), jobs.refreshed_mart(spark, tables)
    assert sorted(jobs.tier_changes(spark, tables).collect()) == changed


def test_changed_places_are_seen_in_the_views(spark, tables):
    n = jobs.fitness_facilities(spark, tables).count()
    places = scan_source(spark, tables, "places")
    places.where("id not in (select place_id from fitness_facilities)").write.parquet(f"{tables}/new")
    os.remove(f"{tables}/places.parquet")
    os.rename(f"{tables}/new", f"{tables}/places.parquet")
    assert n > 0 and jobs.fitness_facilities(spark, tables).count() == spark.table("fitness_facilities").count() == 0


def test_unchanged_sources_cause_no_rebuild(spark, tables):
    jobs.county_top_opportunities(spark, tables)
    run = Run.of(spark, tables)
    names = ("multi_region_mart", "models/boundaries", "models/all_demand")
    before = [versions(spark, run, name) for name in names]
    other = Run(spark, tables)  # as in a new session
    assert other.multi_region_mart.count() and other.all_demand.count()
    double_population(spark, tables)
    assert [versions(spark, run, name) for name in names] == before == [1, 1, 1]
    jobs.county_top_opportunities(spark, tables)
    assert [versions(spark, run, name) for name in names] == [2, 1, 2]  # boundaries don't depend on the census


def test_jobs_on_keys_do_not_read_boundaries(spark, tables):
    plan = Run.of(spark, tables).all_demand.select("census_block_group", "total_population")._jdf.queryExecution().executedPlan().toString()
    schema = plan[plan.index("ReadSchema:") :]
    assert "total_population" in schema and "geography" not in schema and "geometry_json" not in schema
