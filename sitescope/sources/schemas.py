"""Declared schemas of the source tables.

Sources are always read with these schemas, never inferred, so a drifting
file fails loudly at the boundary instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


def _estimates(table: str, count: int) -> list[tuple[str, object]]:
    """ACS estimate and margin columns ``<table>e1..eN`` then ``<table>m1..mN``."""
    return [(f"{table}e{i}", LongType()) for i in range(1, count + 1)] + [
        (f"{table}m{i}", LongType()) for i in range(1, count + 1)
    ]


POINT = _s(("lon", DoubleType()), ("lat", DoubleType()))
POLYGON_PARTS = ArrayType(ArrayType(ArrayType(ArrayType(DoubleType()))))

BLOCK_GROUPS = _s(
    ("census_block_group", StringType()),
    ("state", StringType()),
    ("county", StringType()),
    ("state_fips", StringType()),
    ("county_fips", StringType()),
    ("tract_code", StringType()),
    ("block_group", StringType()),
    ("geometry", StringType()),
)

AGE_SEX = _s(("census_block_group", StringType()), *_estimates("B01001", 49))
HOUSEHOLD_INCOME = _s(("census_block_group", StringType()), *_estimates("B19013", 1))
LABOR_FORCE = _s(("census_block_group", StringType()), *_estimates("B23025", 7))

ADDRESS = _s(
    ("freeform", StringType()),
    ("locality", StringType()),
    ("postcode", StringType()),
    ("region", StringType()),
    ("country", StringType()),
)

PLACES = _s(
    ("id", StringType()),
    ("geometry", POINT),
    ("names", _s(("primary", StringType()), ("common", ArrayType(_s(("primary", StringType())))))),
    ("categories", _s(("primary", StringType()), ("alternate", ArrayType(StringType())))),
    ("basic_category", StringType()),
    ("addresses", ArrayType(ADDRESS)),
    ("phones", ArrayType(StringType())),
    ("websites", ArrayType(StringType())),
    ("operating_status", StringType()),
    ("confidence", DoubleType()),
    ("update_time", TimestampType()),
)

DEMOGRAPHIC_UPDATES = _s(
    ("change_id", LongType()),
    ("census_block_group", StringType()),
    ("total_population", LongType()),
    ("pop_age_18_54", LongType()),
    ("median_household_income", LongType()),
    ("employed_population", LongType()),
    ("updated_at", TimestampType()),
    ("ingested_at", TimestampType()),
    ("source_file", StringType()),
)

TEST_RESULTS = _s(
    ("run_id", LongType()),
    ("run_started_at", TimestampType()),
    ("target", StringType()),
    ("model", StringType()),
    ("column_name", StringType()),
    ("test_name", StringType()),
    ("status", StringType()),
    ("failures", LongType()),
    ("execution_time", DoubleType()),
)

AREA_EXCLUSIONS = _s(
    ("census_block_group", StringType()),
    ("reason", StringType()),
    ("added_at", TimestampType()),
)

AREA_MEASURES = _s(("census_block_group", StringType()), ("amount_land", LongType()), ("amount_water", LongType()))

PLACE_SERVICE = _s(
    ("place_id", StringType()),
    ("capacity", LongType()),
    ("opening_hours", ArrayType(_s(("day", LongType()), ("opens", LongType()), ("closes", LongType())))),
)

DEMOGRAPHIC_REVISIONS = _s(
    ("change_id", LongType()),
    ("census_block_group", StringType()),
    ("total_population", LongType()),
    ("pop_age_18_54", LongType()),
    ("median_household_income", DoubleType()),
    ("median_age", DoubleType()),
    ("households", LongType()),
    ("estimate_status", StringType()),
    ("updated_at", TimestampType()),
    ("ingested_at", TimestampType()),
)

SCHEMAS: dict[str, StructType] = {
    "block_groups": BLOCK_GROUPS,
    "age_sex": AGE_SEX,
    "household_income": HOUSEHOLD_INCOME,
    "labor_force": LABOR_FORCE,
    "places": PLACES,
    "demographic_updates": DEMOGRAPHIC_UPDATES,
    "test_results": TEST_RESULTS,
    "area_exclusions": AREA_EXCLUSIONS,
    "area_measures": AREA_MEASURES,
    "place_service": PLACE_SERVICE,
    "demographic_revisions": DEMOGRAPHIC_REVISIONS,
}
