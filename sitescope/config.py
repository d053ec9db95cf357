"""Analysis parameters: region, facility category, radii, weights and limits.

The defaults describe the gym-accessibility study of San Francisco block
groups; every job accepts another ``AnalysisConfig`` to study another region,
category or set of thresholds.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Mean Earth radius in metres used by every distance in the package.
EARTH_RADIUS_M = 6_371_008.8

# Metres to statute miles, as the mart reports distances.
METRES_TO_MILES = 0.000621371


@dataclass(frozen=True)
class Region:
    """One county and the bounding box its facilities are cut to."""

    state: str = "CA"
    county: str = "San Francisco County"
    min_lon: float = -122.52
    max_lon: float = -122.35
    min_lat: float = 37.70
    max_lat: float = 37.84


@dataclass(frozen=True)
class AnalysisConfig:
    region: Region = field(default_factory=Region)

    # Facility category rule: exact lower-cased basic categories, or a primary
    # category containing one of the fragments.
    basic_categories: tuple[str, ...] = ("gym", "fitness_studio", "sport_fitness_facility")
    primary_fragments: tuple[str, ...] = ("fitness", "gym")
    # Operating status (lower-cased, exact) that removes a facility.
    closed_status: str = "closed"
    # Facility type by lower-cased basic category, and the fallback type.
    facility_types: tuple[tuple[str, str], ...] = (
        ("gym", "Traditional Gym"),
        ("fitness_studio", "Boutique Fitness"),
        ("sport_fitness_facility", "Sports Facility"),
    )
    other_type: str = "Other Fitness"

    # Coverage radii in metres from the area centroid (half mile, one mile).
    inner_radius_m: float = 804.0
    outer_radius_m: float = 1609.0

    # Prime-age cohort: ACS sex-by-age bands for ages 18 to 39, male then female.
    cohort_columns: tuple[str, ...] = tuple(f"B01001e{i}" for i in range(7, 14)) + tuple(
        f"B01001e{i}" for i in range(31, 38)
    )
    total_column: str = "B01001e1"
    income_column: str = "B19013e1"
    employed_column: str = "B23025e3"

    # Demand score = (w_cohort*cohort + w_income*income + w_employed*employed) / divisor,
    # i.e. 0.4*cohort + 0.3*income/1000 + 0.3*employed, summed as integers.
    weight_cohort: int = 4000
    weight_income: int = 3
    weight_employed: int = 3000
    weight_divisor: int = 10000

    # High-demand limits, all strict.
    min_cohort: int = 500
    min_income: int = 75000
    min_employed: int = 300

    # Opportunity multipliers.
    underserved_factor: float = 2.0
    sparse_factor: float = 1.5

    def with_region(self, **kwargs) -> "AnalysisConfig":
        from dataclasses import replace

        return replace(self, region=replace(self.region, **kwargs))


DEFAULTS = AnalysisConfig()

# Accepted values of the verdict columns, in rule order.
FACILITY_TYPES = ("Traditional Gym", "Boutique Fitness", "Sports Facility", "Other Fitness")
RATINGS = ("Excellent", "Good", "Fair", "Poor", "Very Poor")
TIERS = ("High Opportunity", "Medium Opportunity", "Low Priority", "Saturated")
