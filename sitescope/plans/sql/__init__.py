"""DuckDB SQL stating what some jobs return, over the source tables as views.

Each file computes one job's result by brute force; the tests compare the
Spark job with it.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load(name: str) -> str:
    """The SQL text of ``<name>.sql``."""
    return (_HERE / f"{name}.sql").read_text()


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def with_views(views: list[tuple[str, str]], query: str) -> str:
    """``query`` preceded by named common table expressions built from other SQL files.

    ``views`` are (name, sql file) pairs, defined in order, so later ones may
    read earlier ones.
    """
    defs = ",\n".join(f"{name} AS (\n{load(src)}\n)" for name, src in views)
    return f"WITH {defs}\nSELECT * FROM (\n{load(query)}\n)"


def region_radius_pairs() -> str:
    return with_views(
        [("area_centroids", "area_centroids"), ("fitness_facilities", "fitness_facilities")],
        "radius_pairs_given_centroids",
    )


def _nationwide(query: str) -> str:
    return with_views(
        [
            ("area_centroids", "area_centroids"),
            ("all_facilities", "all_facilities"),
            ("nationwide_distances", "nationwide_distances_given_centroids"),
        ],
        query,
    )


def radius_counts() -> str:
    return _nationwide("radius_counts_given_distances")


def nearest_facility() -> str:
    return _nationwide("nearest_facility_given_distances")


def k_nearest_facilities() -> str:
    return _nationwide("k_nearest_given_distances")


_MART_VIEWS = [
    ("area_centroids", "area_centroids"),
    ("staged_demographics", "staged_demographics"),
    ("mart_areas", "region_areas"),
    ("mart_facilities", "fitness_facilities"),
    ("mart", "mart_flat_given_views"),
]

_ALL_REGION_VIEWS = [
    ("area_centroids", "area_centroids"),
    ("staged_demographics", "staged_demographics"),
    ("mart_areas", "all_areas"),
    ("mart_facilities", "all_facilities"),
    ("mart", "mart_flat_given_views"),
]


def mart_flat() -> str:
    """The region mart's flat columns."""
    return with_views(_MART_VIEWS[:-1], "mart_flat_given_views")


def over_mart(query: str) -> str:
    """A query over the flat region mart (view ``mart``)."""
    return with_views(_MART_VIEWS, query)


def over_all_region_mart(query: str) -> str:
    """A query over the flat all-region mart (view ``mart``)."""
    return with_views(_ALL_REGION_VIEWS, query)


def over_filtered(query: str) -> str:
    """A query over the default filtered view (views ``mart`` and ``filtered``)."""
    return with_views([*_MART_VIEWS, ("filtered", "filtered_given_mart")], query)


def facility_catchment() -> str:
    return with_views(
        [
            ("area_centroids", "area_centroids"),
            ("fitness_facilities", "fitness_facilities"),
            ("staged_demographics", "staged_demographics"),
            ("region_demand", "region_demand_given_views"),
        ],
        "facility_catchment_given_views",
    )


def category_accessibility() -> str:
    return with_views(
        [
            ("area_centroids", "area_centroids"),
            ("staged_places", "staged_places"),
            ("staged_demographics", "staged_demographics"),
            ("region_demand", "region_demand_given_views"),
        ],
        "category_accessibility_given_views",
    )


def oversized_areas() -> str:
    return with_views([("area_centroids", "area_centroids")], "oversized_areas_given_centroids")


def outline_rings() -> str:
    return with_views([("valid_geographies", "valid_geographies")], "outline_rings_given_valid")


def staged_areas() -> str:
    return with_views([("valid_geographies", "valid_geographies")], "staged_areas_given_valid")


def area_demand() -> str:
    return with_views(
        [
            ("valid_geographies", "valid_geographies"),
            ("staged_areas", "staged_areas_given_valid"),
            ("staged_demographics", "staged_demographics"),
        ],
        "area_demand_given_views",
    )
