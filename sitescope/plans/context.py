"""Shared wiring of one analysis run: sources, staged models and stored tables."""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitescope import __version__
from sitescope.config import DEFAULTS, AnalysisConfig
from sitescope.plans import staging
from sitescope.plans.mart import area_centroids, build_mart
from sitescope.sources import store
from sitescope.sources.readers import Sources, fingerprints

def application_id(spark: SparkSession) -> str:
    """The Spark application's id, the scope of per-session caches."""
    try:
        return spark.sparkContext.applicationId
    except Exception:  # sessions without a local SparkContext expose it as a setting
        return spark.conf.get("spark.app.id", "default")


def table_root(spark: SparkSession, location: str, cfg: AnalysisConfig = DEFAULTS) -> str:
    """Where the stored tables derived from ``location`` live in the warehouse."""
    absolute = os.path.abspath(location) if "://" not in location else location
    digest = hashlib.sha1(f"{absolute}|{cfg!r}".encode()).hexdigest()[:10]
    tag = re.sub(r"[^A-Za-z0-9_.-]", "_", os.path.basename(absolute.rstrip("/")) or "data")
    return f"{store.warehouse_root(spark)}/sitescope/{tag}-{digest}"


_RUNS: dict[tuple[str, str, AnalysisConfig], "Run"] = {}

#: Source tables that the models are built from.
CENSUS = ("block_groups", "age_sex", "household_income", "labor_force")
MART_SOURCES = (*CENSUS, "places")


class Run:
    """Sources, staged models and stored tables of one location and config.

    Models are stored as columnar tables together with a fingerprint of the source files behind them. A
    model is built again only when one of its own sources has changed; other sessions reuse it too.
    ``Run.of`` returns one instance per Spark application, location and config for as long as no source changes.
    """

    def __init__(self, spark: SparkSession, location: str, cfg: AnalysisConfig = DEFAULTS, marks: dict[str, str] | None = None):
        self.spark = spark
        self.location = location
        self.cfg = cfg
        self.src = Sources(spark, location)
        self.root = table_root(spark, location, cfg)
        self.marks = fingerprints(spark, location) if marks is None else marks

    @classmethod
    def of(cls, spark: SparkSession, location: str, cfg: AnalysisConfig = DEFAULTS) -> "Run":
        key, marks = (application_id(spark), location, cfg), fingerprints(spark, location)
        if key not in _RUNS or _RUNS[key].marks != marks:
            _RUNS[key] = cls(spark, location, cfg, marks)
        return _RUNS[key]

    # Staged models -----------------------------------------------------
    # Parsed boundaries, centroids, facilities and demand feed many jobs each, and
    # jobs that need only keys or numbers never read the wide boundary columns.
    @cached_property
    def staged_areas(self) -> DataFrame:
        return self.stored("models/areas", lambda: staging.stage_areas(self.src.block_groups(), self.cfg), ["block_groups"])

    @cached_property
    def parsed_boundaries(self) -> DataFrame:
        return self.stored("models/boundaries", lambda: staging.parse_boundaries(self.src.block_groups()), ["block_groups"])

    @cached_property
    def all_areas(self) -> DataFrame:
        """Every state's areas, taken from the one parse of all boundaries."""
        return self.parsed_boundaries.select(
            *staging.AREA_CODE_COLUMNS, F.col("geometry").alias("geometry_json"), "geography"
        )

    @cached_property
    def all_centroids(self) -> DataFrame:
        """Centroids of every valid boundary."""
        return self.stored("models/centroids", lambda: area_centroids(self.parsed_boundaries), ["block_groups"])

    @cached_property
    def staged_demographics(self) -> DataFrame:
        cols = staging.demographic_columns(self.cfg)
        return staging.stage_demographics(
            self.src.age_sex(cols["age_sex"]),
            self.src.household_income(cols["household_income"]),
            self.src.labor_force(cols["labor_force"]),
            self.cfg,
        )

    @cached_property
    def staged_places(self) -> DataFrame:
        return staging.stage_places(self.src.places(staging.PLACE_COLUMNS), self.cfg)

    @cached_property
    def all_places(self) -> DataFrame:
        """Every place with a point, no box."""
        return staging.stage_places(self.src.places(staging.PLACE_COLUMNS), None)

    @cached_property
    def facilities(self) -> DataFrame:
        return self.stored("models/facilities", lambda: staging.select_facilities(self.staged_places, self.cfg), ["places"])

    @cached_property
    def all_facilities(self) -> DataFrame:
        """Open facilities of the category anywhere, not cut at the box.

        Only the columns the distance jobs read are stored: id, display
        name, type and coordinates.
        """
        columns = ["place_id", "display_name", "gym_type", "longitude", "latitude"]
        return self.stored("models/all_facilities", lambda: staging.select_facilities(self.all_places, self.cfg).select(*columns), ["places"])

    @cached_property
    def demand(self) -> DataFrame:
        return self.stored("models/demand", lambda: staging.demand_metrics(self.staged_areas, self.staged_demographics, self.cfg), CENSUS)

    @cached_property
    def all_demand(self) -> DataFrame:
        return self.stored("models/all_demand", lambda: staging.demand_metrics(self.all_areas, self.staged_demographics, self.cfg), CENSUS)

    def publish_views(self) -> None:
        """Expose the staged models as temporary views, without storing them."""
        self.staged_areas.createOrReplaceTempView("staged_areas")
        self.staged_demographics.createOrReplaceTempView("staged_demographics")
        self.staged_places.createOrReplaceTempView("staged_places")
        self.facilities.createOrReplaceTempView("fitness_facilities")
        self.demand.createOrReplaceTempView("area_demand")

    # Stored tables -----------------------------------------------------
    def inputs(self, sources: Sequence[str]) -> str:
        """Fingerprint of the sources' files, which a table built from them is stored with."""
        return hashlib.sha1(repr([__version__, *[(s, self.marks.get(s)) for s in sorted(sources)]]).encode()).hexdigest()

    def write(self, df: DataFrame, name: str, sources: Sequence[str] = (), **kwargs) -> DataFrame:
        """Store ``df`` as a new version of ``name``, built from ``sources`` as they are now, and return the stored rows."""
        store.write_table(df, self.root, name, inputs=self.inputs(sources) if sources else None, **kwargs)
        return store.read_table(self.spark, self.root, name)

    def stored(self, name: str, build: Callable[[], DataFrame], sources: Sequence[str]) -> DataFrame:
        """The newest stored version of table ``name``; ``build()`` makes a new one if any of ``sources`` has changed."""
        commit = store.latest_version(self.spark, self.root, name)
        if commit is None or commit.inputs != self.inputs(sources):
            return self.write(build(), name, sources)
        return store.read_version(self.spark, commit)

    def build_mart(self) -> DataFrame:
        """Build the region mart from the sources as they are now, and store it."""
        return self.write(build_mart(self.demand, self.facilities, self.cfg), "accessibility_mart", MART_SOURCES)

    @property
    def mart(self) -> DataFrame:
        """The stored region mart, built anew only if its sources have changed."""
        return self.stored("accessibility_mart", lambda: build_mart(self.demand, self.facilities, self.cfg), MART_SOURCES)

    @property
    def last_mart(self) -> DataFrame:
        """The region mart as it was last stored, whatever has changed since."""
        commit = store.latest_version(self.spark, self.root, "accessibility_mart")
        return self.mart if commit is None else store.read_version(self.spark, commit)

    def _multi_region_mart(self) -> DataFrame:
        located = self.all_centroids.select("census_block_group", "centroid_lon", "centroid_lat")
        return build_mart(self.all_demand, self.all_facilities, self.cfg, located=located)

    def build_multi_region_mart(self) -> DataFrame:
        """Build the mart of all counties from the sources as they are now, and store it."""
        return self.write(self._multi_region_mart(), "multi_region_mart", MART_SOURCES)

    @property
    def multi_region_mart(self) -> DataFrame:
        return self.stored("multi_region_mart", self._multi_region_mart, MART_SOURCES)
