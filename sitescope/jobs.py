"""Runnable jobs: each takes a Spark session and the folder of source tables.

Every job reads the sources it needs from ``data_dir`` (one parquet table per
``<name>.parquet``), runs on Spark and returns its result as a DataFrame.
Jobs that store tables write them under the session's warehouse directory.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitescope.operators import quality, spatial, timeseries
from sitescope.plans import analysis, category_model, changes, contracts, duplicates, layers, maintenance, monitoring, reporting, review, service, site_gain, surroundings
from sitescope.plans import mart as mart_plan
from sitescope.plans.context import MART_SOURCES, Run
from sitescope.sources import boxes, store
from sitescope.sources.readers import Sources
from sitescope.operators.lineage import materialize

KEY = "census_block_group"


# Staged models ------------------------------------------------------------

def staged_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """The region's block groups with boundaries parsed from GeoJSON."""
    run = Run.of(spark, data_dir)
    run.staged_areas.createOrReplaceTempView("staged_areas")
    return spark.table("staged_areas")


def staged_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One demographic row per block group from the three census tables."""
    run = Run.of(spark, data_dir)
    run.staged_demographics.createOrReplaceTempView("staged_demographics")
    return spark.table("staged_demographics")


def staged_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat places inside the region's bounding box."""
    run = Run.of(spark, data_dir)
    run.staged_places.createOrReplaceTempView("staged_places")
    return spark.table("staged_places")


def places_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """The region's places, read from a copy of the feed whose files each cover a small box.

    The copy holds all places with a point and is written again only when the feed has changed, so
    staging one region after the other opens few files each time.
    """
    run = Run.of(spark, data_dir)
    flat, region, inputs = run.all_places, run.cfg.region, run.inputs(["places"])
    stored = store.latest_version(spark, run.root, "located_places/versions")
    if stored is None or stored.inputs != inputs:
        boxes.write_boxes(flat, "longitude", "latitude", run.root, "located_places", inputs)
    box = (region.min_lon, region.min_lat, region.max_lon, region.max_lat)
    return boxes.read_box(spark, run.root, "located_places", flat, "longitude", "latitude", box)


def fitness_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open fitness facilities in the box, with display name and type."""
    run = Run.of(spark, data_dir)
    run.facilities.createOrReplaceTempView("fitness_facilities")
    return spark.table("fitness_facilities")


def area_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populated region areas with demand score and high-demand flag."""
    run = Run.of(spark, data_dir)
    run.demand.createOrReplaceTempView("area_demand")
    return spark.table("area_demand")


def parsed_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every boundary validated and parsed; invalid rows go to a quarantine table."""
    run = Run.of(spark, data_dir)
    parsed = run.parsed_boundaries
    run.write(
        parsed.filter(F.col("reason").isNotNull()).select(
            "census_block_group", "state", "county", F.col("geometry").alias("geometry_json"), "reason"
        ),
        "boundary_quarantine",
    )
    return parsed.select("census_block_group", F.col("reason").isNull().alias("is_valid"), "reason", "vertex_count", "geography")


def area_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centroid and planar area of every valid boundary, any state."""
    run = Run.of(spark, data_dir)
    return run.all_centroids


def outline_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outline vertices of each region area: first part's outer ring, as lat/lon."""
    run = Run.of(spark, data_dir)
    return (
        run.staged_areas.filter(F.col("geography").isNotNull())
        .select("census_block_group", F.posexplode(F.get(F.get("geography", 0), 0)).alias("vertex_index", "pos"))
        .select(
            "census_block_group",
            F.col("vertex_index").cast("int"),
            F.get("pos", 1).alias("lat"),
            F.get("pos", 0).alias("lon"),
        )
    )


# Mart -----------------------------------------------------------------------

def accessibility_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the accessibility mart of the region from the sources as they are now."""
    run = Run.of(spark, data_dir)
    run.publish_views()
    return run.build_mart()


# Dashboard ------------------------------------------------------------------

def dashboard_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty flat columns of the stored mart, geometry as GeoJSON, best score first."""
    return reporting.mart_extract(Run.of(spark, data_dir).last_mart)


def _filtered(run: Run, **params) -> DataFrame:
    mart = run.mart
    return reporting.explore_filter(
        reporting.mart_extract(mart), mart, run.src.area_exclusions(["census_block_group"]), **params
    )


def explore_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard filter with its defaults: all tiers, any population, any distance, exclusions on."""
    return _filtered(Run.of(spark, data_dir))


def exclude_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mart without the areas listed in the exclusion table."""
    run = Run.of(spark, data_dir)
    return reporting.exclude_areas(run.mart, run.src.area_exclusions(["census_block_group"]))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline numbers of the default filtered view."""
    run = Run.of(spark, data_dir)
    return reporting.kpi_summary(_filtered(run), run.mart)


def tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas, residents and mean score per tier of the default filtered view."""
    return reporting.tier_summary(_filtered(Run.of(spark, data_dir)))


def rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas and residents per accessibility rating of the default filtered view."""
    return reporting.rating_summary(_filtered(Run.of(spark, data_dir)))


def filter_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranges for the filter controls from the unfiltered mart."""
    return reporting.filter_domains(Run.of(spark, data_dir).mart)


def metric_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact colour-scale bounds of each map metric over the default filtered view."""
    return reporting.metric_domain(_filtered(Run.of(spark, data_dir)))


def metric_domain_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colour-scale bounds with an approximate score percentile, for very large marts."""
    return reporting.metric_domain(_filtered(Run.of(spark, data_dir)), approximate=True)


def choropleth_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill colour of each filtered area from its opportunity score."""
    filtered = _filtered(Run.of(spark, data_dir))
    return layers.choropleth_layer(filtered, reporting.metric_domain(filtered))


def map_metric_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill colours of each filtered area for every map metric; their scales are stored as a legend."""
    run = Run.of(spark, data_dir)
    filtered = materialize(_filtered(run).select("census_block_group", *layers.METRIC_STOPS))
    legend = run.write(layers.legend(reporting.metric_domain(filtered)), "map_legend")
    return _union([
        layers.choropleth_layer(filtered, legend, m).select("census_block_group", F.lit(m).alias("metric"), "metric_value", "fill_color")
        for m in layers.METRIC_STOPS
    ])


def feature_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map features of the filtered areas and all facilities, stored as JSON lines."""
    run = Run.of(spark, data_dir)
    features = layers.feature_layer(_filtered(run), run.facilities)
    path = store.write_table_as(features, run.root, "feature_layer", "json")
    return spark.read.schema(features.schema).json(path)


def top_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best filtered areas by opportunity score."""
    return reporting.top_opportunities(_filtered(Run.of(spark, data_dir)))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """One refresh for a chosen filter; summaries stored together from one snapshot.

    The filtered rows are materialised once, and the headline numbers, rating
    summary and top ten are all computed from that snapshot and stored next
    to the tier summary that is returned.
    """
    run = Run.of(spark, data_dir)
    snapshot = materialize(
        _filtered(run, tiers=["High Opportunity", "Medium Opportunity"], min_population=1000, max_miles=1.0)
    )
    run.write(reporting.kpi_summary(snapshot, run.mart), "dashboard_kpis")
    run.write(reporting.rating_summary(snapshot), "dashboard_ratings")
    run.write(reporting.top_opportunities(snapshot), "dashboard_top")
    return run.write(reporting.tier_summary(snapshot), "dashboard_tiers")


def filtered_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default filtered view's nine display columns, stored as CSV with a header row."""
    run = Run.of(spark, data_dir)
    table = reporting.export_table(reporting.rank_opportunities(_filtered(run)))
    path = store.write_table_as(table, run.root, "filtered_export", "csv")
    return spark.read.schema(table.schema).option("header", True).csv(path)


def facility_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every facility's id, display name, type and coordinates."""
    return Run.of(spark, data_dir).facilities.select("place_id", "display_name", "gym_type", "longitude", "latitude")


# Data quality ---------------------------------------------------------------

def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 38 column tests over the staged models, facilities, demand and mart."""
    run = Run.of(spark, data_dir)
    return quality.quality_report(
        [
            (run.staged_areas, contracts.STAGED_AREAS),
            (run.staged_demographics, contracts.STAGED_DEMOGRAPHICS),
            (run.staged_places, contracts.STAGED_PLACES),
            (run.facilities, contracts.FACILITIES),
            (run.demand, contracts.DEMAND),
            (run.mart, contracts.MART),
        ]
    )


def not_null_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of every top-level column of every source table."""
    run = Run.of(spark, data_dir)
    parts = [quality.null_counts(run.src.read(t), t) for t in contracts.SOURCE_TABLES]
    return _union(parts)


def unique_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated key values of the source tables, and whether their rows differ."""
    run = Run.of(spark, data_dir)
    return _union([quality.repeated_keys(run.src.read(t), t, k) for t, k in contracts.SOURCE_KEYS])


def accepted_values_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside the accepted lists of categorical source columns."""
    run = Run.of(spark, data_dir)
    return _union(
        [
            quality.unaccepted_values(run.src.read(t, [c]), t, c, values)
            for t, c, values in contracts.SOURCE_ACCEPTED
        ]
    )


def relationship_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child rows whose block-group key has no boundary row."""
    run = Run.of(spark, data_dir)
    parents = run.src.block_groups(["census_block_group"])
    return _union(
        [
            quality.orphan_keys(run.src.read(t, ["census_block_group"]), parents, t)
            for t in contracts.CHILD_TABLES
        ]
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Test-run and feed monitoring ----------------------------------------------

def quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily pass rate and failing rows per target and model."""
    return monitoring.quality_trend(Sources(spark, data_dir).test_results())


def latest_test_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest state and failing streak of every data test."""
    return monitoring.latest_test_status(Sources(spark, data_dir).test_results())


def test_runtime_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily execution time of the data tests per target and model."""
    return monitoring.test_runtime_trend(Sources(spark, data_dir).test_results())


def update_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose delivered change volume spikes or drops against the trailing week."""
    feed = Sources(spark, data_dir).demographic_updates(["ingested_at"])
    return timeseries.daily_volume_anomalies(feed, "ingested_at")


FRESHNESS_AS_OF = datetime(2025, 8, 1, tzinfo=timezone.utc)


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours since the newest data in each source time column, against one day."""
    src = Sources(spark, data_dir)
    return monitoring.source_freshness(
        [
            ("demographic_updates", "updated_at", src.demographic_updates(["updated_at"])),
            ("demographic_updates", "ingested_at", src.demographic_updates(["ingested_at"])),
            ("places", "update_time", src.places(["update_time"])),
            ("test_results", "run_started_at", src.test_results(["run_started_at"])),
        ],
        FRESHNESS_AS_OF,
    )


def latest_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change feed reduced to one latest row per block-group key."""
    return monitoring.latest_demographics(Sources(spark, data_dir).demographic_updates())


def ingest_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of arrived change files, stored so a restarted load sees what was taken."""
    run = Run.of(spark, data_dir)
    return run.write(monitoring.ingest_manifest(run.src.demographic_updates()), "ingest_manifest")


# Maintenance -----------------------------------------------------------------

def demographics_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental per-key load of the change feed, taking only rows newer than the target."""
    run = Run.of(spark, data_dir)
    return maintenance.incremental_upsert(spark, run.src.demographic_updates(), f"{run.root}/demographics_upsert")


RETENTION_AS_OF = datetime(2025, 7, 1, tzinfo=timezone.utc)


def demographic_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored change feed without changes older than 365 days."""
    run = Run.of(spark, data_dir)
    return maintenance.apply_retention(
        run.src.demographic_updates(), "updated_at", RETENTION_AS_OF, 365, run.root, "retained_updates", run.inputs(["demographic_updates"])
    )


# Salt of the contact-column digests.
CONTACT_SALT = "k7q2:"


def contact_masking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places with phones and address text replaced by salted digests."""
    return maintenance.mask_contacts(Sources(spark, data_dir).places(), CONTACT_SALT)


def schema_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take in a batch of revised estimates whose layout differs from the feed's, and report the differences.

    The latest demographics are merged with the batch in the batch's layout (added columns
    appear, dropped ones go) and stored as a new version. The report compares the feed's
    layout with the batch's, so repeating the job reports the same.
    """
    run = Run.of(spark, data_dir)
    target = monitoring.latest_demographics(run.src.demographic_updates())
    batch = run.src.read("demographic_revisions")
    run.write(maintenance.sync_columns(target, batch, "census_block_group", ["updated_at", "change_id"]), "revised_demographics")
    return maintenance.column_drift(target, batch)


def clustered_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mart written partitioned by state, rows ordered by county, tier and key."""
    run = Run.of(spark, data_dir)
    laid_out = maintenance.clustered_layout(run.mart, "state", ["county", "opportunity_tier", "census_block_group"])
    return run.write(laid_out, "clustered_mart", partition_by=["state"])


# Nationwide and multi-region --------------------------------------------------

NATIONWIDE_RADII = (402, 804, 1609, 3218)


def _all_centroids(run: Run) -> DataFrame:
    return run.all_centroids


def multi_region_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mart over every county, facilities from all places, stored as a table."""
    return Run.of(spark, data_dir).build_multi_region_mart()


def county_top_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten areas per county of the all-region mart."""
    return analysis.county_top(Run.of(spark, data_dir).multi_region_mart)


def county_accessibility_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """County scorecard of the all-region mart."""
    return analysis.county_summary(Run.of(spark, data_dir).multi_region_mart)


def radius_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct facilities within 402, 804, 1609 and 3218 m of every area nationwide."""
    run = Run.of(spark, data_dir)
    located = _all_centroids(run).select("census_block_group", "centroid_lon", "centroid_lat")
    cover = mart_plan.coverage(located, run.all_facilities, tuple(float(r) for r in NATIONWIDE_RADII), nearest=False)
    counts = located.select("census_block_group").join(cover, "census_block_group", "left")
    return counts.select(
        "census_block_group",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(r).alias("radius_meters"),
                        F.coalesce(F.col(f"within_{i}"), F.lit(0)).cast("bigint").alias("facilities"),
                    )
                    for i, r in enumerate(NATIONWIDE_RADII)
                ]
            )
        ),
    )


def nearest_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest facility of every area nationwide, with no distance cap."""
    run = Run.of(spark, data_dir)
    located = _all_centroids(run).select("census_block_group", "centroid_lon", "centroid_lat")
    best = spatial.nearest_facility(located, mart_plan.facility_points(run.all_facilities), payload=mart_plan.FACILITY_PAYLOAD)
    return located.select("census_block_group").join(best, "census_block_group", "left").select(
        "census_block_group", "place_id", "display_name", "gym_type", F.col("distance_m").alias("distance_meters")
    )


def k_nearest_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest distinct facilities of every area nationwide."""
    run = Run.of(spark, data_dir)
    located = _all_centroids(run).select("census_block_group", "centroid_lon", "centroid_lat")
    ranked = spatial.k_nearest(located, mart_plan.facility_points(run.all_facilities), 5)
    return ranked.select("census_block_group", F.col("rank").cast("int"), "place_id", F.col("distance_m").alias("distance_meters"))


def radius_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region area and facility pairs within one mile, found through the grid join."""
    run = Run.of(spark, data_dir)
    return analysis.radius_pairs(mart_plan.locate(run.demand), run.facilities, run.cfg.outer_radius_m)


def distance_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every region area against every facility id, one distance per pair."""
    run = Run.of(spark, data_dir)
    return analysis.distance_matrix(mart_plan.locate(run.demand), run.facilities)


def facility_catchment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas, residents and high-demand areas within one mile of each facility."""
    run = Run.of(spark, data_dir)
    return analysis.facility_catchment(run.demand, run.facilities, run.cfg.outer_radius_m)


def category_accessibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage of the region's areas by eat-and-drink places."""
    run = Run.of(spark, data_dir)
    places = analysis.category_places(run.staged_places, "eat_and_drink", run.cfg)
    return analysis.category_accessibility(run.demand, places, "eat_and_drink", run.cfg)


def nearest_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residents and areas by the type of their nearest facility."""
    return analysis.nearest_type_share(Run.of(spark, data_dir).mart)


def oversized_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas more than ten times their county's median area."""
    run = Run.of(spark, data_dir)
    return analysis.oversized_areas(_all_centroids(run), run.src.block_groups(["census_block_group", "state", "county"]))


COVERAGE_DISTANCES = (402, 804, 1609, 3218)


def coverage_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of residents whose nearest facility is within each distance."""
    return analysis.coverage_curve(Run.of(spark, data_dir).mart, COVERAGE_DISTANCES)


def edge_undercount(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much cutting facilities at the box undercounts areas near its edge."""
    run = Run.of(spark, data_dir)
    return analysis.edge_undercount(run.mart, run.all_facilities, run.cfg)


REFRESH_SOURCES = (*MART_SOURCES, "demographic_updates")


def refreshed_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mart rebuilt with each area's latest demographics from the feed, stored as a new version."""
    run = Run.of(spark, data_dir)
    return run.write(_refreshed(run), "refreshed_mart", REFRESH_SOURCES)


def _refreshed(run: Run) -> DataFrame:
    latest = monitoring.latest_demographics(run.src.demographic_updates())
    demand = analysis.refreshed_demand(run.staged_areas, run.staged_demographics, latest, run.cfg)
    return mart_plan.build_mart(demand, run.facilities, run.cfg)


def tier_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas whose tier or underserved flag changes with the latest demographics."""
    run = Run.of(spark, data_dir)
    return analysis.tier_changes(run.mart, run.stored("refreshed_mart", lambda: _refreshed(run), REFRESH_SOURCES))


def greedy_site_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five new sites chosen greedily by uncovered underserved residents within a mile."""
    run = Run.of(spark, data_dir)
    return analysis.greedy_site_selection(run.mart, run.cfg.outer_radius_m, 5)


def _candidate_sites(run: Run) -> DataFrame:
    """Areas of all regions with their centroids, residents and whether they are underserved."""
    areas = run.multi_region_mart.where("geography is not null").select("census_block_group", "total_population", "is_underserved")
    return areas.join(run.all_centroids, "census_block_group")


def demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Underserved areas of all regions in clusters around candidate sites, each member within a mile of its site."""
    run = Run.of(spark, data_dir)
    return site_gain.demand_clusters(_candidate_sites(run), run.cfg.outer_radius_m)


def site_gain_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residents that each further greedily chosen site adds, per county, until all underserved ones are covered."""
    run = Run.of(spark, data_dir)
    return site_gain.site_gain_curve(_candidate_sites(run), run.cfg.outer_radius_m)


def duplicate_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids that list the same place, grouped."""
    return duplicates.duplicate_places(Sources(spark, data_dir).places(["id", "names", "geometry"]))


def place_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per real place, merged from all its listings and ids."""
    return duplicates.place_master(Sources(spark, data_dir).places(), duplicate_places(spark, data_dir))


def _reach(run: Run) -> tuple[DataFrame, service.RadiusReach]:
    """Areas of all regions with their residents, and the facilities within a mile of each."""
    areas = run.multi_region_mart.where("geography is not null").select("census_block_group", "total_population")
    located = run.all_centroids.join(areas, "census_block_group", "left_semi")
    return areas, service.RadiusReach(located, run.all_facilities, run.cfg.outer_radius_m)


def facility_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly opening minutes and person-hours of every place with service details."""
    return service.facility_supply(Sources(spark, data_dir).read("place_service"))


def capacity_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly facility hours per resident of every area, each facility shared by all within a mile."""
    return service.capacity_coverage(*_reach(Run.of(spark, data_dir)), facility_supply(spark, data_dir))


def hourly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residents within a mile of an open facility, for each hour of the week."""
    run = Run.of(spark, data_dir)
    return service.hourly_coverage(*_reach(run), run.src.read("place_service"), run.all_facilities)


def catchment_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facilities ranked by how many residents of their catchment others reach too."""
    run = Run.of(spark, data_dir)
    return service.catchment_overlap(*_reach(run), run.all_facilities)


def tier_robustness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How firmly each area keeps its tier when the demand score's weights vary."""
    return review.tier_robustness(Run.of(spark, data_dir).multi_region_mart)


def verdict_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How accurate each area's demand score is, and which verdicts hold within the census margins of error."""
    run = Run.of(spark, data_dir)
    cfg = run.cfg
    with_margins = lambda columns: [KEY, *columns, *map(review.margin_column, columns)]
    return review.verdict_confidence(
        run.multi_region_mart,
        run.src.age_sex(with_margins(cfg.cohort_columns)),
        run.src.household_income(with_margins([cfg.income_column])),
        run.src.labor_force(with_margins([cfg.employed_column])),
        cfg,
    )


def tier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every area's opportunity tier and underserved flag over time as its demographics change, stored."""
    run = Run.of(spark, data_dir)
    located = run.all_centroids.select(KEY, "centroid_lon", "centroid_lat")
    counts = mart_plan.coverage(located, run.all_facilities, (run.cfg.inner_radius_m, run.cfg.outer_radius_m), nearest=False)
    history = changes.tier_history(run.src.block_groups([KEY]), run.staged_demographics, run.src.demographic_updates(), counts, run.cfg)
    return run.write(history, "tier_history", REFRESH_SOURCES)


def staged_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The demographic change feed with damaged area keys repaired; changes of unknown areas go to a quarantine table."""
    run = Run.of(spark, data_dir)
    updates = run.src.demographic_updates()
    resolved = materialize(changes.resolve_updates(updates, run.src.block_groups([KEY])))
    run.write(resolved.where("known_key is null").select(*updates.columns), "update_quarantine")
    return changes.staged_updates(resolved)


def area_place_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open places inside every area's boundary by category, in total and per 1,000 residents."""
    run = Run.of(spark, data_dir)
    places = run.src.places(["id", "geometry", "basic_category", "operating_status"])
    return surroundings.area_place_mix(run.parsed_boundaries.select(KEY, "geography"), places, run.staged_demographics, run.cfg)


def expected_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many facilities areas of a kind have, learnt from the data, and where fewer exist."""
    run = Run.of(spark, data_dir)
    return surroundings.expected_facilities(run.multi_region_mart, run.all_centroids, surroundings.other_places(run.all_places, run.all_facilities))


def exclusion_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exclusion list against land and water area."""
    src = Sources(spark, data_dir)
    return review.exclusion_review(
        src.area_exclusions(), src.block_groups(["census_block_group"]), src.read("area_measures"), oversized_areas(spark, data_dir)
    )


def approx_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct places per lower-cased basic category."""
    places = Sources(spark, data_dir).places(["id", "basic_category"])
    return places.groupBy(F.lower("basic_category").alias("basic_category")).agg(
        F.approx_count_distinct("id", 0.01).alias("approx_places")
    )


def facility_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the name-based fitness classifier, store it and its hold-out metrics, score uncategorised places."""
    run = Run.of(spark, data_dir)
    places = run.src.places(["id", "names", "categories", "basic_category"])
    model, metrics = category_model.train(places, run.cfg)
    model.write().overwrite().save(f"{run.root}/facility_category_model/{store.new_version()}")
    run.write(metrics, "facility_category_metrics")
    return category_model.score_uncategorised(model, places)
