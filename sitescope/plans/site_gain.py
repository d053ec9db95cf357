"""How many underserved residents each further site would reach, for all counties at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitescope.functions.geo import haversine_m
from sitescope.operators import spatial
from sitescope.operators.lineage import materialize


def county_reach(areas: DataFrame, radius_m: float, **join_opts) -> DataFrame:
    """Which targets each candidate site covers in its own county: county_code, site, target, residents.

    areas: census_block_group, centroid_lon, centroid_lat, total_population, is_underserved. Every area is a
    candidate site, and the underserved ones are targets.
    """
    county = lambda key: F.substring(key, 1, 5)
    sites = areas.select(F.col("census_block_group").alias("site"), "centroid_lon", "centroid_lat")
    targets = areas.where("is_underserved").select(
        F.col("census_block_group").alias("target"), F.col("total_population").alias("residents"),
        F.col("centroid_lon").alias("t_lon"), F.col("centroid_lat").alias("t_lat"),
    )
    pairs = spatial.radius_join(sites, targets, radius_m, area_key="site", fac_lon="t_lon", fac_lat="t_lat", **join_opts)
    return pairs.where(county("site") == county("target")).select(county("site").alias("county_code"), "site", "target", "residents")


def greedy_cover(reach: DataFrame) -> DataFrame:
    """Each target with the site that a greedy choice covers it by, and that site's gain: the columns of ``reach`` and gain.

    Greedy takes the site with the most uncovered residents, ties to the smaller key. A site that leads all
    sites it shares uncovered targets with will be taken before any of them, with the gain it has now,
    whatever happens elsewhere. So each round takes all such leaders at once, in every county, and the
    number of rounds follows from how far such overlaps chain, not from the number of sites or counties.
    """
    spark, chosen = reach.sparkSession, []
    open_pairs = materialize(reach)
    by_site, by_target = Window.partitionBy("site"), Window.partitionBy("target")
    while not open_pairs.isEmpty():
        ranked = open_pairs.withColumn("gain", F.sum("residents").over(by_site))
        leading = ranked.withColumn("leads", F.min(F.struct(-F.col("gain"), "site")).over(by_target)["site"] == F.col("site"))
        taken = leading.withColumn("taken", F.every("leads").over(by_site))
        step = materialize(taken.withColumn("covered", F.some("taken").over(by_target)).drop("leads"))
        chosen.append(step.where("taken").select(*reach.columns, "gain"))
        open_pairs = step.where("not covered").select(*reach.columns)
    out = spark.createDataFrame([], reach.withColumn("gain", F.lit(0).cast("bigint")).schema)
    for part in chosen:
        out = out.union(part)
    return out


def site_gain_curve(areas: DataFrame, radius_m: float, **join_opts) -> DataFrame:
    """Per county and number of sites: the site chosen last, the residents it adds, and those covered so far.

    Greedy gains never rise, and equal ones come in the order of their keys, so sorting the chosen sites
    restores the order of choice.
    """
    chosen = greedy_cover(county_reach(areas, radius_m, **join_opts)).select("county_code", "site", "gain").distinct()
    county = Window.partitionBy("county_code")
    order = county.orderBy(F.desc("gain"), "site")
    covered = F.sum("gain").over(order.rowsBetween(Window.unboundedPreceding, 0))
    return chosen.select(
        "county_code",
        F.row_number().over(order).alias("sites"),
        "site",
        F.col("gain").alias("gain_population"),
        covered.alias("covered_population"),
        (covered / F.sum("gain").over(county)).alias("covered_share"),
    )


def demand_clusters(areas: DataFrame, radius_m: float, **join_opts) -> DataFrame:
    """Underserved areas grouped around the sites that reach most of them, each within ``radius_m`` of its cluster's centre.

    A cluster's centre is the area that a greedy choice would open a facility in, and its members are the
    underserved areas which that facility reaches first. One row per underserved area.
    """
    placed = greedy_cover(county_reach(areas, radius_m, **join_opts))
    located = areas.select("census_block_group", "centroid_lon", "centroid_lat")
    centres = located.toDF("site", "center_lon", "center_lat")
    rows = placed.withColumnRenamed("target", "census_block_group").join(located, "census_block_group").join(centres, "site")
    return rows.select(
        "census_block_group",
        F.col("site").alias("cluster"),
        F.col("residents").alias("total_population"),
        F.col("gain").alias("cluster_population"),
        "center_lon",
        "center_lat",
        haversine_m("centroid_lon", "centroid_lat", "center_lon", "center_lat").alias("distance_meters"),
    )
