"""What facilities can serve: opening hours, capacity and the residents who share them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sitescope.operators import spatial
from sitescope.operators.lineage import materialize, ordered_parts

KEY = "census_block_group"
DAY, WEEK = 1440, 10080


class ListedReach:
    """Which facilities each area reaches, from a table with one row for each: key and place_id."""

    def __init__(self, pairs: DataFrame):
        self.pairs = pairs.select(KEY, "place_id")

    def per_area(self, facilities: DataFrame, sums=(), flags=()) -> DataFrame:
        """Per area: the facilities it reaches (``reached``), with sums and bitwise ors of their columns."""
        return self._totals(self.pairs.join(facilities, "place_id"), KEY, sums, flags)

    def per_facility(self, areas: DataFrame, sums=()) -> DataFrame:
        """Per facility: the areas that reach it (``reached``), with sums of their columns."""
        return self._totals(self.pairs.join(areas, KEY), "place_id", sums, ())

    @staticmethod
    def _totals(met: DataFrame, key: str, sums, flags) -> DataFrame:
        return met.groupBy(key).agg(F.count("*").alias("reached"), *[F.sum(c).alias(c) for c in sums], *[F.bit_or(c).alias(c) for c in flags])


class RadiusReach(ListedReach):
    """Facilities within a radius of an area's centroid, summed up where they lie, without a table of pairs."""

    def __init__(self, located: DataFrame, facilities: DataFrame, radius_m: float):
        self.located, self.radius_m = located.select(KEY, "centroid_lon", "centroid_lat"), radius_m
        self.facilities = facilities.select("place_id", "longitude", "latitude")

    def per_area(self, facilities: DataFrame, sums=(), flags=()) -> DataFrame:
        return spatial.totals_within(self.located, self.facilities.join(facilities, "place_id"), self.radius_m, KEY, sums, flags)

    def per_facility(self, areas: DataFrame, sums=()) -> DataFrame:
        return spatial.totals_within(self.located.join(areas, KEY), self.facilities, self.radius_m, "place_id", sums)


def reach_of(reach: DataFrame | ListedReach) -> ListedReach:
    return reach if isinstance(reach, ListedReach) else ListedReach(reach)


def week_segments(hours: Column | str) -> Column:
    """Opening intervals as sorted (start, end) minutes of the week; invalid intervals are left out.

    An interval that closes at or before its opening runs into the next day, and from Sunday into Monday.
    """
    valid = F.filter(
        hours, lambda h: F.coalesce(h["day"].between(1, 7) & h["opens"].between(0, DAY - 1) & h["closes"].between(0, DAY), F.lit(False))
    )

    def segments(h: Column) -> Column:
        start = (h["day"] - 1) * DAY + h["opens"]
        end = (h["day"] - 1) * DAY + h["closes"] + F.when(h["closes"] <= h["opens"], DAY).otherwise(0)
        return F.array(
            F.struct(start.alias("start"), F.least(end, F.lit(WEEK)).alias("end")),
            F.struct(F.lit(0).cast("bigint").alias("start"), F.greatest(end - WEEK, F.lit(0)).alias("end")),
        )

    return F.array_sort(F.flatten(F.transform(valid, segments)))


def covered_minutes(segments: Column | str, first: Column | int, last: Column | int) -> Column:
    """Minutes from ``first`` up to ``last`` that any of the sorted segments covers, each counted once."""
    first, last = (F.lit(x).cast("bigint") if isinstance(x, int) else x.cast("bigint") for x in (first, last))
    start = F.struct(F.lit(0).cast("bigint").alias("n"), first.alias("until"))

    def add(done: Column, s: Column) -> Column:
        end = F.least(s["end"], last)
        new = F.greatest(end - F.greatest(s["start"], done["until"]), F.lit(0))
        return F.struct((done["n"] + new).alias("n"), F.greatest(done["until"], end).alias("until"))

    return F.aggregate(segments, start, add, lambda done: done["n"])


def facility_supply(service: DataFrame) -> DataFrame:
    """Weekly opening minutes and person-hours of each place; NULL where hours or capacity are unknown."""
    minutes = service.select("place_id", "capacity", covered_minutes(week_segments("opening_hours"), 0, WEEK).alias("open_minutes"))
    supply = F.when(F.col("capacity") >= 0, F.col("capacity") * F.col("open_minutes") / 60)
    return minutes.select("place_id", "open_minutes", supply.cast("double").alias("supply_hours"))


def capacity_coverage(areas: DataFrame, reach: DataFrame | ListedReach, supply: DataFrame) -> DataFrame:
    """Weekly facility hours per resident of each area, each facility shared by all residents in its reach.

    areas: key and total_population; reach: which facilities each area reaches, or key and place_id with one row for each.
    """
    reach = reach_of(reach)
    shared = reach.per_facility(areas, ["total_population"]).join(supply, "place_id", "left").select(
        "place_id",
        F.col("supply_hours").isNull().cast("bigint").alias("unknown_facilities"),
        F.coalesce(F.try_divide("supply_hours", "total_population"), F.lit(0.0)).alias("hours"),
    )
    sums = reach.per_area(shared, ["unknown_facilities", "hours"]).withColumnRenamed("reached", "facilities")
    return areas.join(sums, KEY, "left").select(
        KEY, "total_population",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("facilities", "unknown_facilities")],
        F.coalesce("hours", F.lit(0.0)).alias("hours_per_resident"),
    )


def hourly_coverage(areas: DataFrame, reach: DataFrame | ListedReach, service: DataFrame, facilities: DataFrame) -> DataFrame:
    """For each hour of the week: facilities open throughout it, and the areas and residents in their reach."""
    segments = service.join(facilities.select("place_id").distinct(), "place_id").select("place_id", week_segments("opening_hours").alias("open"))
    # Stored first, or the intervals would be read and sorted anew for each of the hours.
    segments = materialize(segments)
    every_hour = F.sequence(F.lit(0), F.lit(167))

    # 168 hours as three numbers of 56 bits: an area's hours are then a bitwise or over its facilities.
    def bits(third: int) -> Column:
        def add(done: Column, h: Column) -> Column:
            bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), h % 56)
            return F.when(covered_minutes("open", h * 60, h * 60 + 60) == 60, done.bitwiseOR(bit)).otherwise(done)

        return F.aggregate(F.sequence(F.lit(third * 56), F.lit(third * 56 + 55)), F.lit(0).cast("bigint"), add)

    is_open = materialize(segments.select("place_id", *[bits(i).alias(f"bits{i}") for i in range(3)]))
    masks = [f"bits{i}" for i in range(3)]
    by_area = reach_of(reach).per_area(is_open, flags=masks)

    def spread(rows: DataFrame, *columns: str) -> DataFrame:
        mask = F.get(F.array(*masks), F.floor(F.col("hour_of_week") / 56).cast("int"))
        rows = rows.withColumn("hour_of_week", F.explode(every_hour))
        return rows.where(F.call_function("getbit", mask, F.col("hour_of_week") % 56) == 1).select("hour_of_week", *columns)

    open_now = spread(is_open).groupBy("hour_of_week").agg(F.count("*").alias("open_facilities"))
    covered = spread(by_area.join(areas, KEY), "total_population").groupBy("hour_of_week").agg(
        F.count("*").alias("covered_areas"), F.sum("total_population").alias("covered_population")
    )
    residents = areas.agg(F.sum("total_population")).scalar()
    hours = areas.sparkSession.range(168).select(F.col("id").cast("int").alias("hour_of_week"))
    counts = ("open_facilities", "covered_areas", "covered_population")
    table = hours.join(open_now, "hour_of_week", "left").join(covered, "hour_of_week", "left").fillna(0, counts)
    return table.select("hour_of_week", *counts, F.try_divide(F.col("covered_population"), residents).cast("double").alias("covered_share"))


def catchment_overlap(areas: DataFrame, reach: DataFrame | ListedReach, facilities: DataFrame) -> DataFrame:
    """How many residents of each facility's catchment other facilities reach too, and its rank by that."""
    reach, people = reach_of(reach), F.col("total_population")
    rivals = F.col("reached") - 1
    shared = areas.join(reach.per_area(facilities.select("place_id").distinct()), KEY).select(
        KEY,
        people.alias("catchment_population"),
        F.when(rivals == 0, people).otherwise(0).alias("sole_population"),
        (people * rivals).alias("overlap_population"),
    )
    sums = reach.per_facility(shared, ["catchment_population", "sole_population", "overlap_population"]).drop("reached")
    measures = ("catchment_population", "sole_population", "overlap_population")
    table = facilities.select("place_id").distinct().join(sums, "place_id", "left").fillna(0, measures)
    table = ordered_parts(table, F.desc("overlap_population"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = table.groupBy("_part").agg(F.count("*").alias("n")).select("_part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    rank = F.rank().over(Window.partitionBy("_part").orderBy(F.desc("overlap_population"))) + F.col("_before")
    return table.join(parts, "_part").select(
        "place_id", *measures, F.try_divide("overlap_population", "catchment_population").cast("double").alias("mean_rivals"),
        rank.cast("bigint").alias("overlap_rank"),
    )
