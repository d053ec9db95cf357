"""The feed of demographic changes: staged with its area keys repaired, and its effect on every area's verdict over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitescope.config import DEFAULTS, AnalysisConfig
from sitescope.functions import scoring
from sitescope.plans.staging import score_demand

KEY = "census_block_group"
MEASURES = ["total_population", "pop_age_18_54", "median_household_income", "employed_population"]
DAY_MICROS = 86_400_000_000


def repaired_key(key: Column) -> Column:
    """An area key without white space around it, and with the leading 0 that spreadsheets drop."""
    bare = F.regexp_replace(key, r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", "")
    return F.when(bare.rlike(r"\A[0-9]{11}\z"), F.concat(F.lit("0"), bare)).otherwise(bare)


def resolve_updates(updates: DataFrame, areas: DataFrame) -> DataFrame:
    """Each change once, with ``known_key``: its area's key as given or repaired, or NULL if there is no such area."""
    keys = areas.select(KEY).distinct()
    changes = updates.dropDuplicates(["change_id"]).withColumn("repaired", repaired_key(F.col(KEY)))
    given = keys.select(KEY, F.col(KEY).alias("as_given"))
    mended = keys.select(F.col(KEY).alias("repaired"), F.col(KEY).alias("as_repaired"))
    found = changes.join(given, KEY, "left").join(mended, "repaired", "left")
    return found.select(*updates.columns, F.coalesce("as_given", "as_repaired").alias("known_key"))


def staged_updates(resolved: DataFrame) -> DataFrame:
    """The changes of known areas under the area's own key."""
    kept = [c for c in resolved.columns if c not in ("change_id", KEY, "known_key")]
    known = resolved.where("known_key is not null")
    return known.select("change_id", F.col("known_key").alias(KEY), (F.col("known_key") != F.col(KEY)).alias("key_repaired"), *kept)


def _state_changes(events: DataFrame) -> DataFrame:
    """Events whose state differs from the one before, and each area's first.

    An area may have very many events, so they are compared within a day, and each day's first with the
    last of the area's day before.
    """
    days = events.groupBy(KEY, "day").agg(F.max_by("state", "time").alias("last"))
    earlier = days.select(KEY, "day", F.lag("last").over(Window.partitionBy(KEY).orderBy("day")).alias("day_before"))
    compared = events.withColumn("before", F.lag("state").over(Window.partitionBy(KEY, "day").orderBy("time")))
    compared = compared.join(earlier, [KEY, "day"]).withColumn("before", F.coalesce("before", "day_before"))
    return compared.where(~F.col("state").eqNullSafe(F.col("before"))).select(*events.columns)


def _periods(changes: DataFrame) -> DataFrame:
    """Number each area's changes in order of time and end each where the next begins, again day by day."""
    of_area, of_day = Window.partitionBy(KEY).orderBy("day"), Window.partitionBy(KEY, "day").orderBy("time")
    days = changes.groupBy(KEY, "day").agg(F.count("*").alias("n"), F.min("valid_from").alias("first"))
    days = days.select(KEY, "day", (F.sum("n").over(of_area) - F.col("n")).alias("earlier"), F.lead("first").over(of_area).alias("next_day"))
    numbered = changes.withColumn("place", F.row_number().over(of_day)).withColumn("next", F.lead("valid_from").over(of_day))
    return numbered.join(days, [KEY, "day"]).select(
        KEY, (F.col("earlier") + F.col("place")).cast("int").alias("period"), "valid_from", F.coalesce("next", "next_day").alias("valid_to"), "state.*"
    )


def tier_history(areas: DataFrame, demographics: DataFrame, updates: DataFrame, counts: DataFrame, cfg: AnalysisConfig = DEFAULTS) -> DataFrame:
    """One row per area and longest period in which neither its opportunity tier nor its underserved flag changes.

    An area starts with its census values; each change of the feed replaces them from ``updated_at`` on,
    and of several at one time the one with the greatest id counts. counts: facilities ``within_0`` and
    ``within_1`` (inner and outer radius) of each area, none where a row is missing. Both verdicts are
    NULL while an area has no residents.
    """
    keys = areas.select(KEY).distinct()
    start = keys.join(demographics.select(KEY, *MEASURES), KEY, "left").withColumn("valid_from", F.lit(None).cast("timestamp"))
    latest = updates.groupBy(KEY, F.col("updated_at").alias("valid_from")).agg(F.max_by(F.struct(*MEASURES), "change_id").alias("m"))
    events = start.unionByName(latest.join(keys, KEY, "left_semi").select(KEY, "valid_from", "m.*"))
    scored = score_demand(events, cfg).join(counts.select(KEY, "within_0", "within_1"), KEY, "left")
    inner, outer = (F.coalesce(c, F.lit(0)) for c in ("within_0", "within_1"))
    populated = F.col("total_population") > 0
    state = F.struct(
        F.when(populated, scoring.opportunity_tier("demand_score", inner)).alias("opportunity_tier"),
        F.when(populated, scoring.is_underserved("is_high_demand_area", inner, outer)).alias("is_underserved"),
    )
    time = F.coalesce(F.unix_micros("valid_from"), F.lit(-(2**63)))
    events = scored.select(KEY, "valid_from", time.alias("time"), F.floor(time / DAY_MICROS).alias("day"), state.alias("state"))
    return _periods(_state_changes(events))
