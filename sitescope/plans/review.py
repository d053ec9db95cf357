"""Reviews of what verdicts rest on: the score's weights, the census's accuracy and the list of excluded areas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitescope.config import DEFAULTS, AnalysisConfig
from sitescope.functions import scoring

KEY = "census_block_group"


def tier_robustness(mart: DataFrame) -> DataFrame:
    """How many of the 66 ways to share ten parts among the demand score's three inputs leave an area's tier as it is."""
    settings = [(a, b, 10 - a - b) for a in range(11) for b in range(11 - a)]
    weights = F.array(*[F.struct(*[F.lit(w).cast("bigint").alias(n) for n, w in zip("abc", s, strict=True)]) for s in settings])
    cohort, income, employed = (F.coalesce(c, F.lit(0)) for c in ("pop_age_18_54", "median_household_income", "employed_population"))
    # Whole numbers, divided once, compare exactly with the tiers' limits.
    demand = F.transform(weights, lambda w: (1000 * w["a"] * cohort + w["b"] * income + 1000 * w["c"] * employed).cast("double") / 10000.0)
    scored = mart.select(KEY, "opportunity_tier", "gyms_within_half_mile", demand.alias("demand"))
    tiers = F.transform("demand", lambda d: scoring.opportunity_tier(d, "gyms_within_half_mile"))
    scored = scored.withColumn("tiers", tiers)
    return scored.select(
        KEY,
        "opportunity_tier",
        F.size(F.filter("tiers", lambda t: t == F.col("opportunity_tier"))).alias("same_tier_settings"),
        F.size(F.filter("tiers", lambda t: t == "High Opportunity")).alias("high_opportunity_settings"),
        F.array_min("demand").alias("min_demand"),
        F.array_max("demand").alias("max_demand"),
    )


def margin_column(estimate: str) -> str:
    """Name of the column with a census estimate's margin of error: m in place of e."""
    table, _, number = estimate.rpartition("e")
    return f"{table}m{number}"


def verdict_confidence(mart: DataFrame, age: DataFrame, income: DataFrame, employment: DataFrame, cfg: AnalysisConfig = DEFAULTS) -> DataFrame:
    """The demand score's margin of error per area, and the verdicts at both ends of the estimates' margins.

    The census tables carry their estimates and margins. The result is NULL where any that the score
    rests on is missing or negative.
    """
    estimates = [*cfg.cohort_columns, cfg.income_column, cfg.employed_column]
    used = [*estimates, *map(margin_column, estimates)]
    rows = mart.select(KEY, "demand_score", "opportunity_tier", "is_underserved", "gyms_within_half_mile", "gyms_within_1_mile", "pop_age_18_54", "median_household_income", "employed_population")
    for table in (age, income, employment):
        rows = rows.join(table, KEY, "left")
    known = F.coalesce(F.least(*[F.coalesce(c, F.lit(-1)) for c in used]) >= 0, F.lit(False))
    length = lambda parts: F.sqrt(sum((p * p for p in parts), F.lit(0.0)))
    margin = lambda estimate: F.col(margin_column(estimate)).cast("double")
    rows = rows.select(
        *[c for c in rows.columns if c not in used],
        known.alias("known"),
        length([margin(c) for c in cfg.cohort_columns]).alias("cohort_margin"),
        margin(cfg.income_column).alias("income_margin"),
        margin(cfg.employed_column).alias("employed_margin"),
    )
    inputs = [("pop_age_18_54", "cohort_margin", cfg.weight_cohort), ("median_household_income", "income_margin", cfg.weight_income), ("employed_population", "employed_margin", cfg.weight_employed)]
    rows = rows.withColumn("demand_margin", F.when(F.col("known"), length([F.col(m) * (w / cfg.weight_divisor) for _, m, w in inputs])))
    tier = lambda demand: F.when(F.col("known"), scoring.opportunity_tier(demand, "gyms_within_half_mile"))

    def underserved(sign: int):
        high = scoring.is_high_demand(*[F.col(value) + sign * F.col(m) for value, m, _ in inputs], cfg)
        return F.when(F.col("known"), scoring.is_underserved(high, "gyms_within_half_mile", "gyms_within_1_mile"))

    return rows.select(
        KEY,
        "demand_score",
        "demand_margin",
        "opportunity_tier",
        tier(F.col("demand_score") - F.col("demand_margin")).alias("tier_at_low"),
        tier(F.col("demand_score") + F.col("demand_margin")).alias("tier_at_high"),
        "is_underserved",
        underserved(-1).alias("surely_underserved"),
        underserved(1).alias("possibly_underserved"),
    )


def exclusion_review(exclusions: DataFrame, areas: DataFrame, measures: DataFrame, oversized: DataFrame) -> DataFrame:
    """Excluded areas and areas that are mostly water, each with what the other source says about it."""
    land, water = F.col("amount_land"), F.col("amount_water")
    share = F.when((land >= 0) & (water >= 0), F.try_divide(water, land + water)).cast("double")
    shares = measures.select(KEY, share.alias("water_share"))
    known = areas.select(KEY).distinct().withColumn("known", F.lit(True))
    listed = exclusions.dropDuplicates([KEY]).select(KEY, "reason", F.lit(True).alias("listed"))
    wet = shares.where("water_share > 0.5").join(known, KEY, "left_semi").select(KEY)
    table = listed.select(KEY).union(wet).distinct()
    for other in (listed, known, shares, oversized.select(KEY, F.lit(True).alias("is_oversized")).distinct()):
        table = table.join(other, KEY, "left")
    status = (
        F.when(F.col("listed").isNull(), "unlisted")
        .when(F.col("known").isNull(), "unknown_area")
        .when(F.col("water_share") > 0.5, "confirmed")
        .otherwise("unconfirmed")
    )
    return table.select(KEY, status.alias("status"), "water_share", F.coalesce("is_oversized", F.lit(False)).alias("is_oversized"), "reason")
