"""Column rules for facilities, demand and verdicts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sitescope.config import DEFAULTS, METRES_TO_MILES, AnalysisConfig


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_category(basic: Column | str, primary: Column | str, cfg: AnalysisConfig = DEFAULTS) -> Column:
    """Lower-cased basic category in the list, or primary containing a fragment."""
    b = F.lower(_col(basic))
    p = F.lower(_col(primary))
    rule = b.isin(*cfg.basic_categories)
    for frag in cfg.primary_fragments:
        rule = rule | p.contains(frag)
    return F.coalesce(rule, F.lit(False))


def is_open(status: Column | str, cfg: AnalysisConfig = DEFAULTS) -> Column:
    """NULL status, or any status whose lower case is not exactly the closed value."""
    s = _col(status)
    return s.isNull() | (F.lower(s) != cfg.closed_status)


def facility_type(basic: Column | str, cfg: AnalysisConfig = DEFAULTS) -> Column:
    b = F.lower(_col(basic))
    expr = None
    for key, name in cfg.facility_types:
        expr = F.when(b == key, F.lit(name)) if expr is None else expr.when(b == key, F.lit(name))
    return expr.otherwise(F.lit(cfg.other_type))


def demand_score(cohort: Column | str, income: Column | str, employed: Column | str, cfg: AnalysisConfig = DEFAULTS) -> Column:
    """Weighted demand, summed as integers and divided once, so limits compare exactly."""
    total = (
        F.lit(cfg.weight_cohort) * F.coalesce(_col(cohort), F.lit(0))
        + F.lit(cfg.weight_income) * F.coalesce(_col(income), F.lit(0))
        + F.lit(cfg.weight_employed) * F.coalesce(_col(employed), F.lit(0))
    )
    return total.cast("double") / F.lit(float(cfg.weight_divisor))


def is_high_demand(cohort: Column | str, income: Column | str, employed: Column | str, cfg: AnalysisConfig = DEFAULTS) -> Column:
    rule = (_col(cohort) > cfg.min_cohort) & (_col(income) > cfg.min_income) & (_col(employed) > cfg.min_employed)
    return F.coalesce(rule, F.lit(False))


def cohort_share(cohort: Column | str, total: Column | str) -> Column:
    """Cohort as a percentage of the total; 0 when the total is not positive or NULL."""
    t = _col(total)
    return F.when(t > 0, _col(cohort).cast("double") / t.cast("double") * 100.0).otherwise(F.lit(0.0))


def miles(metres: Column | str) -> Column:
    """Metres as miles rounded half up to two places."""
    return F.round(_col(metres) * F.lit(METRES_TO_MILES), 2)


def accessibility_rating(inner: Column | str, outer: Column | str) -> Column:
    i, o = _col(inner), _col(outer)
    return (
        F.when(i >= 3, "Excellent")
        .when(i >= 1, "Good")
        .when(o >= 2, "Fair")
        .when(o >= 1, "Poor")
        .otherwise("Very Poor")
    )


def is_underserved(high: Column | str, inner: Column | str, outer: Column | str) -> Column:
    return F.coalesce(_col(high) & (_col(inner) == 0) & (_col(outer) <= 1), F.lit(False))


def opportunity_score(demand: Column | str, high: Column | str, inner: Column | str, outer: Column | str, cfg: AnalysisConfig = DEFAULTS) -> Column:
    d = _col(demand)
    return (
        F.when(_col(high) & (_col(inner) == 0), d * cfg.underserved_factor)
        .when(_col(outer) <= 1, d * cfg.sparse_factor)
        .otherwise(d * 1.0)
    )


def opportunity_tier(demand: Column | str, inner: Column | str) -> Column:
    d, i = _col(demand), _col(inner)
    return (
        F.when((d >= 450) & (i <= 2), "High Opportunity")
        .when(((d >= 350) & (i <= 5)) | ((d >= 550) & (i <= 8)), "Medium Opportunity")
        .when(i >= 15, "Saturated")
        .otherwise("Low Priority")
    )
