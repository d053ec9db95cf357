"""Exact percentiles of groups of any size.

Spark's exact ``percentile`` keeps every distinct value of a group in one
buffer, which a county holding a quarter of all areas would overflow.  Here
the distinct values and their counts are stored in ranges that follow each
other.  The totals of the ranges, a few rows, tell which range holds a wanted
rank, and only there are values counted up to that rank.  No task holds more
than one range and no array of values is built.  The result interpolates
linearly at position ``p * (n - 1)``, the rule of Spark's ``percentile`` and
of pandas.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitescope.operators.lineage import ordered_parts


def exact_percentiles(df: DataFrame, value: str, ps: Sequence[float], group_cols: Sequence[str] = ()) -> DataFrame:
    """Exact percentiles ``p0..`` of ``value`` per group (NULL values ignored).

    Returns the group columns, ``n`` and one column ``p<i>`` per percentile.  Groups without values are
    absent; without group columns there is always one row, with NULL percentiles if there are no values.
    """
    groups = list(group_cols)
    values = df.filter(F.col(value).isNotNull()).select(*groups, F.col(value).cast("double").alias("_v"))
    parts = ordered_parts(values.groupBy(*groups, "_v").agg(F.count(F.lit(1)).alias("_c")), *groups, "_v")

    # Ranks before each range and in its whole group, from one row per group and range.
    group, up_to = Window.partitionBy(*groups), (Window.unboundedPreceding, Window.currentRow)
    totals = parts.groupBy(*groups, "_part").agg(F.sum("_c").alias("_m"))
    totals = totals.withColumn("n", F.sum("_m").over(group)).withColumn("_end", F.sum("_m").over(group.orderBy("_part").rowsBetween(*up_to)))
    places = [F.lit(p) * (F.col("n") - 1) for p in ps]
    ranks = [rank(place) for place in places for rank in (F.floor, F.ceil)]
    wanted = F.exists(F.array(*ranks), lambda r: (r >= F.col("_end") - F.col("_m")) & (r < F.col("_end")))
    ranges = totals.where(wanted).select(*groups, "_part", "n", (F.col("_end") - F.col("_m")).alias("_before"))

    inside = Window.partitionBy(*groups, "_part").orderBy("_v").rowsBetween(*up_to)
    rows = parts.join(ranges, [*groups, "_part"]).withColumn("_end", F.col("_before") + F.sum("_c").over(inside))
    at = lambda r: F.max(F.when((r >= F.col("_end") - F.col("_c")) & (r < F.col("_end")), F.col("_v")))
    found = rows.groupBy(*groups).agg(F.max("n").alias("n"), *[at(r).alias(f"_r{i}") for i, r in enumerate(ranks)])
    between = [F.col(f"_r{2 * i}") + (F.col(f"_r{2 * i + 1}") - F.col(f"_r{2 * i}")) * (place - F.floor(place)) for i, place in enumerate(places)]
    return found.select(*groups, F.coalesce("n", F.lit(0)).alias("n"), *[v.alias(f"p{i}") for i, v in enumerate(between)])
