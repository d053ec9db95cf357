"""Tables of points whose files each cover a small box, so that reading a region opens few of them.

Rows are ordered along a curve that visits neighbouring places one after the other. The box around each
file's points is stored beside the files, and readers pick the files whose boxes meet the region.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitescope.sources import store

#: Steps along each axis that the curve tells apart: 65,536, about 600 m.
BITS = 16


def curve(lon: Column, lat: Column) -> Column:
    """Position on a curve through all of the map: the bits of longitude and latitude in turn."""

    def spread(share: Column) -> Column:
        x = F.least(F.greatest(F.floor(share * 2**BITS), F.lit(0)), F.lit(2**BITS - 1)).cast("bigint")
        for shift, mask in ((8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555)):
            x = x.bitwiseOR(F.shiftleft(x, shift)).bitwiseAND(F.lit(mask).cast("bigint"))
        return x

    return F.shiftleft(spread((lon + 180) / 360), 1).bitwiseOR(spread((lat + 90) / 180))


def write_boxes(df: DataFrame, lon: str, lat: str, root: str, name: str, inputs: str | None = None, files: int | None = None) -> None:
    """Store the rows of ``df`` that have coordinates as a new version of table ``name``, in about ``files`` files."""
    spark, folder = df.sparkSession, f"{root}/{name}/files/{store.new_version()}"
    placed = df.where(F.col(lon).isNotNull() & F.col(lat).isNotNull()).withColumn("_curve", curve(F.col(lon), F.col(lat)))
    # Exact positions follow, so that one very busy spot is cut into several files too.
    order = ["_curve", F.col(lon), F.col(lat)]
    ranged = placed.repartitionByRange(files, *order) if files else placed.repartitionByRange(*order)
    ranged.sortWithinPartitions(*order).drop("_curve").write.parquet(folder)
    ends = [f(c).alias(f"{side}_{at}") for at, c in (("lon", lon), ("lat", lat)) for side, f in (("min", F.min), ("max", F.max))]
    boxes = spark.read.schema(df.schema).parquet(folder).groupBy(F.col("_metadata.file_path").alias("path")).agg(*ends)
    store.write_table(boxes.coalesce(1), root, f"{name}/versions", inputs=inputs)


def files_in_box(spark: SparkSession, root: str, name: str, box: tuple[float, float, float, float]) -> list[str]:
    """Files of the newest version that may hold points of ``box``: min_lon, min_lat, max_lon, max_lat."""
    min_lon, min_lat, max_lon, max_lat = box
    boxes = store.read_table(spark, root, f"{name}/versions")
    meets = (F.col("min_lon") <= max_lon) & (F.col("max_lon") >= min_lon) & (F.col("min_lat") <= max_lat) & (F.col("max_lat") >= min_lat)
    return [r["path"] for r in boxes.where(meets).select("path").collect()]


def read_box(spark: SparkSession, root: str, name: str, like: DataFrame, lon: str, lat: str, box: tuple[float, float, float, float]) -> DataFrame:
    """Rows of the newest version inside ``box``, edges included, with the columns of ``like``."""
    paths = files_in_box(spark, root, name, box)
    rows = spark.read.schema(like.schema).parquet(*paths) if paths else like.limit(0)
    return rows.where(F.col(lon).between(box[0], box[2]) & F.col(lat).between(box[1], box[3]))
