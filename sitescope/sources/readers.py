"""Reading source tables with declared schemas and only the needed columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sitescope.sources.schemas import SCHEMAS


def table_path(location: str, table: str) -> str:
    """Path of one source table: ``<location>/<table>.parquet``."""
    return f"{location.rstrip('/')}/{table}.parquet"


def scan_source(
    spark: SparkSession, location: str, table: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read ``table`` under ``location`` with its declared schema.

    With ``columns`` the declared schema itself is cut to those columns, so the
    parquet reader's ``ReadSchema`` holds only them: wide census tables are
    read a few columns at a time.
    """
    schema = SCHEMAS[table]
    if columns is not None:
        wanted = list(columns)
        schema = StructType([schema[c] for c in wanted])
    return spark.read.schema(schema).parquet(table_path(location, table))


def fingerprints(spark: SparkSession, location: str) -> dict[str, str]:
    """Per source table a text that changes whenever one of its files is added, removed or rewritten.

    Only the files' names, sizes and times are looked at, and one row per table reaches the Spark driver.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").load(location)
    table = F.regexp_extract("path", f"/({'|'.join(SCHEMAS)})\\.parquet(/.*)?$", 1)
    mark = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    found = files.select(table.alias("table"), mark.alias("mark")).where("table != ''").groupBy("table").agg(F.count("*"), F.sum("mark"))
    return {name: f"{n}:{total}" for name, n, total in found.collect()}


class Sources:
    """The source tables of one location, read lazily and pruned per use."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def read(self, table: str, columns: Sequence[str] | None = None) -> DataFrame:
        return scan_source(self.spark, self.location, table, columns)

    def block_groups(self, columns: Sequence[str] | None = None) -> DataFrame:
        return self.read("block_groups", columns)

    def places(self, columns: Sequence[str] | None = None) -> DataFrame:
        return self.read("places", columns)

    def age_sex(self, columns: Sequence[str]) -> DataFrame:
        return self.read("age_sex", columns)

    def household_income(self, columns: Sequence[str]) -> DataFrame:
        return self.read("household_income", columns)

    def labor_force(self, columns: Sequence[str]) -> DataFrame:
        return self.read("labor_force", columns)

    def demographic_updates(self, columns: Sequence[str] | None = None) -> DataFrame:
        return self.read("demographic_updates", columns)

    def test_results(self, columns: Sequence[str] | None = None) -> DataFrame:
        return self.read("test_results", columns)

    def area_exclusions(self, columns: Sequence[str] | None = None) -> DataFrame:
        return self.read("area_exclusions", columns)
