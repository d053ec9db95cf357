"""Keyed tables that a stream keeps up to date, one folder of changed rows per micro-batch."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Every so many micro-batches all current rows are written, so that readers never go back further.
WHOLE_EVERY = 16


class KeyedLog:
    """The newest row of every key, over the changes that micro-batches wrote.

    A batch's folder carries its number and depends only on earlier batches, so a batch that is repeated
    after a restart writes the same rows again. Readers see the state after any batch, also while a later one runs.
    """

    def __init__(self, spark: SparkSession, folder: str, key: str, schema: str):
        self.spark, self.folder, self.key = spark, folder, key
        self.schema = StructType.fromDDL(schema)

    def write(self, changed: DataFrame, batch_id: int) -> None:
        """Store the rows that a batch changed; of every sixteenth batch, all current rows."""
        changed = changed.select(*self.schema.fieldNames())
        if batch_id and batch_id % WHOLE_EVERY == 0:
            changed = self.before(batch_id).join(changed.select(self.key), self.key, "left_anti").unionByName(changed)
        changed.write.mode("overwrite").parquet(f"{self.folder}/batch_id={batch_id}")

    def _written(self) -> DataFrame:
        schema = StructType([*self.schema.fields]).add("batch_id", "long")
        try:
            return self.spark.read.schema(schema).parquet(self.folder)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)  # no batch has finished yet

    def before(self, batch_id: int) -> DataFrame:
        """Current rows as the given batch found them."""
        whole = max(batch_id - 1, 0) // WHOLE_EVERY * WHOLE_EVERY
        rows = self._written().where((F.col("batch_id") >= whole) & (F.col("batch_id") < batch_id))
        newest = rows.groupBy(self.key).agg(F.max_by(F.struct(*self.schema.fieldNames()), "batch_id").alias("row"))
        return newest.select("row.*")

    def current(self) -> DataFrame:
        """Current rows after all finished batches."""
        last = self._written().agg(F.max("batch_id")).first()[0]
        return self.before(0 if last is None else last + 1)
