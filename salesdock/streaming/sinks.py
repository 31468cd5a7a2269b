"""Tables maintained from micro-batches that survive a stop at any point.

Each micro-batch writes one folder, named by its number, in overwrite mode.  Spark
repeats an unfinished batch with the same number and the same rows, so the
repeat replaces what the stopped one left: nothing is lost and nothing doubles.
What several batches say about a key is settled when the table is read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesdock import schemas
from salesdock.functions import pack_ids
from salesdock.operators.dedup import first_by_key
from salesdock.sources.stored import CODEC, keep, read_stored


class BatchTable:
    """Rows of each micro-batch in a folder of its own."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def write(self, rows: DataFrame, batch_id: int) -> None:
        schemas.conform(rows, self.schema).write.mode("overwrite").option("compression", CODEC).parquet(f"{self.path}/batch_id={batch_id}")

    def read_all(self) -> DataFrame:
        """All rows of all batches, with ``batch_id``."""
        return read_stored(self.spark, self.path, T.StructType([*self.schema.fields, T.StructField("batch_id", T.LongType())]))

    def latest(self, key: str, before: int | None = None) -> DataFrame:
        """For each key the rows of the last batch (``before`` one, if given) that wrote any."""
        last = F.max("batch_id").over(Window.partitionBy(key))
        rows = self.read_all() if before is None else self.read_all().where(F.col("batch_id") < before)
        return rows.withColumn("_last", last).where("batch_id = _last").select(*self.schema.names)


class RunningTotals(BatchTable):
    """Sums by key (the first column), of which each batch rewrites those that it changes."""

    def add(self, changes: DataFrame, batch_id: int) -> None:
        """Add ``changes``, one row of sums for each key, to the totals of earlier batches."""
        key, *sums = self.schema.names
        both = self.latest(key, before=batch_id).withColumn("_own", F.lit(False)).unionByName(
            schemas.conform(changes, self.schema).withColumn("_own", F.lit(True)))
        totals = both.groupBy(key).agg(*[F.sum(c).alias(c) for c in sums], F.max("_own").alias("_own"))
        self.write(totals.where("_own"), batch_id)


class EarliestPerKey(BatchTable):
    """Holds, per key, the row that sorts first by ``order`` (for deliveries:
    earliest ``ingested_at``, then ``load_id``), whatever batch brought it."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: str, order: Sequence[str] = ("ingested_at", "load_id")):
        super().__init__(spark, path, schema)
        self.key = key
        self.order = list(order)

    def _firsts(self, rows: DataFrame) -> DataFrame:
        rest = [c for c in self.schema.names if c not in (self.key, *self.order)]
        return first_by_key(rows, [self.key], self.order, rest).select(*self.schema.names)

    def read(self) -> DataFrame:
        return self._firsts(self.read_all())

    def changes(self, batch_id: int) -> DataFrame:
        """What a stored batch changed: rows that hold from then on with ``sign`` 1, and
        those that no longer do with -1.  Ids are in binary form (``pack_ids``).

        Only hashes of keys are dealt out to find what earlier batches know already.
        The rows of these keys are compared; all others stay where they are.
        """
        rows = self.read_all().where(F.col("batch_id") <= batch_id).withColumn("_hash", F.xxhash64(self.key))
        earlier, own = F.col("batch_id") < batch_id, rows.where(F.col("batch_id") == batch_id)
        known = keep(rows.where(earlier).select("_hash").join(own.select("_hash"), "_hash", "left_semi").distinct(), "known-keys")
        again = pack_ids(rows.join(known, "_hash", "left_semi"))
        new = pack_ids(own.join(known, "_hash", "left_anti")).select(*self.schema.names)
        return new.union(self._firsts(again)).withColumn("sign", F.lit(1)).union(
            self._firsts(again.where(earlier)).withColumn("sign", F.lit(-1)))
