"""Stable surrogate keys for new natural keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# New keys are numbered inside this many hash buckets, in parallel; the table
# of bucket sizes has at most this many rows, which bounds what is broadcast.
KEY_BUCKETS = 256


def assign_keys(
    rows: DataFrame,
    natural_key: list[str],
    key_column: str,
    start_after: int,
    buckets: int = KEY_BUCKETS,
) -> DataFrame:
    """Give every row of ``rows`` a unique ``key_column`` greater than ``start_after``.

    Rows are bucketed by a hash of the natural key and numbered within their
    bucket in key order; a bucket's offset is the running total of the sizes of
    the buckets before it.  No global sort or single-partition window is used,
    and the numbering does not depend on how the input is partitioned.
    """
    bucket = F.pmod(F.xxhash64(*natural_key), F.lit(buckets))
    numbered = rows.withColumn("_bucket", bucket).withColumn(
        "_n", F.row_number().over(Window.partitionBy("_bucket").orderBy(*natural_key))
    )
    sizes = numbered.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_bucket",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    return (
        numbered.join(F.broadcast(offsets), "_bucket")
        .withColumn(key_column, (F.lit(start_after) + F.col("_offset") + F.col("_n")).cast("bigint"))
        .drop("_bucket", "_n", "_offset")
    )


def assign_keys_by_batch(
    rows: DataFrame,
    natural_key: list[str],
    batch_column: str,
    key_column: str,
    start_after: int,
    buckets: int = 16,
) -> DataFrame:
    """Keys for rows that arrived in ordered batches, as if each batch had been
    keyed in turn: every key of a batch is greater than every key of the
    batches before it.  Sizes are counted per (batch, bucket) and turned into
    offsets with a running total over that small table."""
    bucket = F.pmod(F.xxhash64(*natural_key), F.lit(buckets))
    numbered = rows.withColumn("_bucket", bucket).withColumn(
        "_n", F.row_number().over(Window.partitionBy(batch_column, "_bucket").orderBy(*natural_key))
    )
    sizes = numbered.groupBy(batch_column, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        batch_column, "_bucket",
        F.coalesce(
            F.sum("_size").over(
                Window.orderBy(batch_column, "_bucket").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    return (
        numbered.join(offsets, [batch_column, "_bucket"])
        .withColumn(key_column, (F.lit(start_after) + F.col("_offset") + F.col("_n")).cast("bigint"))
        .drop("_bucket", "_n", "_offset")
    )
