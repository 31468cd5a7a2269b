"""Keyed merges of a batch into a target, as DataFrame transformations.

These are the relational cores of "insert if absent" and "upsert"; the stored
warehouse writes their results.  All joins are equi-joins on the key, planned
by Spark (broadcast when a side is measured small, otherwise sort-merge with
adaptive skew splitting).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_parents(rows: DataFrame, parents: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join rows to the one parent row of their key.

    One key may hold a large part of ``rows``.  Spark splits the partition that it
    fills only if both sides were dealt out for this very join, and parents that
    were grouped by the key before are not.  Matching the hash of the key as well
    makes Spark deal them out again, which is cheap as parents are few.
    """
    right = parents.withColumn("_key_hash", F.hash(key)).withColumnRenamed(key, "_parent_key")
    matches = (F.col(key) == F.col("_parent_key")) & (F.hash(key) == F.col("_key_hash"))
    return rows.join(right, matches, how).drop("_parent_key", "_key_hash")


def keys_absent(batch: DataFrame, target: DataFrame, key: Sequence[str]) -> DataFrame:
    """Batch rows whose key is not stored in ``target``."""
    return batch.join(target.select(*key), list(key), "left_anti")


def insert_if_absent(target: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows of ``batch`` to append: one per key (the batch must already hold one
    row per key) and only keys absent from ``target``.  Stored rows never change."""
    return keys_absent(batch, target, key)


def upsert(
    target: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    update_columns: Sequence[str] | None = None,
    insert_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Merge ``batch`` (one row per key) into ``target``.

    New keys are inserted with the batch values; matched keys take the batch
    values of ``update_columns`` (all attributes by default), NULLs included,
    and keep their stored values elsewhere; unmatched stored rows stay as they
    are.  A key repeated in the batch raises an error.  Keys match NULL-safely, so a NULL key part (a NULL city) is a key
    value of its own.  The choice is made by a presence marker, not
    ``coalesce``, so a NULL in the batch overwrites a stored value.
    """
    key = list(key)
    attrs = [c for c in target.columns if c not in key]
    insert_columns = list(insert_columns) if insert_columns is not None else [c for c in attrs if c in batch.columns]
    update = list(update_columns) if update_columns is not None else list(insert_columns)
    t = target.select(*[F.col(c).alias(f"_tk_{c}") for c in key],
                      *[F.col(c).alias(f"_t_{c}") for c in attrs], F.lit(True).alias("_in_t"))
    # A key that the batch holds twice has no single new state: the merge fails.
    repeated = F.count(F.lit(1)).over(Window.partitionBy(*key)) > 1
    once = F.when(repeated, F.raise_error(F.lit(f"the batch repeats a key of {', '.join(key)}")).cast("boolean")).otherwise(True)
    b = batch.withColumn("_in_b", once).select(
        *[F.col(c).alias(f"_bk_{c}") for c in key], *[F.col(c).alias(f"_b_{c}") for c in insert_columns], "_in_b")
    cond = None
    for c in key:
        part = F.col(f"_tk_{c}").eqNullSafe(F.col(f"_bk_{c}"))
        cond = part if cond is None else cond & part
    joined = t.join(b, cond, "full_outer")
    in_t = F.col("_in_t").isNotNull()
    in_b = F.col("_in_b").isNotNull()
    keys_out = [F.when(in_t, F.col(f"_tk_{c}")).otherwise(F.col(f"_bk_{c}")).alias(c) for c in key]
    out = []
    for c in attrs:
        tv = F.col(f"_t_{c}")
        bv = F.col(f"_b_{c}") if c in insert_columns else F.lit(None).cast(target.schema[c].dataType)
        v = F.when(in_b, bv).otherwise(tv) if c in update else F.when(in_t, tv).otherwise(bv)
        out.append(v.cast(target.schema[c].dataType).alias(c))
    return joined.select(*keys_out, *out)
