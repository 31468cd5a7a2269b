"""Change feeds: product catalogue updates (type 1) and customer detail
changes (type 2)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesdock.functions import normalize_id
from salesdock.operators.dedup import first_by_key
from salesdock.operators.keyed import upsert
from salesdock.plans.staging import margin_pct

PRODUCT_COLUMNS = ("product_id", "name", "category", "cost_price", "sell_price", "margin_pct")


def latest_product_states(updates: DataFrame) -> DataFrame:
    """One state per product: the latest ``updated_at``; at the same instant the
    greater ``sell_price`` (NULL least).  ``margin_pct`` is recomputed.  The
    batch is not validated."""
    norm = updates.withColumn("product_id", normalize_id("product_id"))
    latest = first_by_key(
        norm, ["product_id"],
        [F.col("updated_at").desc_nulls_last(), F.col("sell_price").desc_nulls_last()],
        ["name", "category", "cost_price"],
    )
    return latest.select(
        "product_id", "name", "category", "cost_price", "sell_price",
        margin_pct(F.col("cost_price"), F.col("sell_price")).alias("margin_pct"),
    )


def merge_product_changes(dimension: DataFrame, batch: DataFrame, update_columns=None) -> DataFrame:
    """The product dimension after merging ``batch`` (one state per product).

    With ``update_columns`` only those columns change on matched products; new
    products are inserted with every batch column.
    """
    target = dimension.select(*PRODUCT_COLUMNS)
    return upsert(target, batch.select(*PRODUCT_COLUMNS), ["product_id"], update_columns)
