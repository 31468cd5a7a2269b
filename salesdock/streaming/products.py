"""The product change feed applied as a stream to the product dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesdock import schemas
from salesdock.functions import normalize_id
from salesdock.operators.dedup import first_by_key
from salesdock.plans.staging import margin_pct
from salesdock.streaming.orders import _run
from salesdock.streaming.sinks import EarliestPerKey

PRODUCT_STATES = schemas.struct(
    ("product_id", T.StringType()), ("name", T.StringType()), ("category", T.StringType()),
    ("cost_price", schemas.MONEY), ("sell_price", schemas.MONEY), ("margin_pct", schemas.PCT),
    ("rev_updated_at", T.TimestampNTZType()), ("rev_sell", schemas.MONEY),
)

# Holds every negated price and a value beyond them for none.
PRECEDENCE = T.DecimalType(16, 2)


def read_update_stream(spark: SparkSession, source: str, files_per_batch: int = 8) -> DataFrame:
    return (spark.readStream.schema(schemas.PRODUCT_UPDATES).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source))


def apply_product_stream(
    spark: SparkSession, stream: DataFrame, dimension: DataFrame, table_path: str, checkpoint: str
) -> DataFrame:
    """Upsert product states batch by batch: per product the state with the
    latest ``updated_at`` ever seen wins (same instant: greater sell price,
    NULL least); an older state never overwrites a newer one.  The stored
    table starts as ``dimension``, whose rows count as older than any update."""
    # Later states sort first: order by the negated precedence.
    stored = T.StructType([*PRODUCT_STATES.fields, T.StructField("_neg_ts", T.LongType()), T.StructField("_neg_sell", PRECEDENCE)])
    table = EarliestPerKey(spark, table_path, stored, "product_id", order=("_neg_ts", "_neg_sell"))

    def prepared(df: DataFrame) -> DataFrame:
        return df.withColumn("_neg_ts", F.coalesce(-F.unix_micros(F.col("rev_updated_at").cast("timestamp")), F.lit(2**61))).withColumn(
            "_neg_sell", F.coalesce((-F.col("rev_sell")).cast(PRECEDENCE), F.lit(10**12).cast(PRECEDENCE)))

    if table.read_all().isEmpty():
        start = dimension.select(
            "product_id", "name", "category", "cost_price", "sell_price", "margin_pct",
            F.lit(None).cast("timestamp_ntz").alias("rev_updated_at"), F.lit(None).cast(schemas.MONEY).alias("rev_sell"),
        ).withColumn("_neg_ts", F.lit(2**62)).withColumn("_neg_sell", F.lit(10**12).cast(PRECEDENCE))
        table.write(start, -1)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        norm = batch.withColumn("product_id", normalize_id("product_id"))
        latest = first_by_key(
            norm, ["product_id"],
            [F.col("updated_at").desc_nulls_last(), F.col("sell_price").desc_nulls_last()],
            ["name", "category", "cost_price"],
        )
        states = latest.select(
            "product_id", "name", "category", "cost_price", "sell_price",
            margin_pct(F.col("cost_price"), F.col("sell_price")).alias("margin_pct"),
            F.col("updated_at").alias("rev_updated_at"), F.col("sell_price").alias("rev_sell"),
        )
        table.write(prepared(states), epoch_id)

    _run(stream, handle, checkpoint)
    return table.read().select(*PRODUCT_STATES.names[:6])
