"""Read the delivered feeds with their declared schemas (no inference)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from salesdock import schemas


def feed_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One feed as delivered, read with its explicit schema."""
    return spark.read.schema(schemas.FEEDS[name]).parquet(feed_path(folder, name))


@dataclass(frozen=True)
class Feeds:
    """The feeds of one delivery folder."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        return read_feed(self.spark, self.folder, name)

    @property
    def orders(self) -> DataFrame:
        return self.read("order_feed")

    @property
    def customers(self) -> DataFrame:
        return self.read("customer_feed")

    @property
    def products(self) -> DataFrame:
        return self.read("product_feed")

    @property
    def customer_updates(self) -> DataFrame:
        return self.read("customer_updates")

    @property
    def product_updates(self) -> DataFrame:
        return self.read("product_updates")

    @property
    def order_drop_text(self) -> DataFrame:
        return self.read("order_drop_text")


class DeliveryFeeds(Feeds):
    """Only the orders, customers and products that a folder delivers, without text
    orders and change feeds."""

    def read(self, name: str) -> DataFrame:
        if name in ("order_feed", "customer_feed", "product_feed"):
            return super().read(name)
        return self.spark.createDataFrame([], schemas.FEEDS[name])
