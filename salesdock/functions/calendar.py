"""Calendar attributes of a date column, as the calendar dimension stores them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The calendar dimension covers these days unless a run extends it; date ids
# count days from the first one, starting at 1.
CALENDAR_START = dt.date(2024, 1, 1)
CALENDAR_END = dt.date(2026, 12, 31)


def date_id(d: Column) -> Column:
    return (F.datediff(d, F.lit(CALENDAR_START)) + 1).cast("int")


def day_of_week(d: Column) -> Column:
    """Sunday 0 .. Saturday 6."""
    return (F.dayofweek(d) - 1).cast("int")


def padded_name(d: Column, pattern: str) -> Column:
    """English day or month name, space-padded to nine characters."""
    return F.rpad(F.date_format(d, pattern), 9, " ")


def calendar_columns(d: Column) -> list[Column]:
    dow = day_of_week(d)
    return [
        date_id(d).alias("date_id"),
        d.alias("full_date"),
        dow.alias("day_of_week"),
        padded_name(d, "EEEE").alias("day_name"),
        F.weekofyear(d).cast("int").alias("week_number"),
        F.month(d).cast("int").alias("month"),
        padded_name(d, "MMMM").alias("month_name"),
        F.quarter(d).cast("int").alias("quarter"),
        F.year(d).cast("int").alias("year"),
        dow.isin(0, 6).alias("is_weekend"),
    ]


def calendar(spark: SparkSession, start=CALENDAR_START, end=CALENDAR_END) -> DataFrame:
    """One row per day of ``[start, end]``, both ends included.

    The row count is the number of days in the range, so the table has a size
    bound known before it is built and may be broadcast.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("d")
    )
    return days.select(*calendar_columns(F.col("d")))
