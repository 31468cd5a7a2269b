"""Pick one row per key by an explicit precedence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _asc(c) -> Column:
    """Ascending, NULLs last, for column names; sort expressions pass unchanged."""
    return F.col(c).asc_nulls_last() if isinstance(c, str) else c


def first_by_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str | Column],
    tiebreak: Sequence[str | Column] = (),
) -> DataFrame:
    """Keep, per key, the row that sorts first by ``order`` then ``tiebreak``.

    Rows are hash-partitioned by the key, so a key's rows meet in one task and
    no group is gathered beyond its own key.  ``row_number() == 1`` is planned
    with a partial group limit before the shuffle, which removes exact repeats
    map-side.  ``tiebreak`` makes the choice deterministic when the ordering
    columns tie.
    """
    w = Window.partitionBy(*key).orderBy(*[_asc(c) for c in (*order, *tiebreak)])
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def first_delivery(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """First delivery of each key: earliest ``ingested_at``, then smallest ``load_id``.

    Ties that remain are broken by the delivered values so reruns agree.
    """
    rest = [c for c in columns if c not in (key, "ingested_at", "load_id")]
    return first_by_key(df, [key], ["ingested_at", "load_id"], rest)
