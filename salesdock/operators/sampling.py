"""Reproducible Bernoulli sampling by hash of a key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SCALE = 1 << 30


def keep_with_probability(key: Column, fraction: float | Column, seed: int) -> Column:
    """TRUE for about ``fraction`` of keys, decided by a seeded hash of the key.

    The decision depends only on the key and the seed, never on partitioning,
    task order or retries.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(_SCALE))
    frac = fraction if isinstance(fraction, Column) else F.lit(float(fraction))
    return draw < frac * F.lit(_SCALE)


def stratified_sample(
    df: DataFrame, key: str, stratum: str, fractions: dict | None = None, default: float = 0.01, seed: int = 0
) -> DataFrame:
    """Each row drawn independently with its stratum's probability.

    ``fractions`` maps stratum values to probabilities; other strata (NULL
    included) use ``default``.
    """
    frac: Column = F.lit(float(default))
    if fractions:
        expr = None
        for value, p in fractions.items():
            cond = F.col(stratum) == F.lit(value)
            expr = F.when(cond, F.lit(float(p))) if expr is None else expr.when(cond, F.lit(float(p)))
        frac = expr.otherwise(F.lit(float(default)))
    return df.where(keep_with_probability(F.col(key), frac, seed))
