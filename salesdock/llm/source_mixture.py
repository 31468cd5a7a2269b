"""Mixing sources to target weights with a temperature.

A source's share of all tokens is raised to an exponent: 1 keeps the natural
shares, 0 makes all sources equal.  The exponent is found by bisection, as the
smallest that repeats no source more than ``max_epochs`` times or, with
``entropy`` given, the one whose weights have that share of the highest possible
entropy.  Without a ``budget`` of tokens the mixture is as large as it must be to
hold every document of every source once.

Weights become documents by budgeted permutations: the documents of a source are
dealt to blocks by a hash, each pass over the source orders its blocks anew, and
the last pass ends with the block that meets the source's budget.  A large source
is spread over all its blocks; no task or driver holds a source.

A null source is a source of its own.  Null and empty texts count one token.
Equal rows fall in one block and stay together.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCKS = 1024
MAX_EPOCHS = 2.0
BROADCAST_BLOCKS = 200_000


def weights_at(tokens: list[int], exponent: float) -> list[float]:
    largest = max(tokens)
    raw = [(t / largest) ** exponent for t in tokens]
    return [x / sum(raw) for x in raw]


def entropy_share(weights: list[float]) -> float:
    if len(weights) < 2:
        return 1.0
    return -sum(w * math.log(w) for w in weights if w > 0) / math.log(len(weights))


def _bisect(holds: Callable[[float], bool]) -> float:
    """Smallest exponent from 0 to 1 at which a rule holds that holds from there on."""
    if holds(0.0):
        return 0.0
    low, high = 0.0, 1.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (low, middle) if holds(middle) else (middle, high)
    return high


@dataclass(frozen=True)
class Mixture:
    exponent: float
    epochs: dict[str | None, float]  # passes over each source


def solve(tokens: dict[str | None, int], max_epochs: float = MAX_EPOCHS, entropy: float | None = None, budget: int | None = None) -> Mixture:
    """Exponent and passes for sources with these numbers of tokens."""
    if not tokens:
        return Mixture(1.0, {})
    sizes = list(tokens.values())

    def epochs(exponent: float) -> list[float]:
        weights = weights_at(sizes, exponent)
        total = budget or max(n / w for n, w in zip(sizes, weights, strict=True))
        return [w * total / n for n, w in zip(sizes, weights, strict=True)]

    if entropy is not None:
        exponent = _bisect(lambda x: entropy_share(weights_at(sizes, x)) <= entropy)
    else:
        exponent = _bisect(lambda x: max(epochs(x)) <= max_epochs)
    return Mixture(exponent, dict(zip(tokens, epochs(exponent), strict=True)))


def _order(*parts: Column) -> Column:
    return F.xxhash64(F.lit("mixture"), *parts)


def mix(documents: DataFrame, source: str = "source", text: str = "text", **target: float) -> DataFrame:
    """The documents of the mixture, each as often as it is repeated, with
    ``mix_tokens``, ``epoch`` (from 1) and ``place`` (sort by epoch and place to
    read the mixture in its random order)."""
    spark = documents.sparkSession
    made = ("mix_tokens", "epoch", "place")
    columns = [c for c in documents.columns if c not in made]
    marked = documents.select(
        F.struct(*[F.col(f"`{c}`") for c in columns]).alias("document"), F.col(f"`{source}`").cast("string").alias("mix_source"),
        F.size(F.split(F.coalesce(F.col(f"`{text}`"), F.lit("")), " ")).cast("long").alias("mix_tokens"),
        _order(*[F.col(f"`{c}`") for c in columns]).alias("dealt"),
    ).withColumn("block", F.pmod("dealt", F.lit(BLOCKS)).cast("int"))
    blocks = marked.groupBy("mix_source", "block").agg(F.sum("mix_tokens").alias("tokens")).persist()
    sizes = {r.mix_source: r.n for r in blocks.groupBy("mix_source").agg(F.sum("tokens").alias("n")).collect()}  # a row for each source
    mixture = solve(sizes, **target)

    passes = spark.createDataFrame([(s, float(e), sizes[s]) for s, e in mixture.epochs.items()], "pass_source string, epochs double, size long")
    whole = F.floor(F.col("epochs") + 1e-6)
    ordered = Window.partitionBy("mix_source").orderBy(_order(F.col("mix_source"), whole, F.col("block")))
    plan = blocks.join(F.broadcast(passes), F.col("mix_source").eqNullSafe(F.col("pass_source"))).select(
        F.col("mix_source").alias("plan_source"), F.col("block").alias("plan_block"),
        (whole + (F.sum("tokens").over(ordered) - F.col("tokens") / 2 < (F.col("epochs") - whole) * F.col("size")).cast("int")).cast("int").alias("copies"),
    ) if sizes else spark.createDataFrame([], "plan_source string, plan_block int, copies int")
    if len(sizes) * BLOCKS <= BROADCAST_BLOCKS:
        plan = F.broadcast(plan)
    planned = marked.join(plan, F.col("mix_source").eqNullSafe(F.col("plan_source")) & (F.col("block") == F.col("plan_block")))
    repeated = planned.where("copies > 0").withColumn("epoch", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select("document.*", "mix_tokens", "epoch", _order(F.col("epoch"), F.col("mix_source"), F.col("block"), F.col("dealt")).alias("place"))
