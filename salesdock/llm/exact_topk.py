"""Exact top-k search by inner product, as branch and bound over dimensions.

Vectors are packed into blocks that store one dimension after another.  A block
of queries meets every block of vectors: scores add up a few dimensions at a
time, and after each step the norms of what remains bound every final score from
above.  Candidates that cannot reach a query's k-th best are given up, so
the last dimensions are read for few of them.

Components are integers and scores are exact.  Null vectors and those holding
null or non-finite components take no part; vectors meet only queries of their
own length.  Equal scores rank by smaller id; a row never finds its own id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 4096
QUERY_ROWS = 512
STEP = 32
SEED_ROWS = 256
DENSE_SHARE = 0.002


def quantise(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component; null for vectors that take no part."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(whole, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def _pack(rows: int):
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, same in batch.groupby(batch["vector"].map(len)):
                for at in range(0, len(same), rows):
                    part = same.iloc[at : at + rows]
                    matrix = np.stack(part["vector"].to_numpy()).astype(np.float64) if size else np.zeros((len(part), 0))
                    yield pd.DataFrame({"size": [size], "ids": [part["id"].to_numpy(np.int64).tobytes()], "matrix": [matrix.T.tobytes()]})

    return pack


def best(queries: np.ndarray, vectors: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Candidates that may be among the k best of each query, with exact scores.

    ``queries`` and ``vectors`` hold a dimension in each row; ``own`` marks the
    (query, vector) pairs left out.  Returns query places, vector places, scores.
    """
    size = len(queries)
    if size * np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) >= 2**53:  # beyond exact doubles
        whole = [[int(x) for x in row] for row in queries.T], [[int(x) for x in row] for row in vectors]
        scores = np.array(whole[0], object) @ np.array(whole[1], object)
        q, v = np.nonzero(~own)
        return q, v, np.array([min(max(int(s), -(2**63)), 2**63 - 1) for s in scores[q, v]], np.int64)
    order = np.argsort(-(queries**2).sum(1), kind="stable")
    queries, vectors = queries[order], vectors[order]
    left_q = np.sqrt(np.cumsum((queries**2)[::-1], 0)[::-1])
    left_v = np.sqrt(np.cumsum((vectors**2)[::-1], 0)[::-1])
    # The k-th best of a few vectors is a floor for the k-th best of all.
    floor = np.full(own.shape[0], -np.inf)
    if own.shape[1] > SEED_ROWS > k:
        seeds = np.where(own[:, :SEED_ROWS], -np.inf, queries.T @ vectors[:, :SEED_ROWS])
        floor = np.partition(seeds, -k, axis=1)[:, -k]
    scores, live, at = np.zeros(own.shape), ~own, 0
    while at < size and live.mean() > DENSE_SHARE:
        scores += queries[at : at + STEP].T @ vectors[at : at + STEP]
        at += STEP
        if at < size:
            slack = np.outer(left_q[at] * (1 + 1e-9), left_v[at])
            live = (slack + scores >= floor[:, None] - 1e-3) & ~own
    q, v = np.nonzero(live if at < size else live & (scores >= floor[:, None] - 0.5))
    found = scores[q, v]
    while at < size:  # few are left: each alone
        found += np.einsum("ij,ij->j", queries[at : at + STEP, q], vectors[at : at + STEP, v])
        at += STEP
    kept = found >= floor[q] - 0.5
    return q[kept], v[kept], np.rint(found[kept]).astype(np.int64)


def _search(k: int):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                query_ids, ids = np.frombuffer(row.query_ids, np.int64), np.frombuffer(row.ids, np.int64)
                queries = np.frombuffer(row.queries).reshape(row.size, len(query_ids))
                vectors = np.frombuffer(row.matrix).reshape(row.size, len(ids))
                q, v, scores = best(queries, vectors, query_ids[:, None] == ids[None, :], k)
                order = np.lexsort((ids[v], -scores, q))
                q, v, scores = q[order], v[order], scores[order]
                first = np.arange(len(q)) - np.searchsorted(q, q) < k
                yield pd.DataFrame({"query_id": query_ids[q[first]], "vec_id": ids[v[first]], "score": scores[first]})

    return search


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k best ``vectors`` (id, vector) for each of ``queries`` (id, vector):
    query_id, rank, vec_id, score.  Vectors hold whole numbers as doubles."""
    present = lambda rows: rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull())
    queries = present(queries)
    packed = "size int, ids binary, matrix binary"
    query_blocks = queries.repartition(queries.count() // QUERY_ROWS + 1).mapInPandas(_pack(QUERY_ROWS), packed)
    query_blocks = query_blocks.select(F.col("size").alias("query_size"), F.col("ids").alias("query_ids"), F.col("matrix").alias("queries"))
    # A stated set of queries against all vectors: every pair of blocks meets.
    pairs = present(vectors).mapInPandas(_pack(BLOCK_ROWS), packed).crossJoin(query_blocks).where("size = query_size").drop("query_size")
    found = pairs.mapInPandas(_search(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
