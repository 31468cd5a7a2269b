"""Size-aware similarity join of documents on their word shingles.

Two documents link when their shingle sets have a Jaccard similarity of at least
``threshold`` percent; the result names for each document the class it belongs
to through any chain of links.

Sets are ordered by one global order, rare shingles first, so that linked sets
share some of their first shingles.  The method depends on the size of a set:

* small sets enumerate all pairs of their first shingles and meet in equal pairs;
* large sets enter one inverted list for each of their first shingles.

Sets near the boundary do both.  The boundary is where the estimated cost of
both parts together is least for the sizes found in the corpus.

Lists are scanned in rounds.  In each, the first few members of a list are
compared with the others that are not yet in their class, so a group of a
thousand near copies takes about a thousand comparisons, not half a million.  A
round takes more leading members than the one before, until each pair that
shares a list has been compared or lies within one class: no link is lost.

Near copies that just miss the threshold share lists too, and no class ever joins
them.  Most hold shingles of their own, which stand first and are alone in their
lists.  These bound the overlap before any pair is made, and sets with the fewest
of them, the likely originals, lead their lists.  After that, sketches as long as
the sets need bound the overlap before the sets themselves are compared.

Exact copies share one set throughout.  Sets are held as 64-bit hashes.
A null text or one without words has no shingles and links with nothing, not
even with its like; a text shorter than a shingle is one shingle.  Rows without
an id get no class and link with nothing.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesdock.llm.words import MEMO_LIMIT, mix, use_small_batches, word_codes
from salesdock.session import new_work_dir

SHINGLE_WORDS = 4
THRESHOLD = 85
LIST_COST = 2.0  # of an entry in an inverted list, which is scanned, to a pair that is only matched
LARGEST_SMALL = 120
FIRST_LEADERS, MORE_LEADERS = 2, 32
ORDER_BUCKETS, COUNTED_TOGETHER = 1 << 20, 1 << 16
SKETCH_BITS = 4  # at least so many for each shingle of a set
MEMBER_BITS = 1 << 24
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Distinct hashed shingles of a whole text, in order."""
    codes = word_codes(text)
    if not len(codes):
        return codes
    size = min(size, len(codes))
    rolled = np.full(len(codes) - size + 1, size, np.uint64)
    for k in range(size):
        rolled = rolled * _FACTOR + codes[k : len(codes) - size + 1 + k]
    rolled = np.sort(mix(rolled))
    return rolled[np.append(True, rolled[1:] != rolled[:-1])]


def _set_id(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


def _bucket(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64(ORDER_BUCKETS - 1)).astype(np.int64)


def first_length(n: int, threshold: int, common: int) -> int:
    """How many first shingles of a set of ``n`` hold at least ``common`` of any
    linked set's as many first ones."""
    return min(n, n - -(-threshold * n // 100) + common)


DIGEST = "doc_id long, n long, set_id long, counts binary"


def _digest(size: int):
    """A row for each document, then the task's counts of shingles by bucket."""

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(ORDER_BUCKETS, np.int64)
        for batch in batches:
            sets = [shingle_set(text, size) for text in batch["text"]]
            if sets:
                counts += np.bincount(_bucket(np.concatenate(sets)), minlength=ORDER_BUCKETS)
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "n": [len(x) for x in sets], "set_id": [_set_id(x) for x in sets], "counts": None})
        if counts.any():
            parts = [zlib.compress(x.astype("<u4").tobytes(), 1) for x in np.split(counts, ORDER_BUCKETS // COUNTED_TOGETHER)]
            yield pd.DataFrame({"doc_id": pd.array([None] * len(parts), "Int64"), "n": range(len(parts)), "set_id": 0, "counts": parts})

    return digest


def _add_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sum the counts of equal parts."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch["n"], batch["counts"], strict=True):
            sums[part] = sums.get(part, 0) + np.frombuffer(zlib.decompress(counts), "<u4").astype(np.int64)
    yield pd.DataFrame({"n": list(sums), "counts": [x.tobytes() for x in sums.values()]})


def count_buckets(digests: DataFrame) -> np.ndarray:
    """Shingles of the whole corpus in each bucket."""
    parts = digests.where("counts is not null").select("n", "counts").repartition("n").mapInPandas(_add_counts, "n long, counts binary")
    total = np.zeros(ORDER_BUCKETS, np.int64)
    for part in parts.collect():  # ORDER_BUCKETS numbers in all
        total[part.n * COUNTED_TOGETHER :][:COUNTED_TOGETHER] = np.frombuffer(part.counts, np.int64)
    return total


def stand_out(counts: np.ndarray) -> np.ndarray:
    """Counts of the buckets that hold a common shingle, 0 for all others."""
    mean = counts.mean()
    return np.where(counts > mean + 6 * np.sqrt(mean) + 1, counts, 0)


def choose_boundary(sizes: dict[int, int], threshold: int) -> int:
    """Largest size that enumerates pairs, by the least total cost."""
    count = np.array([sizes.get(n, 0) for n in range(LARGEST_SMALL + 1)])
    first = np.array([first_length(n, threshold, 1) for n in range(LARGEST_SMALL + 1)])
    pairs = np.array([k * (k - 1) // 2 for k in (first_length(n, threshold, 2) for n in range(LARGEST_SMALL + 1))])
    def cost(boundary: int) -> float:
        listed = np.arange(LARGEST_SMALL + 1) * 100 >= threshold * (boundary + 1)
        return float((count * pairs)[: boundary + 1].sum() + LIST_COST * (count * first)[listed].sum())
    return min(range(LARGEST_SMALL), key=cost)


def signatures(shingles: np.ndarray, common: np.ndarray, boundary: int, threshold: int) -> tuple[np.ndarray, int, bool]:
    """Keys under which a set meets every set that it may link with; how many of
    the last ones are lists of shingles that are not common; and whether these are
    all such shingles of the set."""
    n = len(shingles)
    if 100 * (n - 1) < threshold * n and n * 100 < threshold * (n + 1):
        return shingles[:0], 0, False  # so small that only an equal set could link
    needed = first_length(n, threshold, 2)
    weight = common[_bucket(shingles)]
    first = shingles[weight == 0][:needed]
    rare, whole = len(first), len(first) < needed
    if whole:
        first = shingles[np.lexsort((shingles, weight))][:needed]
    keys = []
    if n <= boundary:
        a, b = np.triu_indices(len(first), 1)
        keys.append(mix(first[a] * _FACTOR + first[b]))
    if 100 * n >= threshold * (boundary + 1):
        listed = first[: first_length(n, threshold, 1)]
        keys.append(listed[::-1])
        return np.concatenate(keys), min(rare, len(listed)), whole
    return np.concatenate(keys), 0, False


def _list_entries(size: int, threshold: int, boundary: int, common):
    """A row for each key of each set.  The lowest bit of a key says whether it is a
    shingle that is not common; ``about`` holds how many of these the set lists, times
    two, plus whether they are all that it has."""

    def entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()  # copies within the task need no rows of their own
        for batch in batches:
            for at in range(0, len(batch), 1000):
                sets = {_set_id(x): x for x in (shingle_set(text, size) for text in batch["text"].iloc[at : at + 1000])}
                new = [(i, x) for i, x in sets.items() if i not in seen]
                if not new:
                    continue
                if len(seen) >= MEMO_LIMIT:
                    seen.clear()
                seen.update(sets)
                keys, rare, whole = zip(*(signatures(x, common.value, boundary, threshold) for _, x in new), strict=True)
                lengths = [len(k) for k in keys]
                left = np.repeat(np.cumsum(lengths), lengths) - np.arange(sum(lengths))
                is_rare = (left <= np.repeat(rare, lengths)).astype(np.uint64)
                yield pd.DataFrame({
                    "key": (np.concatenate(keys) & ~np.uint64(1) | is_rare).view(np.int64),
                    "set_id": np.repeat(np.array([i for i, _ in new], np.int64), lengths),
                    "n": np.repeat([len(x) for _, x in new], lengths),
                    "about": np.repeat(np.array(rare, np.int64) * 2 + np.array(whole, np.int64), lengths),
                })

    return entries


def sketch(shingles: np.ndarray) -> bytes:
    """A bit for each place that shingles of the set fall on."""
    width = max(64, 1 << (SKETCH_BITS * len(shingles) - 1).bit_length())
    bits = np.zeros(width, bool)
    bits[(shingles & np.uint64(width - 1)).astype(np.int64)] = True
    return np.packbits(bits, bitorder="little").tobytes()


def _fold(sketches: np.ndarray, width: int) -> np.ndarray:
    while sketches.shape[1] > width:
        half = sketches.shape[1] // 2
        sketches = sketches[:, :half] | sketches[:, half:]
    return sketches


def most_shared(a: pd.Series, b: pd.Series, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """An upper bound of the shingles that two sets share: each bit that only one
    sketch has stands for a shingle that the other set lacks."""
    most = np.zeros(len(a), np.int64)
    lengths = pd.DataFrame({"a": a.map(len).to_numpy(), "b": b.map(len).to_numpy()})
    for (long_a, long_b), rows in lengths.groupby(["a", "b"]).indices.items():
        width = min(long_a, long_b)
        x, y = (_fold(np.frombuffer(b"".join(c.iloc[rows]), np.uint8).reshape(-1, n), width).view(np.uint64) for c, n in ((a, long_a), (b, long_b)))
        most[rows] = np.minimum(n_a[rows] - np.bitwise_count(x & ~y).sum(1, dtype=np.int64), n_b[rows] - np.bitwise_count(y & ~x).sum(1, dtype=np.int64))
    return most


def _may_link(threshold: int):
    """Drop pairs whose sketches rule the link out."""

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            n_a, n_b = batch["n_a"].to_numpy(np.int64), batch["n_b"].to_numpy(np.int64)
            most = most_shared(batch["sketch_a"], batch["sketch_b"], n_a, n_b)
            yield batch.loc[100 * most >= threshold * (n_a + n_b - most), ["a", "b", "doc_a", "doc_b"]]

    return check


def _member_sets(size: int, members, form):
    """The shingle sets of some documents, in the given form."""

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            slot = batch["doc_id"].to_numpy(np.int64) & (MEMBER_BITS - 1)
            batch = batch[(members.value[slot >> 6] >> (slot & 63).astype(np.uint64)) & np.uint64(1) == 1]
            found = [shingle_set(text, size) for text in batch["text"]]
            yield pd.DataFrame({"doc": batch["doc_id"], "set_id": [_set_id(x) for x in found], "n": [len(x) for x in found], "shingles": [form(x) for x in found]})

    return sets


def _member_bits(docs: DataFrame) -> np.ndarray:
    """A bit map of fixed size that holds all ids of ``docs`` (doc)."""
    bits = docs.selectExpr(f"doc & {MEMBER_BITS - 1} as slot").groupBy(F.expr("shiftright(slot, 6)").alias("word"))
    bits = bits.agg(F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("bits")).toPandas()
    members = np.zeros(MEMBER_BITS >> 6, np.uint64)
    members[bits["word"].to_numpy(np.int64)] = bits["bits"].to_numpy(np.int64).view(np.uint64)
    return members


def _linked(threshold: int):
    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            kept = []
            for a, b in zip(batch["set_a"], batch["set_b"], strict=True):
                both = np.sort(np.concatenate([np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)]))
                shared = int((both[1:] == both[:-1]).sum())
                kept.append(100 * shared >= threshold * (len(both) - shared))
            yield batch.loc[np.array(kept, bool), ["a", "b"]]

    return check


class _Store:
    """Tables of one run in the shared folder, each written once and read again."""

    def __init__(self, spark):
        self._spark, self._folder, self._next = spark, new_work_dir(spark, "similar"), 0

    def keep(self, table: DataFrame) -> DataFrame:
        self._next += 1
        path = f"{self._folder}/{self._next:03d}"
        table.write.parquet(path)
        return self._spark.read.schema(table.schema).parquet(path)


def connect(links: DataFrame, store: _Store) -> DataFrame:
    """Smallest node that each linked node (a, b) can reach: node, class.

    Labels move along links and then jump to the label of their label, so the
    rounds needed grow with the logarithm of the longest chain."""
    edges = store.keep(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = store.keep(edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")).select("node", F.least("node", "near").alias("class")))
    while True:
        near = edges.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("class").alias("near"))
        moved = labels.join(near, F.col("node") == F.col("a")).select("node", F.least("class", "near").alias("class"), F.col("class").alias("old"))
        target = labels.select(F.col("node").alias("class"), F.col("class").alias("further"))
        moved = store.keep(moved.join(target, "class", "left").select("node", F.least("class", F.coalesce("further", "class")).alias("class"), "old"))
        labels = moved.select("node", "class")
        if moved.where(F.col("class") != F.col("old")).isEmpty():
            return labels


def classes(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = SHINGLE_WORDS, threshold: int = THRESHOLD) -> DataFrame:
    """For each document its id, ``n_shingles`` and ``component_id``, the smallest
    id that links lead to, its own included."""
    spark = documents.sparkSession
    use_small_batches(spark)
    store, share = _Store(spark), spark.sparkContext.broadcast
    texts = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))

    digests = store.keep(texts.mapInPandas(_digest(size), DIGEST))
    common = stand_out(count_buckets(digests))
    digests = digests.where("counts is null").drop("counts")
    sets = store.keep(digests.where("n > 0 and doc_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc"), F.first("n").alias("n")))
    sizes = {r.n: r["count"] for r in sets.where(F.col("n") <= LARGEST_SMALL).groupBy("n").count().collect()}

    known = texts.where(F.col("doc_id").isNotNull())
    # Dealt out by key once: the lists with several sets and their members come from the same shuffle.
    entries = known.mapInPandas(
        _list_entries(size, threshold, choose_boundary(sizes, threshold), share(common)), "key long, set_id long, n long, about long").repartition("key")
    shared = entries.groupBy("key").agg(
        F.min("set_id").alias("low"), F.max("set_id").alias("high"), F.min("n").alias("least"), F.min(F.expr("about & 1")).alias("all_whole"))
    lists = store.keep(entries.join(shared.where("low < high").select("key", "least", "all_whole"), "key").distinct())
    own = lists.groupBy("set_id").agg((F.expr("shiftright(first(about), 1)") - F.count_if(F.expr("key & 1 = 1"))).alias("own"))
    # Near copies share many lists; of those with the same members one is enough.
    members = lists.groupBy("key").agg(
        F.count("set_id").alias("members"), F.bit_xor(F.xxhash64("set_id")).alias("sum"), F.bit_xor(F.xxhash64("set_id", F.lit(1))).alias("other_sum"))
    different = members.groupBy("members", "sum", "other_sum").agg(F.min("key").alias("key")).select("key")
    lists = lists.join(different, "key").join(own, "set_id").withColumn("whole", F.expr("about & 1 = 1"))
    # A set leaves a list where its own shingles rule out a link with any size there.
    may_link = (F.col("all_whole") == 0) | ((100 + threshold) * (F.col("n") - F.col("own")) >= threshold * (F.col("n") + F.col("least")))
    lists = store.keep(lists.where(may_link).select("key", "set_id", "n", "own", "whole"))

    # One document of each listed set is read again for its sketch.
    listed = sets.join(lists.select("set_id").distinct(), "set_id", "left_semi")
    sketches = known.mapInPandas(_member_sets(size, share(_member_bits(listed)), sketch), "doc long, set_id long, n long, shingles binary")
    sketches = store.keep(sketches.join(listed.select("doc", "set_id"), ["doc", "set_id"], "left_semi").dropDuplicates(["doc", "set_id"]))

    links = None
    labels = spark.createDataFrame([], "node long, class long")
    passed, leaders = 0, FIRST_LEADERS
    while True:
        # Lists whose members are not all in one class yet.
        placed = lists.join(labels, F.col("set_id") == F.col("node"), "left").select(
            *lists.columns, F.coalesce("class", "set_id").alias("class"))
        open_keys = placed.groupBy("key").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high").select("key")
        placed = store.keep(placed.join(open_keys, "key"))
        first = placed.selectExpr(
            "key", "set_id as a", "n as n_a", "own as own_a", "whole as whole_a", "class as class_a",
            "row_number() over (partition by key order by own, set_id) as place")
        first = store.keep(first.where(F.col("place") <= leaders)).where(F.col("place") > passed).drop("place")
        if first.isEmpty():
            break
        # A set that lists all its rare shingles has none of those that are alone in the other's lists.
        most = F.expr("least(n - if(whole_a, own, 0), n_a - if(whole, own_a, 0))")
        close = (F.struct("own_a", "a") < F.struct("own", "set_id")) & (F.col("class") != F.col("class_a")) & ((100 + threshold) * most >= threshold * (F.col("n") + F.col("n_a")))
        pairs = placed.join(first, "key").where(close).select("a", F.col("set_id").alias("b")).distinct()
        side = lambda x: sketches.select(F.col("set_id").alias(x), F.col("doc").alias(f"doc_{x}"), F.col("n").alias(f"n_{x}"), F.col("shingles").alias(f"sketch_{x}"))
        pairs = store.keep(pairs.join(side("a"), "a").join(side("b"), "b").mapInPandas(_may_link(threshold), "a long, b long, doc_a long, doc_b long"))

        lists, passed, leaders = placed.select(lists.columns), leaders, leaders * MORE_LEADERS
        if pairs.isEmpty():
            continue

        # The shingles of those documents alone.
        members = share(_member_bits(pairs.select(F.explode(F.array("doc_a", "doc_b")).alias("doc"))))
        shingles = store.keep(known.mapInPandas(
            _member_sets(size, members, np.ndarray.tobytes), "doc long, set_id long, n long, shingles binary").select("set_id", "shingles"))
        side = lambda x: shingles.select(F.col("set_id").alias(x), F.col("shingles").alias(f"set_{x}"))
        new = store.keep(pairs.join(side("a"), "a").join(side("b"), "b").mapInPandas(_linked(threshold), "a long, b long").distinct())
        if new.isEmpty():
            continue
        links = new if links is None else links.union(new)
        labels = connect(links, store)

    joined = sets.join(labels, F.col("set_id") == F.col("node"), "left").select("set_id", "doc", F.coalesce("class", "set_id").alias("class"))
    lowest = joined.groupBy("class").agg(F.min("doc").alias("component_id"))
    named = store.keep(joined.join(lowest, "class").select("set_id", "component_id"))
    return digests.select("doc_id", "n", F.expr("if(n > 0 and doc_id is not null, set_id, null)").alias("set_id")).join(named, "set_id", "left").select(
        F.col("doc_id").alias(doc_id), F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
