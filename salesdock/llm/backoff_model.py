"""Language-model scoring with a weighted backoff automaton.

Smoothed n-grams of words are compiled into an automaton: a state stands for the
last words, an arc for a word that was seen to follow them, with its
log-probability, and a failure arc leads to the state of a shorter context at
the price of its backoff weight.  One pass over a text from left to right carries
the state along and adds the weights up.

Every pair and triple that occurs at least ``LEAST`` times is part of the model.
What is broadcast has a bound whatever the corpus: the automaton holds words and
n-grams that make up at least ``share`` of all training tokens, of which there
are at most ``2 / share`` of each length.  All others stay in a table.  The score
of a text is a sum over its n-grams, so those outside the automaton are shuffled
to their weights, and the parts are summed by document.  The other words keep
their exact counts in the same way.

Words are separated by ASCII white space with A-Z lower-cased; each text ends
with an end token.  A null or empty text is the end token alone.  Texts that
repeat count each time.  Without training texts every word is unknown.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from salesdock.llm.words import WordHashes, mix, raw_words, use_small_batches, word_codes
from salesdock.session import new_work_dir

SHARE = 1e-6
DISCOUNT = 0.5
LEAST = 2  # occurrences of a pair or triple in the model
PRIOR = 0.1  # added to every count of a single word
SEGMENT_TOKENS = 3_000_000
SEGMENT_WORDS = 700_000
END = b""  # no word is empty
_BITS = 21
_MASK = (1 << _BITS) - 1
_END_CODE = np.uint64(1)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts of all words of a stretch of texts, and of its tokens (null)."""
    counts: Counter[bytes] = Counter()

    def flush() -> pd.DataFrame:
        found = pd.DataFrame([*counts.items(), (None, counts.total())], columns=["word", "n"])
        counts.clear()
        return found

    for batch in batches:
        for text in batch["text"]:
            counts.update(raw_words(text))
            counts[END] += 1
            if len(counts) > SEGMENT_WORDS:
                yield flush()
    yield flush()


def _ids(words: list[bytes], known: dict[bytes, int]) -> np.ndarray:
    """Numbers of the words, -1 for those without, and the end token's 0."""
    ids = np.zeros(len(words) + 1, np.int64)
    ids[:-1] = np.fromiter(map(known.get, words, repeat(-1)), np.int64, len(words))
    return ids


def gram_codes(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of the words of a text between two end tokens, of its pairs and of
    its triples."""
    words = np.concatenate([[_END_CODE], word_codes(text), [_END_CODE]])
    pairs = mix(mix(words[:-1]) * _FACTOR + words[1:])
    return words, pairs, mix(pairs[:-1] * _FACTOR + words[2:])


def _count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts of words, pairs and triples in each stretch of texts, with the codes
    of what is left without the last word (head) and without the first (tail).
    All are kept: a phrase may occur once in each stretch."""

    def tally(stretch: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> Iterator[pd.DataFrame]:
        words = np.concatenate([w[1:] for w, _, _ in stretch])
        pairs, triples = (np.concatenate([x[k] for x in stretch]) for k in (1, 2))
        heads = [words, np.concatenate([w[:-1] for w, _, _ in stretch]), np.concatenate([p[:-1] for _, p, _ in stretch])]
        tails = [words, words, np.concatenate([p[1:] for _, p, _ in stretch])]
        for size, (grams, head, tail) in enumerate(zip((words, pairs, triples), heads, tails, strict=True), 1):
            found, at, n = np.unique(grams, return_index=True, return_counts=True)
            yield pd.DataFrame({"size": size, "gram": found.view(np.int64), "head": head[at].view(np.int64), "tail": tail[at].view(np.int64), "n": n})

    stretch, size = [], 0
    for batch in batches:
        for text in batch["text"]:
            stretch.append(gram_codes(text))
            size += len(stretch[-1][0])
            if size > SEGMENT_TOKENS:
                yield from tally(stretch)
                stretch, size = [], 0
    if stretch:
        yield from tally(stretch)


@dataclass
class Automaton:
    """States: 0 knows no context, ``1 + w`` the word w, later ones two words."""

    words: list[bytes]
    counts: np.ndarray  # of each word
    tokens: int  # in all training texts
    keys: np.ndarray  # state and word of each arc, in order
    weights: np.ndarray  # log10 probability of each arc
    targets: np.ndarray
    failure: np.ndarray  # shorter context of each state
    backoff: np.ndarray  # log10 weight of the failure arc
    grams: np.ndarray = field(default=None, repr=False)  # codes of its pairs and triples, in order
    known: dict[bytes, int] = field(default=None, repr=False)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("known", "single")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state, known={w: i for i, w in enumerate(state["words"])})

    @cached_property
    def single(self) -> np.ndarray:
        """log10 of count plus prior; 0 for unknown words, at the last place."""
        return np.append(np.log10(self.counts + PRIOR), 0.0)

    def walk(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """For each text of word numbers, the weights along its path, and how
        many of its words were left to the state without context (their weight
        lacks the division by the normaliser).  All texts take a step at a time."""
        order = np.argsort([-len(x) for x in texts], kind="stable")
        lengths = np.array([len(texts[i]) for i in order])
        starts, flat = np.cumsum(lengths) - lengths, np.concatenate([texts[i] for i in order])
        total, single = np.zeros(len(texts)), np.zeros(len(texts), np.int64)
        state = np.ones(len(texts), np.int64)  # after the end token: a text begins
        for step in range(int(lengths[0])):
            live = int(np.searchsorted(-lengths, -step))
            word = flat[starts[:live] + step]
            open_, at = np.arange(live), state[:live].copy()
            while len(open_):
                rooted = at == 0
                if rooted.any():
                    done, w = open_[rooted], word[open_[rooted]]
                    total[done] += self.single[w]
                    single[done] += 1
                    state[done] = w + 1
                    open_, at = open_[~rooted], at[~rooted]
                w = word[open_]
                wanted = at << _BITS | w & _MASK
                arc = np.minimum(np.searchsorted(self.keys, wanted), max(len(self.keys) - 1, 0))
                hit = (self.keys[arc] == wanted) & (w >= 0) if len(self.keys) else np.zeros(len(w), bool)
                total[open_[hit]] += self.weights[arc[hit]]
                state[open_[hit]] = self.targets[arc[hit]]
                open_, at = open_[~hit], at[~hit]
                total[open_] += self.backoff[at]
                at = self.failure[at]
        sums, singles = np.empty(len(texts)), np.empty(len(texts), np.int64)
        sums[order], singles[order] = total, single
        return sums, singles


def compile_grams(words: list[bytes], counts: np.ndarray, tokens: int, pairs: tuple[np.ndarray, np.ndarray], triples: tuple[np.ndarray, np.ndarray],
                  rests: tuple[np.ndarray, np.ndarray] | None = None, normaliser: float | None = None) -> Automaton:
    """Smooth the n-grams by absolute discounting, interpolated with shorter
    ones, and link them.  Pairs and triples are (sorted keys, counts).

    ``rests`` holds what n-grams leave to shorter ones after each word and each
    pair, where there are more n-grams than those given here."""
    size = len(words)
    highest = normaliser or tokens * (1 + PRIOR) + PRIOR  # the normaliser if every token were a new word
    pair_keys, pair_n = pairs
    triple_keys, triple_n = triples
    first, second = pair_keys >> _BITS, pair_keys & _MASK
    context = np.unique(triple_keys >> _BITS)
    context = context[np.isin(context, pair_keys)] if rests is None else pair_keys[second > 0]
    inside = np.isin(triple_keys >> _BITS, context)
    triple_keys, triple_n = triple_keys[inside], triple_n[inside]

    def state_of(key: np.ndarray) -> np.ndarray:
        """The two-word state if there is one, else that of the last word."""
        at = np.minimum(np.searchsorted(context, key), max(len(context) - 1, 0))
        held = context[at] == key if len(context) else np.zeros(len(key), bool)
        return np.where(held, 1 + size + at, 1 + (key & _MASK))

    backoff = np.zeros(1 + size + len(context))
    failure = np.zeros(len(backoff), np.int64)
    failure[1 + size :] = 1 + (context & _MASK)
    base = np.maximum(counts, np.bincount(first, pair_n, size)) if size else counts
    part = (pair_n - DISCOUNT) / base[first]
    rest = 1 - np.bincount(first, part, size) if rests is None else rests[0]
    backoff[1 : 1 + size] = np.log10(rest)
    pair_p = part + rest[first] * (counts[second] + PRIOR) / highest

    owner = np.searchsorted(context, triple_keys >> _BITS)
    base = np.maximum(pair_n[np.searchsorted(pair_keys, context)], np.bincount(owner, triple_n, len(context)))
    part = (triple_n - DISCOUNT) / base[owner]
    rest = 1 - np.bincount(owner, part, len(context)) if rests is None else rests[1][second > 0]
    backoff[1 + size :] = np.log10(rest)
    shorter = triple_keys & (1 << 2 * _BITS) - 1
    at = np.minimum(np.searchsorted(pair_keys, shorter), max(len(pair_keys) - 1, 0))
    last = triple_keys & _MASK
    back = (counts[last] + PRIOR) / highest
    if len(pair_keys):
        back = np.where(pair_keys[at] == shorter, pair_p[at], rest_of(backoff, 1 + (shorter >> _BITS)) * back)
    triple_p = part + rest[owner] * back

    keys = np.concatenate([1 + first << _BITS | second, 1 + size + owner << _BITS | last])
    weights = np.log10(np.concatenate([pair_p, triple_p]))
    targets = np.concatenate([state_of(pair_keys), state_of(shorter)])
    order = np.argsort(keys)
    return Automaton(words, counts, tokens, keys[order], weights[order], targets[order], failure, backoff)


def rest_of(backoff: np.ndarray, states: np.ndarray) -> np.ndarray:
    return 10 ** backoff[states]


def _weigh(grams: DataFrame, normaliser: float) -> DataFrame:
    """What each n-gram adds to the log10 probability of a text that holds it:
    size, gram, head, tail, n, ``rest`` (left to shorter n-grams after it), weight.

    A word adds the price of backing off after it; a pair or triple adds its gain
    over the shorter one, and a pair the price of backing off after it too."""
    def level(size: int, shorter: DataFrame) -> DataFrame:
        own = grams.where(F.col("size") == size).drop("size")
        own = own.join(shorter.select(F.col("gram").alias("head"), F.col("n").alias("n_head")), "head")
        own = own.join(shorter.select(F.col("gram").alias("tail"), F.col("p").alias("p_tail")), "tail")
        own = own.withColumn("part", (F.col("n") - DISCOUNT) / F.col("n_head"))
        rests = own.groupBy("head").agg((1 - F.sum("part")).alias("rest_head"))
        return own.join(rests, "head").withColumn("p", F.expr("part + rest_head * p_tail"))

    words = grams.where("size = 1").withColumn("p", (F.col("n") + PRIOR) / normaliser)
    pairs = level(2, words)
    triples = level(3, pairs)
    gain = F.log10(F.col("p") / F.col("rest_head") / F.col("p_tail"))
    out = []
    for size, own, longer, value in ((1, words, pairs, F.lit(0.0)), (2, pairs, triples, gain), (3, triples, None, gain)):
        own = own.select(F.lit(size).alias("size"), "gram", "head", "tail", "n", value.alias("gain"))
        if longer is None:
            own = own.withColumn("rest", F.lit(1.0))
        else:
            rests = longer.select(F.col("head").alias("gram"), F.col("rest_head").alias("rest")).distinct()
            own = own.join(rests, "gram", "left").withColumn("rest", F.coalesce("rest", F.lit(1.0)))
        out.append(own.select("size", "gram", "head", "tail", "n", "rest", (F.col("gain") + F.log10("rest")).alias("weight")))
    return out[0].union(out[1]).union(out[2])


def fit(texts: DataFrame, share: float = SHARE) -> tuple[Automaton, DataFrame]:
    """Count the n-grams of all ``texts`` (text); the automaton of the frequent
    ones, and the table of all with their weights."""
    spark = texts.sparkSession

    def keep(table: DataFrame, label: str) -> DataFrame:
        path = new_work_dir(spark, label)
        table.write.parquet(path)
        return spark.read.schema(table.schema).parquet(path)

    found = keep(texts.mapInPandas(_count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")
    total, distinct = found.agg(F.sum(F.when(F.col("word").isNull(), F.col("n"))), F.count("word")).first()
    total = total or 0
    frequent = found.where(F.col("word").isNotNull() & (F.col("n") >= max(2, share / 2 * total))).toPandas()
    counted = {bytes(w): n for w, n in zip(frequent["word"], frequent["n"], strict=True)}
    if END not in counted:
        counted[END] = found.where(F.col("word") == F.lit(bytearray(END))).agg(F.sum("n")).first()[0] or 0
    words = [END, *sorted(counted.keys() - {END})]
    counts = np.array([counted[w] for w in words], np.int64)
    normaliser = total + PRIOR * (distinct + 1)

    grams = texts.mapInPandas(_count_grams, "size int, gram long, head long, tail long, n long").groupBy("size", "gram").agg(
        F.min("head").alias("head"), F.min("tail").alias("tail"), F.sum("n").alias("n"))
    grams = keep(grams.where((F.col("size") == 1) | (F.col("n") >= LEAST)), "grams")
    weights = keep(_weigh(grams, normaliser), "weights")

    least = F.when(F.col("size") == 1, share / 2 * total).otherwise(share * total)
    is_end = (F.col("size") == 1) & (F.col("gram") == int(_END_CODE))  # always has a state
    top = weights.where(is_end | (F.col("n") >= F.greatest(F.lit(2.0), least))).drop("weight").toPandas()
    one, two, three = (top[top["size"] == k] for k in (1, 2, 3))
    codes = np.concatenate([[_END_CODE], word_codes(b" ".join(words[1:]).decode("utf-8", "surrogatepass"))]).view(np.int64)
    number = pd.Series(np.arange(len(words)), index=codes)
    word_rest = pd.Series(one["rest"].to_numpy(), index=one["gram"]).reindex(codes).fillna(1.0).to_numpy()
    two = two[two["head"].isin(codes) & two["tail"].isin(codes)]
    two = two.assign(key=number.reindex(two["head"]).to_numpy(np.int64) << _BITS | number.reindex(two["tail"]).to_numpy(np.int64)).sort_values("key")
    key = pd.Series(two["key"].to_numpy(np.int64), index=two["gram"])
    three = three[three["head"].isin(key.index) & three["tail"].isin(key.index)]
    three = three.assign(key=key.reindex(three["head"]).to_numpy(np.int64) << _BITS | key.reindex(three["tail"]).to_numpy(np.int64) & _MASK).sort_values("key")
    pairs, triples = ((g["key"].to_numpy(np.int64), g["n"].to_numpy(np.int64)) for g in (two, three))
    automaton = compile_grams(words, counts, int(total), pairs, triples, (word_rest, two["rest"].to_numpy(float)), normaliser)
    automaton.grams = np.sort(np.concatenate([two["gram"], three["gram"]]).astype(np.int64))
    return automaton, weights.select("gram", "weight").where("weight != 0")


def _others(text: str | None, ids: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """Codes of the words and n-grams of a text that the automaton lacks."""
    words, pairs, triples = gram_codes(text)
    codes = np.concatenate([pairs, triples]).view(np.int64)
    if len(grams):
        codes = codes[grams[np.minimum(np.searchsorted(grams, codes), len(grams) - 1)] != codes]
    return np.concatenate([words[1:][ids < 0].view(np.int64), codes])


def _walk_documents(model):
    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            automaton = model.value
            ids, rare, others = [], [], []
            for text in batch["text"]:
                words = raw_words(text)
                ids.append(_ids(words, automaton.known))
                rare.append(hashes.of([words[i] for i in np.flatnonzero(ids[-1] < 0)]).astype(np.int64))
                others.append(_others(text, ids[-1], automaton.grams))
            if not ids:
                continue
            sums, singles = automaton.walk(ids)
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "learned": batch["learned"], "path": sums, "singles": singles,
                "common": [float(automaton.single[x].sum()) for x in ids], "n_tokens": [len(x) for x in ids],
                "n_common": [int(automaton.counts[x[x >= 0]].astype(bool).sum()) for x in ids], "rare": rare, "others": others,
            })

    return walk


def score(documents: DataFrame, learned: Column, doc_id: str = "doc_id", text: str = "text", share: float = SHARE) -> DataFrame:
    """Score every document with a model of those where ``learned`` holds.

    Returns the id, ``learned``, ``n_tokens``, ``n_known`` (seen in training),
    ``train_tokens``, ``base_score`` (single words alone) and ``score``, both
    log10 probabilities of the whole text.
    """
    spark: SparkSession = documents.sparkSession
    use_small_batches(spark)
    texts = documents.select(F.col(doc_id).alias("doc_id"), F.coalesce(learned, F.lit(False)).alias("learned"), F.col(text).alias("text"))
    automaton, weights = fit(texts.where("learned").select("text"), share)
    walked = texts.mapInPandas(
        _walk_documents(spark.sparkContext.broadcast(automaton)),
        texts.select("doc_id", "learned").schema.add("path", "double").add("singles", "long").add("common", "double").add("n_tokens", "long").add("n_common", "long").add("rare", ArrayType(LongType())).add("others", ArrayType(LongType())))
    folder = new_work_dir(spark, "walked")
    walked.withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    walked = spark.read.parquet(folder)

    same_word = "(partition by word)"
    rare = walked.select("row", "learned", F.explode("rare").alias("word")).selectExpr(
        "row", f"count_if(learned) over {same_word} as n", f"row_number() over (partition by word order by learned desc) = 1 as first")
    parts = rare.groupBy("row").agg(
        F.sum(F.log10(F.col("n") + PRIOR)).alias("rare_sum"), F.count_if(F.col("n") > 0).alias("rare_known"), F.count_if(F.col("first") & (F.col("n") > 0)).alias("new_words"))
    parts_folder = new_work_dir(spark, "rare-words")
    parts.write.parquet(parts_folder)
    parts = spark.read.parquet(parts_folder)

    others = walked.select("row", F.explode("others").alias("gram")).join(weights, "gram").groupBy("row").agg(F.sum("weight").alias("others_sum"))

    distinct = int((automaton.counts > 0).sum()) + (parts.agg(F.sum("new_words")).first()[0] or 0)
    normaliser = float(np.log10(automaton.tokens + PRIOR * (distinct + 1)))
    rare_sum = F.coalesce("rare_sum", F.lit(0.0))
    return walked.drop("others").join(parts, "row", "left").join(others, "row", "left").select(
        F.col("doc_id").alias(doc_id), "learned", "n_tokens",
        (F.col("n_common") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(automaton.tokens).cast("long").alias("train_tokens"),
        (F.col("common") + rare_sum - normaliser * F.col("n_tokens")).alias("base_score"),
        (F.col("path") + rare_sum + F.coalesce("others_sum", F.lit(0.0)) - normaliser * F.col("singles")).alias("score"))
