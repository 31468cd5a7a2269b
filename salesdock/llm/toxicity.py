"""Toxicity: a bidirectional gated recurrent network with attention pooling.

A word enters the network as a sum of learned inputs: its own and those of its
character sequences, which let the network judge words that it never saw.  Only
words and sequences have inputs that tell toxic texts from others by more than
chance.  Every text is read whole, in windows of ``WINDOW`` words that overlap by
half; in each window attention decides which words count.  The score of a text is
that of its worst window.

Fitting reads at most ``train_rows`` labelled texts, a third of them toxic, chosen
by a hash of their id, and at most ``TRAIN_WINDOWS`` windows of each.  As labels say
nothing of single windows, only the suspicious ones of a toxic text are learned from.

A text without words, or a null one, has a score of 0.  Without labels of both classes
every score is the share of toxic labels (0 without any).  Repeated label rows
count once; a document labelled both ways counts as toxic.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesdock.llm.words import mix, use_small_batches, word_codes

WINDOW = 64
TRAIN_ROWS = 3000
TRAIN_WINDOWS = 6
HIDDEN = 8
INPUT = 8
GRAM_SIZES = (3, 5)
GRAM_BITS = 18
CHANCE_INPUTS = 0.1  # inputs to expect by chance alone
RUN_WORDS, SKETCH = 4, 16  # runs of words stand for a text in the search for copies
LEAST_STEPS = 300  # of the fit, however few texts there are
BLOCK = 1024  # windows that go through the network at once
CHUNK_CHARS = 2_000_000

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


@dataclass(frozen=True)
class Words:
    """Distinct words, and their character sequences as pairs of word and hash."""

    codes: np.ndarray
    owners: np.ndarray
    grams: np.ndarray


def _spelled(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word and hash of each character sequence of the words at ``starts``.  A word
    counts with a mark before and after it."""
    lengths = ends - starts + 2
    begins = np.concatenate(([0], np.cumsum(lengths)))
    word = np.repeat(np.arange(len(starts)), lengths)
    place = np.arange(len(word)) - begins[word]
    wide = raw[np.clip(starts[word] + place - 1, 0, len(raw) - 1)].astype(np.uint32) + np.uint32(1)
    wide[begins[:-1]] = wide[begins[1:] - 1] = 0
    owners, found, left = [], [], begins[word + 1] - np.arange(len(word))
    rolled = np.zeros(len(word), np.uint32)
    for size in range(1, max(GRAM_SIZES) + 1):
        rolled = rolled[: max(len(word) - size + 1, 0)] * np.uint32(0x9E3779B1) + wide[size - 1 :] * np.uint32(0x85EBCA77)
        if size in GRAM_SIZES:
            whole = left[: len(rolled)] >= size
            mixed = rolled[whole]
            found.append((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0xC2B2AE3D) >> np.uint32(32 - GRAM_BITS))
            owners.append(word[: len(rolled)][whole])
    return np.concatenate(owners), np.concatenate(found)


def read_texts(texts: list[str | None]) -> tuple[Words, list[np.ndarray]]:
    """The distinct words of ``texts``, and each text as places among these."""
    raw = np.frombuffer("\n".join(text or "" for text in texts).encode("utf-8", "surrogatepass").lower() + b"\n", np.uint8)
    blank = _SPACE[raw]
    starts = np.flatnonzero(~blank & np.concatenate(([True], blank[:-1])))
    ends = np.flatnonzero(blank & np.concatenate(([False], ~blank[:-1])))
    codes = [word_codes(text) for text in texts]
    distinct, first, places = np.unique(np.concatenate([*codes, np.zeros(0, np.uint64)]), return_index=True, return_inverse=True)
    return Words(distinct, *_spelled(raw, starts[first], ends[first])), np.split(places, np.cumsum([len(x) for x in codes])[:-1])


def windows(n_words: int) -> np.ndarray:
    """Where the windows of a text begin: every half window, until one reaches its end."""
    return np.arange(0, max(n_words - WINDOW // 2, 1), WINDOW // 2)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _sum_rows(rows: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """``values`` summed by row, as ``n`` rows."""
    order = np.argsort(rows, kind="stable")
    first = np.flatnonzero(np.diff(rows[order], prepend=-1))
    out = np.zeros((n, values.shape[1]), np.float32)
    if len(first):
        out[rows[order][first]] = np.add.reduceat(values[order], first)
    return out


@dataclass
class Network:
    """Weights of the network.  Arrays over both directions hold one after the other."""

    vocabulary: np.ndarray  # codes of the words with an input of their own, sorted
    gram_rows: np.ndarray  # input of each hash of a character sequence, or -1
    table: np.ndarray  # inputs of the words, then those of the sequences
    inputs: np.ndarray  # INPUT x (2 x 3 x HIDDEN)
    biases: np.ndarray
    recurrent: np.ndarray  # 2 x HIDDEN x (3 x HIDDEN)
    attention: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def inputs_of(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs of known word and input, and each word's place among the known ones;
        words without any input share the place after the last."""
        at = np.searchsorted(self.vocabulary, words.codes)
        own = np.flatnonzero(np.append(self.vocabulary, 0)[at] == words.codes) if len(self.vocabulary) else np.zeros(0, int)
        own = own[at[own] < len(self.vocabulary)]
        rows = self.gram_rows[words.grams]
        hit = rows >= 0
        pairs = np.concatenate([own, words.owners[hit]]), np.concatenate([at[own], rows[hit]])
        known, word = np.unique(pairs[0], return_inverse=True)
        places = np.full(len(words.codes), len(known))
        places[known] = np.arange(len(known))
        return word, pairs[1], places

    def embed(self, word: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return _sum_rows(word, self.table[rows], int(word.max(initial=-1)) + 1)

    def _pass(self, projected: np.ndarray, places: np.ndarray, way: int, kept: list | None) -> np.ndarray:
        """Hidden states of one direction, as steps x windows x HIDDEN."""
        steps, blank = places.shape[1], len(projected) - 1
        out, state = np.empty((steps, len(places), HIDDEN), np.float32), np.zeros((len(places), HIDDEN), np.float32)
        for t in range(steps) if way == 0 else range(steps - 1, -1, -1):
            x, past = projected[places[:, t]], state @ self.recurrent[way]
            gates = _sigmoid(x[:, : 2 * HIDDEN] + past[:, : 2 * HIDDEN])
            reset, keep = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(x[:, 2 * HIDDEN :] + reset * past[:, 2 * HIDDEN :])
            real = (places[:, t] != blank)[:, None]
            if kept is not None:
                kept.append((t, state, past, reset, keep, new, real))
            state = (new + keep * (state - new)) * real
            out[t] = state
        return out

    def forward(self, embedded: np.ndarray, places: np.ndarray, kept: tuple[list, list] | None = None) -> tuple[np.ndarray, ...]:
        """Log odds of windows.  A place is one in ``embedded``, the next one for a word
        without inputs, or the one after it beyond the end of the text."""
        known = np.vstack([embedded, np.zeros((1, INPUT), np.float32)]) @ self.inputs + self.biases
        projected = np.vstack([known, np.zeros((1, 6 * HIDDEN), np.float32)])
        halves = [
            self._pass(np.ascontiguousarray(projected[:, 3 * HIDDEN * way : 3 * HIDDEN * (way + 1)]), places, way, kept[way] if kept else None)
            for way in (0, 1)]
        seen = halves[0] @ self.attention[:HIDDEN] + halves[1] @ self.attention[HIDDEN:]
        seen = np.where(places.T > len(embedded), np.float32(-1e9), seen)
        weights = np.exp(seen - seen.max(axis=0))
        weights /= weights.sum(axis=0)
        pooled = np.concatenate([np.einsum("tb,tbh->bh", weights, half) for half in halves], axis=1)
        return pooled @ self.output + self.bias[0], pooled, weights, halves

    def gradients(self, embedded: np.ndarray, places: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray], np.ndarray]:
        """Log odds, and gradients of the mean cross entropy by the dense weights and
        by ``embedded``."""
        kept: tuple[list, list] = ([], [])
        odds, pooled, weights, halves = self.forward(embedded, places, kept)
        off = ((_sigmoid(odds) - wanted) / len(wanted)).astype(np.float32)
        by_pool = off[:, None] * self.output
        parts = [by_pool[:, :HIDDEN], by_pool[:, HIDDEN:]]
        by_weight = sum(np.einsum("tbh,bh->tb", half, part) for half, part in zip(halves, parts, strict=True))
        by_seen = weights * (by_weight - (weights * by_weight).sum(axis=0))
        found = {
            "output": pooled.T @ off, "bias": np.array([off.sum()], np.float32), "recurrent": np.zeros_like(self.recurrent),
            "attention": np.concatenate([np.einsum("tb,tbh->h", by_seen, half) for half in halves]), "biases": np.zeros_like(self.biases)}
        by_known = np.zeros((len(embedded), 6 * HIDDEN), np.float32)
        for way in (0, 1):
            own, gates = self.attention[HIDDEN * way : HIDDEN * (way + 1)], slice(3 * HIDDEN * way, 3 * HIDDEN * (way + 1))
            carried, rows, values = np.zeros_like(parts[way]), [], []
            for t, state, past, reset, keep, new, real in reversed(kept[way]):
                by_state = (carried + weights[t][:, None] * parts[way] + by_seen[t][:, None] * own) * real
                by_new = by_state * (1 - keep) * (1 - new * new)
                by_keep = by_state * (state - new) * keep * (1 - keep)
                by_reset = by_new * past[:, 2 * HIDDEN :] * reset * (1 - reset)
                by_past = np.concatenate([by_reset, by_keep, by_new * reset], axis=1)
                found["recurrent"][way] += state.T @ by_past
                carried = by_state * keep + by_past @ self.recurrent[way].T
                by_gates = np.concatenate([by_reset, by_keep, by_new], axis=1)
                found["biases"][gates] += by_gates.sum(axis=0)
                known = np.flatnonzero(places[:, t] < len(embedded))
                rows.append(places[known, t])
                values.append(by_gates[known])
            by_known[:, gates] = _sum_rows(np.concatenate(rows), np.concatenate(values), len(embedded))
        found["inputs"] = embedded.T @ by_known
        return odds, found, by_known @ self.inputs.T

    def odds(self, texts: list[str | None]) -> np.ndarray:
        """Log odds that each text is toxic: those of its worst window."""
        words, texts_ = read_texts(texts)
        word, rows, places = self.inputs_of(words)
        embedded = self.embed(word, rows)
        lengths = np.array([len(own) for own in texts_])
        ends = np.cumsum(lengths)
        starts = [windows(n) for n in lengths.tolist()]
        owner = np.repeat(np.arange(len(texts)), [len(x) for x in starts])
        begins = np.concatenate(starts) + (ends - lengths)[owner]
        row = np.append(places[np.concatenate(texts_)], len(embedded) + 1)
        worst = np.full(len(texts), -np.inf)
        for at in range(0, len(begins), BLOCK):
            index, own = begins[at : at + BLOCK, None] + np.arange(WINDOW), owner[at : at + BLOCK]
            block = row[np.where(index < ends[own][:, None], index, len(row) - 1)]
            np.maximum.at(worst, own, self.forward(embedded, block)[0])
        return np.where(lengths > 0, worst, -np.inf)


def _telling(rows: np.ndarray, owners: np.ndarray, toxic: np.ndarray, n: int) -> np.ndarray:
    """Of ``n`` rows, paired with the texts that have them, the log ratio of the share
    of toxic texts with the row to that of others; 0 where chance could explain it."""
    pairs = np.unique(owners * n + rows)
    has, label = pairs % n, toxic[pairs // n]
    hits, total = np.bincount(has[label], minlength=n), np.bincount(has, minlength=n)
    usual, share = label.mean(), hits / np.maximum(total, 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        surprise = total * (np.where(share > 0, share * np.log(share / usual), 0) + np.where(share < 1, (1 - share) * np.log((1 - share) / (1 - usual)), 0))
    ratio = np.log((hits + 0.5) / (toxic.sum() + 1)) - np.log((total - hits + 0.5) / ((~toxic).sum() + 1))
    return np.where(surprise > np.log(max((total > 0).sum(), 1) / CHANCE_INPUTS), ratio, 0)


def _copies(found: list[np.ndarray], owners: np.ndarray, codes: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` texts share at least half of their ``SKETCH`` least hashed runs
    of words with one text before them.  Learned from, copies would make every word that
    they hold look telling."""
    runs: list[list[np.ndarray]] = [[] for _ in range(n)]
    for owner, own in zip(owners, found, strict=True):
        run = codes[own]
        for size in range(1, min(RUN_WORDS, len(own))):
            run = mix(run[:-1]) + codes[own[size:]]
        runs[owner].append(mix(run))
    holder: dict[int, int] = {}
    copies = np.zeros(n, bool)
    for text, own in enumerate(runs):
        sketch = np.unique(np.concatenate(own))[:SKETCH].tolist()
        earlier = Counter(holder[x] for x in sketch if x in holder)
        copies[text] = bool(earlier) and 2 * earlier.most_common(1)[0][1] >= len(sketch)
        if not copies[text]:
            holder |= dict.fromkeys(sketch, text)
    return copies


def _new_network(vocabulary: np.ndarray, word_ratios: np.ndarray, gram_ratios: np.ndarray, rng: np.random.Generator) -> Network:
    """A network for the words and sequences whose log ratio isn't 0.  The first
    dimension of their inputs begins as that ratio, the others at random."""
    rows, own = np.full(len(gram_ratios), -1), np.flatnonzero(word_ratios)
    telling = np.flatnonzero(gram_ratios)
    rows[telling] = len(own) + np.arange(len(telling))
    table = rng.normal(0, 0.1, (len(own) + len(telling), INPUT)).astype(np.float32)
    table[:, 0] = np.concatenate([word_ratios[own], gram_ratios[telling]]) / 4

    def spread(*shape: int) -> np.ndarray:
        return rng.normal(0, 1 / np.sqrt(shape[-2]), shape).astype(np.float32)

    return Network(
        vocabulary[own], rows, table, spread(INPUT, 6 * HIDDEN), np.zeros(6 * HIDDEN, np.float32),
        spread(2, HIDDEN, 3 * HIDDEN), spread(2 * HIDDEN, 1)[:, 0], spread(2 * HIDDEN, 1)[:, 0], np.zeros(1, np.float32))


def fit_texts(texts: list[str], owners: np.ndarray, toxic: np.ndarray, share: float | None = None, passes: int = 3, rate: float = 0.01, batch: int = 128) -> Network | float:
    """Fit on windows with the text that each is from, and a label by text.  ``share``
    is that of toxic texts where the network will judge, if not that of ``toxic``."""
    if not len(toxic) or toxic.all() or not toxic.any():
        return float(toxic.mean()) if len(toxic) else 0.0
    usual = toxic.mean() if share is None else share
    shift = np.log(usual / (1 - usual)) - np.log(toxic.mean() / (1 - toxic.mean()))
    rng = np.random.default_rng(3)
    words, found = read_texts(texts)
    original = ~_copies(found, owners, words.codes, len(toxic))[owners]
    lengths, held = np.array([len(own) for own in found]), np.concatenate(found)
    counted = np.repeat(original, lengths)
    word, text = held[counted], np.repeat(owners, lengths)[counted]
    order = np.argsort(words.owners, kind="stable")
    first = np.searchsorted(words.owners[order], np.arange(len(words.codes) + 1))
    sizes = np.diff(first)[word]
    each = order[np.repeat(first[word] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
    net = _new_network(
        words.codes, _telling(word, text, toxic, len(words.codes)),
        _telling(words.grams[each].astype(int), np.repeat(text, sizes), toxic, 1 << GRAM_BITS), rng)

    word, rows, places = net.inputs_of(words)
    inside = np.arange(WINDOW) < lengths[:, None]
    blocks = np.full((len(texts), WINDOW), int(word.max(initial=-1)) + 2)
    blocks[inside] = places[held]
    wanted = toxic[owners].astype(np.float32)
    # At first a window is suspicious if one of its words has a log ratio above 0.
    odds = np.append(net.embed(word, rows)[:, 0], [0, -1])[blocks].max(axis=1)
    passes, memory, step = max(passes, -(-LEAST_STEPS * batch // len(texts))), {}, 0
    for turn in range(passes):
        for at in range(0, len(texts), BLOCK) if turn else ():
            odds[at : at + BLOCK] = net.forward(net.embed(word, rows), blocks[at : at + BLOCK])[0]
        worst = np.full(len(toxic), -np.inf)
        np.maximum.at(worst, owners, odds)
        use = original & ((wanted == 0) | (odds > 0) | (odds == worst[owners]))
        chosen = rng.permutation(np.flatnonzero(use))
        for at in range(0, len(chosen), batch):
            picked, step = chosen[at : at + batch], step + 1
            _, gradients, by_word = net.gradients(net.embed(word, rows), blocks[picked], wanted[picked])
            _descend(net, gradients | {"table": _sum_rows(rows, by_word[word], len(net.table))}, memory, step, rate * (1 - turn / passes))
    net.bias += np.float32(shift)
    return net


def _descend(net: Network, gradients: dict[str, np.ndarray], memory: dict, step: int, rate: float) -> None:
    """One step of Adam."""
    for name, gradient in gradients.items():
        weights = getattr(net, name)
        first, second = memory.setdefault(name, (np.zeros_like(weights), np.zeros_like(weights)))
        first += 0.1 * (gradient - first)
        second += 0.01 * (gradient * gradient - second)
        weights -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-6)


def _windows_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """At most ``TRAIN_WINDOWS`` windows of each text, spread over all of it."""
    for batch in batches:
        rows = []
        for key, toxic, text in zip(batch["labelled_id"], batch["toxic"], batch["text"], strict=True):
            words = (text or "").encode("utf-8", "surrogatepass").split()
            starts = windows(len(words))
            for i in np.unique(np.linspace(0, len(starts) - 1, min(len(starts), TRAIN_WINDOWS)).astype(int)):
                rows.append((key, toxic, b" ".join(words[starts[i] : starts[i] + WINDOW]).decode("utf-8", "surrogatepass")))
        yield pd.DataFrame(rows, columns=["labelled_id", "toxic", "text"])


def fit(documents: DataFrame, labels: DataFrame, train_rows: int = TRAIN_ROWS) -> Network | float:
    """Fit on ``documents`` (doc_id, text) with ``labels`` (doc_id, toxic)."""
    use_small_batches(documents.sparkSession)
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = (F.xxhash64("doc_id"), "doc_id")
    some, others = (known.where(F.col("toxic") == label).orderBy(*order) for label in (1, 0))
    picked = some.limit(train_rows // 3).union(others.limit(train_rows - train_rows // 3)).select(F.col("doc_id").alias("labelled_id"), "toxic")
    # At most train_rows ids: small enough to broadcast whatever the input.
    texts = documents.select("doc_id", "text").join(F.broadcast(picked), F.col("doc_id") == F.col("labelled_id"))
    found = texts.select(F.col("labelled_id").cast("string").alias("labelled_id"), "toxic", "text").mapInPandas(
        _windows_of, "labelled_id string, toxic int, text string").toPandas().sort_values(["labelled_id", "text"])
    share = known.agg(F.avg("toxic")).first()[0]
    _, first, owners = np.unique(found["labelled_id"].to_numpy(str), return_index=True, return_inverse=True)
    return fit_texts(found["text"].tolist(), owners, found["toxic"].to_numpy()[first] == 1, share)


def _chunks(texts: pd.Series) -> Iterator[list[str | None]]:
    chunk, chars = [], 0
    for text in texts:
        if chunk and chars + len(text or "") > CHUNK_CHARS:
            yield chunk
            chunk, chars = [], 0
        chunk.append(text)
        chars += len(text or "")
    if chunk:
        yield chunk


def score(model: Network | float, text: Column) -> Column:
    """Probability that a text is toxic, from 0 to 1; never null."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def probability(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        net = shared.value
        for batch in batches:
            if isinstance(net, float):
                yield pd.Series(np.full(len(batch), net))
                continue
            odds = [net.odds(chunk) for chunk in _chunks(batch)]
            yield pd.Series(_sigmoid(np.concatenate([*odds, np.zeros(0)]).astype(np.float64)))

    return probability(text)
