"""Alignment of the tokens that two tokenizers make of the same texts.

Both tokenizers cut the bytes of a text; where both cut at once, a group of tokens
ends.  Two tokens are linked if they share a group.  Over a corpus, the number of
texts that link a pair of ids tells which ids of the two vocabularies correspond.

The texts of a batch are merged in lockstep: one vector holds a pair of pointers
for each text, every step moves the pointers whose tokens end first and hands on
the links of the groups that it closes, and texts that are through leave the
vector.  Long texts take several places, cut where both tokenizers begin anew.

``align`` gives what belongs to each text; ``correspondence`` counts pairs over all of
them, and ``support`` rates each text's links by these counts.

A null or empty text has no tokens, and neither has one that a tokenizer can't give
back byte by byte.  Repeated rows count as texts of their own.  An empty
table gives an empty result, and columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesdock.llm.byte_pairs import Merges
from salesdock.llm.words import use_small_batches
from salesdock.operators.keyed import join_parents

# Unicode white space, as the byte-level tokenizer sees it.
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
# A unit begins at a blank that follows something else: there both tokenizers begin anew.
_UNITS = re.compile(f" [{_SPACE}]*[^{_SPACE}]*(?:(?! )[{_SPACE}]+[^{_SPACE}]*)*")
STRETCH = 512  # bytes that a place in the vector holds, a last unit apart
LARGE_GROUP = 1024  # links of a group that are counted by id instead of one by one
CHUNK_CHARS = 3_000_000
# Rows of the table of pairs that are sent to every task; beyond, texts are sent to the pairs.
BROADCAST_PAIRS = 2_000_000


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


@dataclass
class Tokens:
    """The tokens of some texts in a row: ids, and where in the bytes of all texts
    together tokens, units and texts end."""

    a: np.ndarray
    b: np.ndarray
    a_cuts: np.ndarray
    b_cuts: np.ndarray
    units: np.ndarray
    texts: np.ndarray


class Tokenizers:
    """The byte-level tokenizer A, which reads a text with a blank before it, and the
    piece tokenizer B, which puts one there itself."""

    def __init__(self, a_file: str, b_file: str):
        self.a = Merges(a_file)
        self.b = sentencepiece.SentencePieceProcessor(model_file=b_file)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any("▁" in piece.lstrip("▁") for piece in pieces):
            raise ValueError("tokenizer B has pieces that go on beyond a blank")
        self.b_bytes = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode() for i, piece in enumerate(pieces)]
        self.blank = [self.b.piece_to_id("▁")]
        self.a_lengths, self.b_lengths = (np.array([len(x) for x in table]) for table in (self.a.bytes_of, self.b_bytes))
        self.digits = _digits(max(len(self.a.bytes_of), len(pieces)))

    def encode(self, texts: list[str | None]) -> Tokens:
        spaced = [" " + text if text else "" for text in texts]
        units = [_UNITS.findall(text) for text in spaced]
        distinct = list(set().union(*units))
        found = [ids or self.blank for ids in self.b.encode([unit[1:] for unit in distinct], num_threads=1)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter(chain.from_iterable(found), np.int64, sizes.sum())
        starts, lengths = np.cumsum(sizes) - sizes, np.array([len(unit.encode()) for unit in distinct], np.int64)
        unlike = np.zeros(len(distinct), bool)
        if b"".join(map(self.b_bytes.__getitem__, flat.tolist())) != "".join(distinct).encode():
            unlike[:] = [b"".join(map(self.b_bytes.__getitem__, ids)) != unit.encode() for ids, unit in zip(found, distinct, strict=True)]

        place, a, own, ends = dict(zip(distinct, range(len(distinct)), strict=True)), [], [], []
        for text, parts in zip(spaced, units, strict=True):
            places = np.fromiter(map(place.__getitem__, parts), np.int64, len(parts))
            ids = np.frombuffer(self.a.ids([text])[0] if text else b"", "<u4")
            length = lengths[places].sum()
            if unlike[places].any() or self.a_lengths[ids].sum() != length:
                ids, places, length = ids[:0], places[:0], 0
            a.append(ids)
            own.append(places)
            ends.append(length)
        a, own = np.concatenate([*a, np.zeros(0, "<u4")]).astype(np.int64), np.concatenate([*own, np.zeros(0, np.int64)])
        b = flat[_spread(starts[own], sizes[own])]
        return Tokens(a, b, np.cumsum(self.a_lengths[a]), np.cumsum(self.b_lengths[b]), np.cumsum(lengths[own]), np.cumsum(ends, dtype=np.int64))


def _digits(n: int) -> np.ndarray:
    """Decimal digits of the numbers below ``n``, right-aligned after zero bytes, and a
    place for what follows them."""
    width = len(str(n))
    values = np.arange(n)[:, None] // 10 ** np.arange(width - 1, -1, -1)
    digits = (values % 10 + 48).astype(np.uint8)
    digits[(values == 0) & (np.arange(width) < width - 1)] = 0
    return np.hstack([digits, np.zeros((n, 1), np.uint8)])


@dataclass
class Merged:
    """Groups, by the text and the tokens that they end before, and links, by the text,
    the ids and how often they occur."""

    groups: np.ndarray  # text, end in A, end in B
    links: np.ndarray  # text, id by A, id by B, times


def merge(tokens: Tokens) -> Merged:
    """Merge the tokens of all texts in lockstep."""
    ends = tokens.units[np.flatnonzero(np.diff(tokens.units // STRETCH, append=-1))]
    ends = np.union1d(ends, tokens.texts[tokens.texts > 0])
    begins = np.concatenate(([0], ends))[:-1]
    text = np.searchsorted(tokens.texts, begins, side="right")
    a_first, a_last = (np.searchsorted(tokens.a_cuts, cuts, side="right") for cuts in (begins, ends))
    b_first = np.searchsorted(tokens.b_cuts, begins, side="right")
    # Pointers, first tokens of the open group, end of the stretch, text.
    state, groups, links = np.stack([a_first, b_first, a_first, b_first, a_last, text]), [], []
    while state.shape[1]:
        a_end, b_end = tokens.a_cuts[state[0]], tokens.b_cuts[state[1]]
        state[0] += a_end <= b_end
        state[1] += b_end <= a_end
        closed = np.flatnonzero(a_end == b_end)
        if len(closed):
            a_next, b_next, a_open, b_open, _, own = state[:, closed]
            groups.append(np.stack([own, a_next, b_next]))
            links.append(_links(tokens, own, a_open, a_next, b_open, b_next))
            state[2:4, closed] = a_next, b_next
            through = state[0] >= state[4]
            if through.any():
                state = state[:, ~through]
    found = np.concatenate([*groups, np.zeros((3, 0), np.int64)], axis=1)
    return Merged(found[:, np.argsort(found[1])], np.concatenate([*links, np.zeros((4, 0), np.int64)], axis=1))


def _links(tokens: Tokens, text: np.ndarray, a_first: np.ndarray, a_next: np.ndarray, b_first: np.ndarray, b_next: np.ndarray) -> np.ndarray:
    """All pairs of ids within groups: text, id by A, id by B, and how many times."""
    wide = b_next - b_first
    sizes = (a_next - a_first) * wide
    if sizes.max() == 1:
        return np.stack([text, tokens.a[a_first], tokens.b[b_first], sizes])
    parts = []
    for i in np.flatnonzero(sizes > LARGE_GROUP).tolist():
        (a_ids, a_times), (b_ids, b_times) = (
            np.unique(ids, return_counts=True) for ids in (tokens.a[a_first[i] : a_next[i]], tokens.b[b_first[i] : b_next[i]]))
        n = len(a_ids) * len(b_ids)
        parts.append(np.stack([np.full(n, text[i]), np.repeat(a_ids, len(b_ids)), np.tile(b_ids, len(a_ids)), np.outer(a_times, b_times).ravel()]))
    sizes[sizes > LARGE_GROUP] = 0
    group = np.repeat(np.arange(len(sizes)), sizes)
    row, column = np.divmod(_spread(np.zeros(len(sizes), np.int64), sizes), wide[group])
    parts.append(np.stack([text[group], tokens.a[a_first[group] + row], tokens.b[b_first[group] + column], np.ones(len(group), np.int64)]))
    return np.concatenate(parts, axis=1)


def _written(tokens: Tokens, groups: np.ndarray, digits: np.ndarray, n_texts: int) -> list[str]:
    """The groups of each text as ``a1,a2|b1;a3|b2,b3``."""
    text, a_end, b_end = groups
    a_size, b_size = np.diff(a_end, prepend=0), np.diff(b_end, prepend=0)
    rows = np.empty((len(tokens.a) + len(tokens.b), digits.shape[1]), np.uint8)
    a_place = np.arange(len(tokens.a)) + np.repeat(b_end - b_size, a_size)
    b_place = np.arange(len(tokens.b)) + np.repeat(a_end, b_size)
    rows[a_place], rows[b_place] = digits[tokens.a], digits[tokens.b]
    rows[:, -1] = ord(",")
    rows[a_place[a_end - 1], -1] = ord("|")
    rows[b_place[b_end - 1], -1] = ord(";")
    shown = rows != 0
    raw, ends = rows[shown].tobytes().decode(), np.cumsum(shown.sum(axis=1))
    last = np.searchsorted(text, np.arange(n_texts), side="right")
    cuts = np.where(last > 0, ends[b_place[b_end - 1]][np.maximum(last, 1) - 1] if len(text) else 0, 0).tolist()
    return [raw[begin : max(end - 1, begin)] for begin, end in zip([0, *cuts], cuts)]


def align_texts(texts: list[str | None], tokenizers: Tokenizers) -> pd.DataFrame:
    """A row for each text, as ``align`` describes."""
    tokens = tokenizers.encode(texts)
    merged, n = merge(tokens), len(texts)
    text, a, b, times = merged.links
    order = np.lexsort((a << 32 | b, text)) if len(text) else text
    pair, owner, times_ = (a << 32 | b)[order], text[order], times[order]
    first = np.flatnonzero((np.diff(pair, prepend=-1) != 0) | (np.diff(owner, prepend=-1) != 0))
    summed = np.add.reduceat(times_, first) if len(first) else times_
    cuts = np.searchsorted(owner[first], np.arange(1, n))
    ends = [np.searchsorted(cuts_, tokens.texts, side="right") for cuts_ in (tokens.a_cuts, tokens.b_cuts)]
    return pd.DataFrame({
        "n_a": np.diff(ends[0], prepend=0), "n_b": np.diff(ends[1], prepend=0),
        "n_groups": np.bincount(merged.groups[0], minlength=n), "n_links": np.bincount(text, times, minlength=n).astype(np.int64),
        "groups": _written(tokens, merged.groups, tokenizers.digits, n),
        "pairs": np.split(pair[first], cuts), "times": np.split(summed, cuts)})


@lru_cache(maxsize=1)
def _tokenizers(a_file: str, b_file: str) -> Tokenizers:
    return Tokenizers(a_file, b_file)


def align(documents: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """Align the tokens of every text of ``documents`` (doc_id, text) by the tokenizer
    files ``a_file`` (byte-level) and ``b_file`` (pieces).

    Returns doc_id, the numbers of tokens, groups and links, the groups written as
    ``a1,a2|b1;a3|b2,b3``, and the distinct linked ``pairs`` (id by A times 2 ** 32 plus
    id by B) with the ``times`` that each is linked."""
    use_small_batches(documents.sparkSession)
    key = documents.schema["doc_id"].dataType

    def align_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizers = _tokenizers(a_file, b_file)
        for batch in batches:
            begin, chars = 0, 0
            for end, text in enumerate(batch["text"], 1):
                chars += len(text or "")
                if chars > CHUNK_CHARS or end == len(batch):
                    found = align_texts(batch["text"].iloc[begin:end].tolist(), tokenizers)
                    found.insert(0, "key", batch["key"].iloc[begin:end].to_numpy())
                    yield found
                    begin, chars = end, 0

    rows = documents.select(F.col("doc_id").cast("string").alias("key"), "text")
    found = rows.mapInPandas(
        align_all, "key string, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<long>")
    return found.withColumn("key", F.col("key").cast(key)).withColumnRenamed("key", "doc_id")


def correspondence(aligned: DataFrame) -> DataFrame:
    """Every linked pair, the number of texts that link it, and whether no other pair
    of its id by A is linked in more."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("texts"))
    most = counts.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("texts").alias("most"))
    return counts.join(most, F.shiftright("pair", 32) == F.col("a")).select("pair", "texts", (F.col("texts") == F.col("most")).alias("best"))


def support(aligned: DataFrame, pairs: DataFrame) -> DataFrame:
    """``aligned`` with two more columns: the links whose pair is the best one of its id
    by A, and the sum over all links of the texts that link their pair.  Both tables
    must be stored, as they are read more than once."""
    rows = aligned.withColumn("row", F.monotonically_increasing_id())
    links = rows.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    if pairs.count() <= BROADCAST_PAIRS:
        rated = links.join(F.broadcast(pairs), "pair")
    else:
        rated = join_parents(links, pairs, "pair")
    sums = rated.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("texts")).alias("count_sum"))
    return rows.join(sums, "row", "left").drop("row").fillna(0, ["n_best", "count_sum"])
