"""Byte-pair encoding and decoding with a lexicon of the corpus's frequent words.

The pieces that a byte-level tokenizer merges within are found first.  Frequent
pieces, counted over all documents, are compiled with their ids into a
transducer (``lexicon``), which executors map into memory; pieces that it does
not hold are merged by rank.  Either way gives the ids of the tokenizer file,
so the lexicon sets only the speed.

A null text is an empty one and has no ids.  Strings of added tokens in a text
become those tokens, as in the tokenizers library.
"""

from __future__ import annotations

import json
import os
import re
import tempfile
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesdock.llm import lexicon
from salesdock.llm.words import use_small_batches

# The split pattern of byte-level tokenizers.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Unicode white space; it separates what the pattern above can never join.
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_PIECES = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")

LEXICON_WORDS = 50_000
CHUNK_CHARS = 1_000_000


class Merges:
    """Ids by rank merging, and the bytes of each id, from a tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in added}
        made = [spec["model"]["vocab"]["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in spec["model"]["merges"]]
        if made != sorted(made):
            raise ValueError(f"{path}: ids are not in the order of the merges")
        self._encoding = tiktoken.Encoding("merges", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.added = {content: np.array([i], "<u4").tobytes() for content, i in added.items()}
        self.added_pattern = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self.bytes_of: list[bytes] = [b""] * (max([*ranks.values(), *added.values()]) + 1)
        for token, i in [*ranks.items(), *((content.encode(), i) for content, i in added.items())]:
            self.bytes_of[i] = token
        self._lengths = np.array([len(x) for x in self.bytes_of])

    def ids(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece.  Pieces that begin with a blank keep apart in one
        long text, which is merged at once and cut where the pieces end."""
        found = dict.fromkeys(pieces, b"")
        spaced = [p for p in found if len(p) > 1 and p[0] == " " and not p[1].isspace()]
        merged = self._encoding.encode_to_numpy("".join(spaced)).astype("<u4")
        cuts = np.searchsorted(np.cumsum(self._lengths[merged]), np.cumsum([len(p.encode()) for p in spaced])) + 1
        raw, start = merged.tobytes(), 0
        for piece, end in zip(spaced, (cuts * 4).tolist(), strict=True):
            found[piece], start = raw[start:end], end
        for piece in found.keys() - set(spaced):
            found[piece] = np.array(self._encoding.encode_ordinary(piece), "<u4").tobytes()
        return [found[p] for p in pieces]


@lru_cache(maxsize=2)
def _merges(path: str) -> Merges:
    return Merges(path)


@lru_cache(maxsize=2)
def _mapped(name: str) -> lexicon.Lexicon:
    return lexicon.Lexicon(np.memmap(SparkFiles.get(name), np.int32, mode="r"))


def _chunks(texts: Iterator[str | None]) -> Iterator[list[str]]:
    chunk, chars = [], 0
    for text in texts:
        chunk.append(text or "")
        chars += len(chunk[-1])
        if chars > CHUNK_CHARS:
            yield chunk
            chunk, chars = [], 0
    yield chunk


def _pieces(text: str, merges: Merges) -> list[str]:
    if merges.added_pattern is None or not merges.added_pattern.search(text):
        return _PIECES.findall(text)
    parts = merges.added_pattern.split(text)
    return [p for i, part in enumerate(parts) for p in ([part] if i % 2 else _PIECES.findall(part))]


def encode_all(texts: Iterator[str | None], merges: Merges, words: lexicon.Lexicon) -> Iterator[bytes]:
    """Ids of each text as little-endian 32-bit integers."""
    for chunk in _chunks(texts):
        pieces = [_pieces(text, merges) for text in chunk]
        distinct = list(set().union(*pieces))
        ids = dict(zip(distinct, words.ids([p.encode() for p in distinct]), strict=True))
        unseen = [p for p, found in ids.items() if found is None]
        ids.update(zip(unseen, merges.ids(unseen), strict=True))
        ids.update(merges.added)
        for own in pieces:
            yield b"".join(map(ids.__getitem__, own))


def frequent_pieces(texts: DataFrame, limit: int = LEXICON_WORDS) -> list[str]:
    """The most frequent pieces of all texts; each task hands on its own most
    frequent ones, so what is summed is bounded by the number of tasks."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(_PIECES.findall(text or ""))
            if len(counts) > 20 * limit:
                counts = Counter(dict(counts.most_common(4 * limit)))
        yield pd.DataFrame(counts.most_common(limit), columns=["piece", "n"])

    found = texts.mapInPandas(count, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    return [row.piece for row in found.orderBy(F.desc("n"), "piece").limit(limit).collect()]


@dataclass(frozen=True)
class Codec:
    """Column functions that encode texts and decode ids."""

    tokenizer: str
    lexicon_name: str

    def encode(self, text: Column) -> Column:
        path, name = self.tokenizer, self.lexicon_name

        @F.pandas_udf("binary")
        def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in batches:
                found = list(encode_all(iter(batch), _merges(path), _mapped(name)))
                yield pd.Series(found, dtype=object)

        return ids(text)

    def decode(self, ids: Column) -> Column:
        path = self.tokenizer

        @F.pandas_udf("string")
        def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            token = _merges(path).bytes_of.__getitem__
            for batch in batches:
                yield pd.Series([
                    b"".join(map(token, np.frombuffer(raw or b"", "<u4").tolist())).decode("utf-8", "replace") for raw in batch
                ], dtype=object)

        return text(ids)


def prepare(spark: SparkSession, documents: DataFrame, tokenizer: str, text: str = "text") -> Codec:
    """Compile the lexicon of a corpus and hand it to the executors as a file."""
    use_small_batches(spark)
    merges = _merges(tokenizer)
    frequent = [p for p in frequent_pieces(documents.select(F.col(text).alias("text"))) if p not in merges.added]
    flat = lexicon.build((p.encode(), np.frombuffer(i, "<u4").tolist()) for p, i in zip(frequent, merges.ids(frequent), strict=True))
    handle, path = tempfile.mkstemp(prefix="lexicon-", suffix=".bin")
    with os.fdopen(handle, "wb") as file:
        file.write(flat.tobytes())
    spark.sparkContext.addFile(path)
    return Codec(tokenizer, os.path.basename(path))
