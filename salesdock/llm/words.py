"""Shared text helpers: the white space that separates words, and word hashes."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import SparkSession

# Space, tab, line feed, vertical tab, form feed, carriage return: what
# ``bytes.split()`` and the word patterns of the operators separate words at.
WORD_SPACE = r"\x20\x09-\x0D"

MEMO_LIMIT = 400_000


# Rows that Spark hands to a Python task at once: whole texts can be long.
BATCH_ROWS = 2500


def use_small_batches(spark: SparkSession) -> None:
    """Lower the session's rows per Arrow batch where they are more."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= BATCH_ROWS:
        spark.conf.set(name, str(BATCH_ROWS))


def raw_words(text: str | None) -> list[bytes]:
    """The words of a text, as UTF-8, with A-Z lower-cased; none for a null."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


class WordHashes(dict):
    """64-bit hash of each word, remembered up to a bound (then started anew)."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MEMO_LIMIT:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_factors = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def word_codes(text: str | None) -> np.ndarray:
    """A 64-bit code of each word of a text, with A-Z lower-cased.

    A code is a sum over the bytes of a word, each times a factor of its place,
    so the words of a text are coded together."""
    global _factors
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass").lower(), np.uint8)
    if not len(raw):
        return np.zeros(0, np.uint64)
    blank = _BLANK[raw]
    begins = ~blank
    begins[1:] &= blank[:-1]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64)
    at = np.arange(len(raw))
    place = at - np.maximum.accumulate(np.where(begins, at, 0))
    while place.max() >= len(_factors):
        _factors = np.concatenate([_factors, mix(_factors + np.uint64(len(_factors))) | np.uint64(1)])
    parts = (raw + np.uint64(1)) * _factors[place]
    parts[blank] = 0
    return mix(np.add.reduceat(parts, starts))
