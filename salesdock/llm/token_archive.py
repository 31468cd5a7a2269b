"""Token archives: documents as token ids in independently compressed frames.

An archive is a set of files that hold documents in ascending id order.  A file
is a series of zstandard frames, one for each document, then a skippable frame
with the document ids, then a skippable frame with the seek table: compressed
size, plain size and checksum (low half of XXH64) of every document frame, in
the public seekable zstandard layout.  A reader finds a document by the table
and decompresses that frame alone.

Tasks write each file under a name of its own and report it when done; only
reported files belong to the archive, so a repeated or lost task leaves no
wrong data.  A null text is an empty document, holding the end id alone.
Documents without an id come first; equal ids keep a row each.
"""

from __future__ import annotations

import json
import re
import struct
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow.fs as pafs
import regex
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesdock.llm.words import use_small_batches

SKIPPABLE, IDS_MAGIC, TABLE_MAGIC = 0x184D2A50, 0x184D2A51, 0x184D2A5E
FOOTER_MAGIC = 0x8F92EAB1
LEVEL = 3
MEMO_LIMIT = 1_000_000
CHUNK_CHARS = 2_000_000


# Words that lower-casing and the split pattern treat alike here and in the
# library: printable Latin letters and signs, tabs and line feeds.
_PLAIN = re.compile("[\\t\\n!-~\\xa1-\\u012f]+")


class WordEncoder(dict):
    """Ids of words, as little-endian 32-bit integers, by the tokenizers library.

    For tokenizers that drop white space and never join words across it.  Where
    the file lower-cases and splits by one pattern, plain words are split here
    and only their distinct parts go to the library's model."""

    def __init__(self, path: str):
        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        steps = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
        splits = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
        plain = steps == ["NFC", "Replace", "Lowercase"] and [s["type"] for s in splits] == ["Split", "ByteLevel"] and splits[0]["invert"]
        self._pattern = regex.compile(splits[0]["pattern"]["Regex"]) if plain else None
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        self._letters = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in printable)}

    def _part(self, part: str) -> bytes:
        found = self.get(part)
        if found is None:
            letters = part if part.isascii() else part.encode().decode("latin-1").translate(self._letters)
            found = self[part] = np.array([t.id for t in self._tokenizer.model.tokenize(letters)], "<u4").tobytes()
        return found

    def learn(self, words: set[str]) -> None:
        """Hold the ids of all these words."""
        if len(self) > MEMO_LIMIT:
            self.clear()
        others = []
        for word in words - self.keys():
            if self._pattern and _PLAIN.fullmatch(word) and "<|" not in word:
                self[word] = b"".join([self._part(p) for p in self._pattern.findall(word.lower())])
            else:
                others.append(word)
        for word, found in zip(others, self._tokenizer.encode_batch_fast(others, add_special_tokens=False), strict=True):
            self[word] = np.array(found.ids, "<u4").tobytes()


_encoder = lru_cache(maxsize=2)(WordEncoder)


def encode_texts(path: str, texts: Iterable[str]) -> Iterator[bytes]:
    """Ids of each text as little-endian 32-bit integers: those of its words."""
    words_to_ids = _encoder(path)

    def encoded(chunk: list[list[str]]) -> Iterator[bytes]:
        words_to_ids.learn(set().union(*chunk))
        for words in chunk:
            yield b"".join(map(words_to_ids.__getitem__, words))

    chunk, chars = [], 0
    for text in texts:
        chunk.append(text.split(" "))
        chars += len(text)
        if chars > CHUNK_CHARS:
            yield from encoded(chunk)
            chunk, chars = [], 0
    yield from encoded(chunk)


def _filesystem(path: str) -> tuple[pafs.FileSystem, str]:
    if path.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return pafs.FileSystem.from_uri(path)


def _skippable(magic: int, content: bytes) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


def write_file(path: str, documents: Iterable[tuple[int | None, bytes]], wide: bool) -> tuple[int, int]:
    """Write (id, 32-bit token ids) pairs; ``wide`` keeps 32 bits for each token,
    else 16.  Returns the numbers of documents and tokens."""
    compressor = zstandard.ZstdCompressor(level=LEVEL, write_checksum=True)
    table, keys, tokens = [], [], 0
    system, name = _filesystem(path)
    with system.open_output_stream(name, compression=None) as out:
        for key, ids in documents:
            plain = ids if wide else np.frombuffer(ids, "<u4").astype("<u2").tobytes()
            frame = compressor.compress(plain)
            out.write(frame)
            table.append(struct.pack("<III", len(frame), len(plain), xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF))
            keys.append(key)
            tokens += len(ids) // 4
        known = np.array([k is not None for k in keys], np.uint8)
        content = struct.pack("<BI", 4 if wide else 2, len(keys)) + known.tobytes() + np.array([k or 0 for k in keys], "<i8").tobytes()
        packed = zstandard.ZstdCompressor().compress(content)
        out.write(_skippable(IDS_MAGIC, packed))
        table.append(struct.pack("<III", len(packed) + 8, 0, 0))
        out.write(_skippable(TABLE_MAGIC, b"".join(table) + struct.pack("<IBI", len(table), 0x80, FOOTER_MAGIC)))
    return len(keys), tokens


class TokenFile:
    """One archive file, open for reading single documents."""

    def __init__(self, path: str):
        system, name = _filesystem(path)
        self._file = system.open_input_file(name)
        size = self._file.size()
        frames, _, magic = struct.unpack("<IBI", self._file.read_at(9, size - 9))
        if magic != FOOTER_MAGIC:
            raise ValueError(f"{path} has no seek table")
        table = np.frombuffer(self._file.read_at(12 * frames, size - 9 - 12 * frames), "<u4").reshape(frames, 3)
        self._sizes, self._checks = table[:-1, 0].astype(np.int64), table[:-1, 2]
        self._starts = np.concatenate(([0], np.cumsum(self._sizes)))
        content = zstandard.ZstdDecompressor().decompress(self._file.read_at(int(table[-1, 0]) - 8, int(self._starts[-1]) + 8))
        width, count = struct.unpack_from("<BI", content)
        self._type = f"<u{width}"
        known = np.frombuffer(content, np.uint8, count, 5)
        keys = np.frombuffer(content, "<i8", count, 5 + count)
        self.doc_ids = [int(k) if ok else None for k, ok in zip(keys, known, strict=True)]

    def __len__(self) -> int:
        return len(self.doc_ids)

    def tokens(self, at: int) -> np.ndarray:
        """Token ids of the document at a place; reads and decompresses it alone."""
        plain = zstandard.ZstdDecompressor().decompress(self._file.read_at(int(self._sizes[at]), int(self._starts[at])))
        if xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF != self._checks[at]:
            raise ValueError(f"document {self.doc_ids[at]} is damaged")
        return np.frombuffer(plain, self._type)


@dataclass(frozen=True)
class Archive:
    """The files of an archive in document order: path, documents, tokens of each."""

    files: list[tuple[str, int, int]]

    def read(self, spark: SparkSession) -> DataFrame:
        """Every document: ``doc_id``, ``start`` (tokens before it in the whole
        archive) and ``ids`` (little-endian 32-bit integers)."""
        starts = accumulate((tokens for _, _, tokens in self.files), initial=0)
        rows = [(path, start) for (path, _, _), start in zip(self.files, starts, strict=False)]
        files = spark.createDataFrame(rows, "path string, start long")
        return files.repartition(max(1, len(rows)), "path").mapInPandas(_read_files, "doc_id long, start long, ids binary")


def _read_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, start in zip(batch["path"], batch["start"], strict=True):
            file = TokenFile(path)
            for at in range(0, len(file), 1000):
                ids = [file.tokens(i) for i in range(at, min(at + 1000, len(file)))]
                ends = start + np.cumsum([len(x) for x in ids])
                yield pd.DataFrame({
                    "doc_id": pd.array(file.doc_ids[at : at + 1000], "Int64"), "start": ends - [len(x) for x in ids],
                    "ids": [x.astype("<u4").tobytes() for x in ids],
                })
                start = int(ends[-1])


def write(documents: DataFrame, folder: str, tokenizer: str, end_id: int, doc_id: Column | str = "doc_id", text: Column | str = "text") -> Archive:
    """Encode every text with the tokenizer file, append ``end_id`` and write the
    archive below ``folder``, which all executors must reach."""
    use_small_batches(documents.sparkSession)
    end, wide = np.array([end_id], "<u4").tobytes(), max(end_id + 1, Tokenizer.from_file(tokenizer).get_vocab_size()) > 1 << 16

    def write_part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = TaskContext.get().partitionId()
        path = f"{folder}/{part:06d}-{uuid.uuid4().hex}.tokens.zst"

        def encoded() -> Iterator[tuple[int | None, bytes]]:
            for batch in batches:
                keys = [None if pd.isna(k) else int(k) for k in batch["doc_id"]]
                yield from zip(keys, (ids + end for ids in encode_texts(tokenizer, batch["text"])), strict=True)

        rows = encoded()
        first = next(rows, None)
        if first is not None:
            counts = write_file(path, (row for part_rows in ([first], rows) for row in part_rows), wide)
            yield pd.DataFrame([(part, path, *counts)], columns=["part", "path", "documents", "tokens"])

    system, name = _filesystem(folder)
    system.create_dir(name, recursive=True)
    as_column = lambda c: F.col(c) if isinstance(c, str) else c
    ordered = documents.select(as_column(doc_id).cast("long").alias("doc_id"), F.coalesce(as_column(text), F.lit("")).alias("text"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    done = ordered.mapInPandas(write_part, "part int, path string, documents long, tokens long").collect()  # a row for each file
    return Archive([(r.path, r.documents, r.tokens) for r in sorted(done)])
