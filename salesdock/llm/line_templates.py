"""Removal of recurring lines by a tree of line templates.

A line goes down a tree of fixed depth: by its number of tokens, then by its
leading tokens.  What follows is generalised there: tokens with digits are
variable, and so is any one quarter of the remaining line, so lines that differ
in one field (a name, a place) fall under one template.  A template keeps at least
``CONSTANT_WORDS`` words, so rows of numbers are compared as they are.

A template recurs when it is found in two documents that are not copies of each
other.  Exact and near copies form classes (``similar_sets``), and a template that
stays within one class does not recur.  The class of the document with the smallest
id keeps its lines, so that its members remain copies; all others lose theirs.

Lines under ``min_tokens`` tokens stay.  A null text stays null.  Documents
without an id never keep a recurring line.  Equal rows are treated alike.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesdock.llm import similar_sets
from salesdock.llm.words import use_small_batches
from salesdock.session import new_work_dir

LEADING_TOKENS = 2
FIELDS = 4
MIN_TOKENS = 3
GENERAL_TOKENS = 8  # shorter lines vary in tokens with digits only
CONSTANT_WORDS = 3
TEXTS_AT_ONCE = 500
COPY_SHINGLE_WORDS, COPY_THRESHOLD = 5, 80  # what near copies of a document are
_DIGIT = re.compile(rb"[0-9]")
_LETTER = re.compile(r"[^\W\d_]")


def _words(tokens: list[bytes]) -> int:
    """How many of the tokens are constant and hold a letter."""
    return sum(t != b"\0" and bool(_LETTER.search(t.decode("utf-8", "replace"))) for t in tokens)


def template_keys(line: bytes, min_tokens: int) -> list[int]:
    """Keys of the line's templates: as it is, then with each field left open."""
    tokens = line.split()
    count = len(tokens)
    if count < min_tokens:
        return []
    words = count
    if _DIGIT.search(line):
        general = [b"\0" if _DIGIT.search(t) else t for t in tokens]
        words = _words(general)
        if words >= CONSTANT_WORDS:
            tokens = general
    leaf = b"%d " % count + b" ".join(tokens[:LEADING_TOKENS])
    rest = tokens[LEADING_TOKENS:]
    keys = [xxhash.xxh3_64_intdigest(b"%b\n%b" % (leaf, b" ".join(rest)))]
    if count >= GENERAL_TOKENS and words >= CONSTANT_WORDS:
        cuts = [len(rest) * i // FIELDS for i in range(FIELDS + 1)]
        fields = [b" ".join(rest[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]
        for i in range(FIELDS):
            if words < count and words - _words(rest[cuts[i] : cuts[i + 1]]) < CONSTANT_WORDS:
                continue
            keys.append(xxhash.xxh3_64_intdigest(b"%b\n%d\n%b" % (leaf, i, b"\n".join(fields[:i] + fields[i + 1 :]))))
    return [k - (1 << 63) for k in keys]


def _lines(min_tokens: int):
    def lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                keys, rows, lines = array("q"), array("q"), array("i")
                part = batch.iloc[start : start + TEXTS_AT_ONCE]
                for row, text in zip(part["row"], part["text"], strict=True):
                    for at, line in enumerate(text.encode("utf-8", "surrogatepass").split(b"\n")):
                        found = template_keys(line, min_tokens)
                        keys.extend(found)
                        rows.extend([row] * len(found))
                        lines.extend([at] * len(found))
                yield pd.DataFrame({"key": np.asarray(keys), "row": np.asarray(rows), "line": np.asarray(lines)})

    return lines


def shared_lines(texts: DataFrame, min_tokens: int = MIN_TOKENS) -> DataFrame:
    """The template keys that several ``texts`` (row, text) hold, with their lines:
    key, row, line."""
    lines = texts.select("row", "text").mapInPandas(_lines(min_tokens), "key long, row long, line int").repartition("key")
    # Both sides of the join read the same columns, so that one shuffle serves them.
    shared = lines.groupBy("key").agg(F.min("row").alias("low"), F.max("row").alias("high"), F.min("line").alias("line"))
    return lines.join(shared.where("low < high and line >= 0").select("key"), "key")


def drop_recurring_lines(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", min_tokens: int = MIN_TOKENS) -> DataFrame:
    """The documents with ``text`` freed of recurring lines, and the number of
    lines that each lost as ``dropped_lines``; all other columns stay."""
    spark = documents.sparkSession
    use_small_batches(spark)
    # The row key is the same whenever a row is read; equal rows share it.
    row = F.xxhash64(F.col(doc_id), F.col(text))
    source = documents.select(row.alias("row"), F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).where("text is not null")

    def keep(table: DataFrame, label: str) -> DataFrame:
        """Written once, as it is read more than once."""
        path = new_work_dir(spark, label)
        table.write.parquet(path)
        return spark.read.schema(table.schema).parquet(path)

    lines = keep(shared_lines(source, min_tokens), "lines")
    # Classes go by row, as ids may be missing or repeat.
    classes = similar_sets.classes(source.select("row", "text"), "row", "text", COPY_SHINGLE_WORDS, COPY_THRESHOLD)
    classes = classes.select("row", F.col("component_id").alias("class")).distinct().join(source.select("row", "doc_id").distinct(), "row")
    lines = keep(lines.join(classes, "row"), "shared-lines")
    first = F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "class")))
    recurring = lines.groupBy("key").agg(first["class"].alias("keeper"), F.min("class").alias("low"), F.max("class").alias("high"))
    recurring = recurring.where("low < high").select("key", "keeper")
    dropped = lines.join(recurring, "key").groupBy("row", "line").agg(
        F.max(F.col("doc_id").isNull() | (F.col("class") != F.col("keeper"))).alias("drop")).where("drop")
    dropped = dropped.groupBy("row").agg(F.collect_set("line").alias("gone")).select(F.col("row").alias("changed_row"), "gone")

    kept = [F.col(f"document.`{c}`").alias(c) for c in documents.columns if c not in (text, "dropped_lines")]
    joined = documents.select(F.struct("*").alias("document"), row.alias("row")).join(dropped, F.col("row") == F.col("changed_row"), "left")
    old = F.col(f"document.`{text}`")
    left = F.array_join(F.transform(F.array_sort(F.array_except(F.sequence(F.lit(0), F.size(F.split(old, "\n")) - 1), F.col("gone"))), lambda i: F.get(F.col("lines"), i)), "\n")
    joined = joined.withColumn("lines", F.when(F.col("gone").isNotNull(), F.split(old, "\n")))
    new = F.when(F.col("gone").isNull(), old).otherwise(left)
    columns = {c: e for c, e in zip([c for c in documents.columns if c not in (text, "dropped_lines")], kept, strict=True)} | {text: new.alias(text)}
    return joined.select(*[columns[c] for c in documents.columns if c != "dropped_lines"], F.coalesce(F.size("gone"), F.lit(0)).alias("dropped_lines"))
