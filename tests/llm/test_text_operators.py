"""Rules, classifier, token archive, codec and vector search against plain versions.

All texts and vectors here are made up for the tests.
"""

import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesdock.llm import byte_pairs, exact_topk, lexicon, quality_model, quality_rules, token_archive
from salesdock.session import new_work_dir

TEXTS = [
    None, "", " ", "a", "one two three one two three", "Don't  stop\n\n  now\x1c it's 12,5 % \x85 x y　z ",
    "<|endoftext|> a<|endoftext|>b <|endoftext|", "é É ΣΑΣ İ ẞ \U0001f600\U0001f600 日本語", "a\tb\x0bc\x0cd\re", "x" * 5000,
    "same line\nsame line\n\n \nother", "word " * 3000, "\n \n  \n a", "the\nThe\n The",
]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(i, t, i % 3) for i, t in enumerate(TEXTS)] + [(None, "no id", 1), (4, TEXTS[4], 2)], "doc_id long, text string, n_words int")


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    triples = list(zip(words, words[1:], words[2:]))
    counts = Counter(triples)
    covered = {p for i, t in enumerate(triples) if counts[t] > 1 for p in (i, i + 1, i + 2)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_measures_equal_plain_counts(documents):
    got = quality_rules.with_measures(documents)
    assert got.columns.count("n_words") == 1  # replaces the column of that name
    for row in got.collect():
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == plain_measures(row.text), row.text


def test_rules_keep_prose_and_drop_junk(spark):
    prose = " ".join(f"the garden{i} of river{i}" for i in range(20))
    rows = [("prose", prose), ("symbols", " ".join(w + "%%%" for w in prose.split())), ("shouts", " ".join(w + "!!" for w in prose.split())), ("short", "the cat"), ("null", None)]
    kept = quality_rules.with_measures(spark.createDataFrame(rows, "name string, text string")).where(quality_rules.judge())
    assert [r.name for r in kept.collect()] == ["prose"]


def test_classifier_learns_held_out_texts(spark):
    rng = np.random.default_rng(3)
    words = ["river", "garden", "friends", "of", "the", "and", "house", "with"]
    rows = [(i, " ".join(rng.choice(words, 40)) if i % 4 else " ".join(rng.choice(words, 40)).upper() + "!!") for i in range(400)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    labels = texts.select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("quality")).where("doc_id < 200")
    labels = labels.union(labels.limit(3)).union(spark.createDataFrame([(None, 1), (7, None)], "doc_id long, quality int"))
    model = quality_model.fit(texts, labels)
    scored = texts.withColumn("score", quality_model.score(model, F.col("text"))).where("doc_id >= 200").collect()
    assert all((r.score >= 0.5) == (r.doc_id % 4 != 0) for r in scored)
    odd = spark.createDataFrame([(None,), ("",)], "text string").select(quality_model.score(model, F.col("text")).alias("s")).collect()
    assert odd[0].s == odd[1].s and 0 <= odd[0].s <= 1


def test_classifier_without_labels_is_undecided(spark, documents):
    model = quality_model.fit(documents, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r[0] for r in documents.select(F.round(quality_model.score(model, F.col("text")), 6)).collect()} == {0.5}


def test_archive_round_trip(spark, documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    archive = token_archive.write(documents, new_work_dir(spark, "archive"), path, end_id=2)
    rows = sorted(archive.read(spark).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, *sorted([*range(len(TEXTS)), 4])]
    start = 0
    for row in rows:
        text = "no id" if row.doc_id is None else TEXTS[row.doc_id] or ""
        want = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (start, want)
        start += len(want)
    file = token_archive.TokenFile(archive.files[0][0])
    assert len(file) == archive.files[0][1] and len(file.tokens(len(file) - 1))
    assert token_archive.write(documents.where("false"), new_work_dir(spark, "archive"), path, end_id=2).read(spark).count() == 0


def test_lexicon_numbers_words():
    words = [b"tap", b"taps", b"top", b"tops", b"stop", b"s"]
    found = lexicon.Lexicon(lexicon.build((w, [i, i + 7]) for i, w in enumerate(words)))
    assert found.ids([*words, b"t", b"topss", b"x"]) == [np.array([i, i + 7], "<u4").tobytes() for i in range(6)] + [None] * 3
    assert lexicon.Lexicon(lexicon.build([])).ids([b"a"]) == [None]


def test_codec_equals_the_library(spark, documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    codec = byte_pairs.prepare(spark, documents, path)
    coded = documents.withColumn("ids", codec.encode(F.col("text"))).withColumn("back", codec.decode(F.col("ids")))
    for row in coded.collect():
        want = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == want, row.text
        assert row.back == tokenizer.decode(want, skip_special_tokens=False)


@pytest.mark.parametrize("scale", [1, 10**7])
def test_search_equals_brute_force(spark, scale):
    rng = np.random.default_rng(5)
    vectors = [(i, [float(x) * scale for x in rng.integers(-9, 9, 40)]) for i in range(700)]
    vectors[10] = (10, vectors[9][1])  # a tie
    odd = [(900, None), (901, [None] * 40), (902, [float("nan")] * 40), (903, [1.0]), (904, [])]
    table = spark.createDataFrame(vectors + odd, "id long, v array<double>").select("id", exact_topk.quantise(F.col("v"), 1).alias("vector"))
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in exact_topk.top_k(table, table.where("id % 50 = 0"), 5).collect()}
    whole = {i: [int(x) for x in v] for i, v in vectors}
    want = {}
    for q in range(0, 700, 50):
        order = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        want |= {(q, rank): (i, -s) for rank, (s, i) in enumerate(order, 1)}
    assert got == want


