"""The toxicity network: its gradients, and what it learns from made-up texts."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesdock.llm import toxicity

CALM = ["river", "garden", "friends", "of", "the", "and", "house", "with", "morning", "work", "los"]
RUDE = ["blorgh", "blorgix", "blorgame", "snarfle"]  # stand for insults


def test_gradients_equal_differences():
    rng = np.random.default_rng(0)
    net = toxicity._new_network(np.arange(5, dtype=np.uint64), rng.normal(size=5), rng.normal(size=9), rng)
    dense = ("inputs", "biases", "recurrent", "attention", "output", "bias")
    for name in dense:
        setattr(net, name, getattr(net, name).astype(np.float64))
    embedded, wanted = rng.normal(size=(4, toxicity.INPUT)), np.array([1.0, 0, 1, 0])
    places = rng.integers(0, 5, (4, 6))
    places[1, 3:] = places[2, 1:] = 5

    def loss():
        odds = net.forward(embedded, places)[0]
        return np.mean(np.logaddexp(0, odds) - wanted * odds)

    _, found, by_embedded = net.gradients(embedded, places, wanted)
    for weights, gradient in [*((getattr(net, name), found[name]) for name in dense), (embedded, by_embedded)]:
        flat, slopes = weights.reshape(-1), np.asarray(gradient).reshape(-1)
        for i in rng.integers(0, flat.size, 5):
            before, ends = flat[i], []
            for step in (0.01, -0.01):
                flat[i] = before + step
                ends.append(loss())
            flat[i] = before
            assert (ends[0] - ends[1]) / 0.02 == pytest.approx(slopes[i], abs=2e-5)


def test_windows_cover_every_word():
    for n in [*range(300), 10_000]:
        covered = np.zeros(n, bool)
        for start in toxicity.windows(n):
            covered[start : start + toxicity.WINDOW] = True
        assert covered.all()


def text(rng, toxic, length):
    words = rng.choice(CALM, length)
    if toxic:
        words[rng.choice(length, max(1, length // 30), replace=False)] = rng.choice(RUDE)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rng = np.random.default_rng(4)
    rows = [(i, text(rng, i % 4 == 0, int(rng.integers(5, 300))), "x") for i in range(600)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, toxic string")
    labels = documents.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    labels = labels.union(labels.limit(3)).union(spark.createDataFrame([(None, 1), (7, None)], "doc_id long, toxic int"))
    return toxicity.fit(documents, labels)


def test_unseen_texts_are_told_apart(spark, model):
    rng = np.random.default_rng(8)
    rows = [(text(rng, i % 2 == 0, int(rng.integers(5, 900))), i % 2 == 0) for i in range(200)]
    long = " ".join(rng.choice(CALM, 50_000))
    rows += [(long + " snarfle", True), (long, False), ("Blorgish " + long, True), (None, False), ("", False), (" \n\t", False), ("x" * 300_000, False)]
    scored = spark.createDataFrame(rows, "text string, toxic boolean").withColumn("score", toxicity.score(model, F.col("text"))).collect()
    assert all(0 <= row.score <= 1 for row in scored)
    wrong = [row for row in scored if (row.score >= 0.3) != row.toxic]
    assert len(wrong) <= 4, [(round(row.score, 3), row.toxic, len(row.text or "")) for row in wrong]
    assert not [row for row in wrong if row.text is None or len(row.text) > 100_000 or not row.text.strip()]


def test_labels_of_one_class_give_their_share(spark):
    documents = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    for labels, share in [([], 0.0), ([(1, 0)], 0.0), ([(1, 1), (2, 1)], 1.0)]:
        fitted = toxicity.fit(documents, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert {row.s for row in documents.select(toxicity.score(fitted, F.col("text")).alias("s")).collect()} == {share}
    assert documents.limit(0).select(toxicity.score(fitted, F.col("text"))).collect() == []
