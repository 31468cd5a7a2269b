"""Line templates, similarity join, mixing, page texts, language model and the pipeline.

All texts here are made up for the tests.
"""

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from salesdock.llm import backoff_model, line_templates, page_text, similar_sets, source_mixture


def prose(rng, n):
    return " ".join("w%s" % "abcdefghij"[i % 10] * 1 + "xyz"[i % 3] * (1 + i // 30 % 7) + "klmn"[i // 210 % 4] for i in rng.integers(0, 900, n))


def test_recurring_lines_go_and_copies_stay(spark):
    rng = np.random.default_rng(1)
    notice = "all rights to these words are held by the {} society of letters and arts in this town"
    own = [prose(rng, 60) for _ in range(8)]
    rows = [(i, f"{own[i]}\n{notice.format('royal' if i % 2 else 'old')}\nok") for i in range(6)]
    rows += [(10, own[6] + "\n" + own[7]), (11, own[6] + "\n" + own[7]), (12, None), (13, ""), (None, notice.format("new")), (14, f"{own[0]}\nseen on 2024-01-05 at noon"), (15, f"{own[3]} {own[1]}\nseen on 2025-11-30 at noon")]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("line", F.lit(1))
    got = {r.doc_id: r for r in line_templates.drop_recurring_lines(table).collect()}
    assert len(got) == len(rows) and got[0].line == 1
    assert got[0].text == rows[0][1]  # the first document keeps its lines
    assert all(got[i].text == f"{own[i]}\nok" for i in range(1, 6))
    assert got[10].text == got[11].text == rows[6][1]
    assert (got[12].text, got[13].text, got[None].text) == (None, "", "")
    assert got[15].dropped_lines == 1 and "noon" not in got[15].text
    assert line_templates.drop_recurring_lines(table.where("false")).count() == 0


def test_near_copies_keep_their_lines_until_one_is_left(spark):
    rng = np.random.default_rng(6)
    words = prose(rng, 300).split()
    rows = []
    for i in range(300):
        copy = list(words)
        for at in rng.integers(0, 300, 3 if i else 0):
            copy[at] = f"new{'abcdefghij'[rng.integers(10)]}"
        rows.append((i, "\n".join(" ".join(copy[k : k + 30]) for k in range(0, 300, 30))))
    table = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars long")
    cleaned = corpus_pipeline.drop_recurring_lines(spark, table, "")
    assert {(r.doc_id, r.text) for r in cleaned.collect()} == set(rows)
    assert [(r.doc_id, r.text) for r in corpus_pipeline.keep_one_of_each_class(spark, cleaned, "").collect()] == rows[:1]


def test_passages_of_two_documents_recur(spark):
    rng = np.random.default_rng(7)
    rows = []
    for pair in range(20):
        passage = prose(rng, 60)
        rows += [(2 * pair + i, f"{prose(rng, 90)}\n{passage}") for i in range(2)]
    got = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: text.split("\n")[0] if i % 2 else text for i, text in rows}


def test_rows_of_numbers_stay(spark):
    rng = np.random.default_rng(8)
    number = lambda: str(rng.integers(10**6))
    rows = []
    for i in range(8):
        table = [" ".join(number() for _ in range(n)) for n in (3, 5, 9, 12)] + [f"| {number()} | {number()} |", f"total {number()} {number()}"]
        rows.append((i, "\n".join([prose(rng, 40), *table])))
    got = line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.text) for r in got} == set(rows)


def test_line_keys_are_shuffled_once(spark, capsys):
    texts = spark.createDataFrame([(1, "one two three\nfour five six"), (2, "one two three")], "row long, text string")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = line_templates.shared_lines(texts)
        found.explain()
        assert {(r.row, r.line) for r in found.collect()} == {(1, 0), (2, 0)}
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    plan = capsys.readouterr().out
    assert plan.count("MapInPandas") == 1 and "ReusedExchange" in plan


def linked_classes(rows, size, threshold):
    sets, lists = {}, defaultdict(list)
    for i, text in rows:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
        for shingle in sets[i]:
            lists[shingle].append(i)
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, own in sets.items():
        for j, n in Counter(j for s in own for j in lists[s] if j > i).items():
            if 100 * n >= threshold * (len(own) + len(sets[j]) - n):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {i: (len(s), root(i)) for i, s in sets.items()}


@pytest.mark.parametrize(("size", "threshold"), [(4, 85), (5, 80)])
def test_classes_equal_brute_force(spark, size, threshold):
    rng = np.random.default_rng(2)
    rows = [(0, None), (1, ""), (2, " \n"), (3, "one"), (4, "ONE"), (5, "one two")]
    for length in (8, 12, 20, 40, 90, 200, 500):
        for _ in range(3):
            words = prose(rng, length).split()
            for _ in range(7):  # chains of copies with a few words changed
                rows.append((len(rows), " ".join(words)))
                for at in rng.integers(0, length, rng.integers(0, 2 + length // 60)):
                    words[at] = f"new{rng.integers(1000)}"
    table = spark.createDataFrame([*rows, (None, rows[9][1])], "doc_id long, text string")
    got = similar_sets.classes(table, size=size, threshold=threshold).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == linked_classes(rows, size, threshold)
    assert [r.component_id for r in got if r.doc_id is None] == [None]


def test_no_documents_have_no_classes(spark):
    assert similar_sets.classes(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_sketches_rule_out_large_sets_with_little_in_common():
    rng = np.random.default_rng(5)
    for n_a, n_b, both in ((5000, 5600, 300), (3, 4, 3), (90, 100, 85), (700, 650, 650), (40, 44, 20)):
        a, b = (np.sort(np.unique(x)) for x in np.split(rng.integers(0, 1 << 63, n_a + n_b, dtype=np.uint64), [n_a]))
        b[:both] = a[:both]
        most = similar_sets.most_shared(*(pd.Series([similar_sets.sketch(x)]) for x in (a, b)), np.array([n_a]), np.array([n_b]))[0]
        assert both <= most <= both + 0.6 * (min(n_a, n_b) - both)


def test_common_shingles_are_found_over_all_tasks(spark):
    rng = np.random.default_rng(6)
    own = lambda: " ".join(f"w{x}" for x in rng.integers(0, 1 << 60, 40))
    texts = spark.createDataFrame([(i, f"a b c d {own()}") for i in range(64)], "doc_id long, text string").repartition(16)
    code = int(similar_sets.shingle_set("a b c d", 4)[0]) % similar_sets.ORDER_BUCKETS
    counts = similar_sets.count_buckets(texts.mapInPandas(similar_sets._digest(4), similar_sets.DIGEST))
    assert counts.sum() == 64 * 41 and counts[code] >= 64 and similar_sets.stand_out(counts)[code] == counts[code]


def test_boundary_weighs_both_costs():
    assert similar_sets.choose_boundary({100: 1000}, 85) < 100
    assert similar_sets.choose_boundary({7: 1000}, 85) >= 8


def test_mixture_keeps_all_documents_and_repeats_small_sources(spark):
    rows = [(i, "big" if i < 8000 else None if i < 9000 else "small", "one two three") for i in range(10000)]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("epoch", F.lit("x"))
    counts = {r.source: (r.n, r.d) for r in source_mixture.mix(table, max_epochs=1.5).groupBy("source").agg(F.count("*").alias("n"), F.count_distinct("doc_id").alias("d")).collect()}
    assert counts["big"] == (8000, 8000)
    for source in (None, "small"):
        assert counts[source][1] == 1000 and abs(counts[source][0] - 1500) < 40
    assert source_mixture.mix(table.where("false")).count() == 0


def test_temperature_meets_its_target():
    tokens = {"a": 1000, "b": 100, "c": 10}
    flat = source_mixture.solve(tokens, entropy=0.9, budget=500)
    weights = source_mixture.weights_at(list(tokens.values()), flat.exponent)
    assert abs(source_mixture.entropy_share(weights) - 0.9) < 1e-6
    assert abs(sum(flat.epochs[s] * n for s, n in tokens.items()) - 500) < 1e-6


PAGE = """<html><head><title>no</title><script>if (a < b) "</p>"</script></head><body><nav><a href='/'>Home</a></nav>
<{0}><h1>A &amp; B</h1><p>First <b>part</b>
 of it.<br>More.</p><p>Last &lt;words&gt; here.</p></{0}><footer>(c) nobody</footer></body></html>"""


def test_blocks_of_a_page():
    assert [b[0] for b in page_text.read_blocks(PAGE.format("article"))] == ["Home", "A & B", "First part of it. More.", "Last <words> here.", "(c) nobody"]
    assert page_text.read_blocks(None) == page_text.read_blocks("<p></p><!-- open") == []


def test_page_texts_of_new_layouts(spark):
    rng = np.random.default_rng(4)
    sentence = lambda n: prose(rng, n).capitalize() + "."
    body = lambda: f"<h1>{sentence(6)}</h1>" + "".join(f"<p>{sentence(40)}</p>" for _ in range(3))
    pages = [f"<body><nav><ul><li><a href='/a'>{prose(rng, 2)}</a></ul></nav><div class=ad>{sentence(8)}</div><article>{body()}</article><footer>{sentence(9)}</footer></body>" for _ in range(120)]
    model = page_text.fit(spark.createDataFrame([(p,) for p in pages], "html string"))
    right = total = 0
    for _ in range(60):
        content = [sentence(30) for _ in range(4)]
        page, labels = page_text.lay_out(content, [sentence(30) for _ in range(9)], rng)
        found = model.probabilities([page_text.describe(page_text.read_blocks(page))])[0] >= 0.5
        right, total = right + int((found == np.array(labels)).sum()), total + len(labels)
    assert right / total > 0.95
    odd = spark.createDataFrame([(None,), ("",), ("<p></p>",)], "html string").select(page_text.main_text(model, F.col("html")).alias("t"))
    assert [r.t for r in odd.collect()] == ["", "", ""]


def test_language_model_scores(spark):
    rows = [(i, f"the cat sat on the {'mat' if i % 2 else 'rug'}") for i in range(40)] + [(100, None), (101, "The CAT flew"), (102, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in backoff_model.score(table, learned=F.col("doc_id") < 40).collect()}
    counts = Counter(w for _, t in rows[:40] for w in [*t.split(), ""])
    total = sum(counts.values())
    for i, text in rows:
        words = [*(text or "").lower().split(), ""]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert got[i].base_score == pytest.approx(base)
    assert got[0].score > got[0].base_score / 3  # known phrases are likely
    none = backoff_model.score(table, learned=F.lit(False)).collect()
    assert all(r.n_known == 0 and math.isfinite(r.score) for r in none)


def test_scores_do_not_depend_on_partitions(spark):
    table = spark.createDataFrame([(i, f"grey cats sleep n{i}") for i in range(16)], "doc_id long, text string")
    one, many = ({r.doc_id: r.score for r in backoff_model.score(t, learned=F.lit(True)).collect()} for t in (table.coalesce(1), table.repartitionByRange(16, "doc_id")))
    assert one == pytest.approx(many)


def plain_scores(texts):
    """log10 probability of each text under the pairs and triples seen twice or more."""
    tokens = [["", *t.split(), ""] for t in texts]
    n = Counter(tuple(t[i : i + k]) for t in tokens for k in (1, 2, 3) for i in range(k == 1, len(t) - k + 1))
    n = {g: c for g, c in n.items() if len(g) == 1 or c >= 2}
    total, kinds = sum(c for g, c in n.items() if len(g) == 1), sum(len(g) == 1 for g in n)
    parts = {g: (c - 0.5) / n[g[:-1]] for g, c in n.items() if len(g) > 1}
    rest = defaultdict(lambda: 1.0)
    for g, part in parts.items():
        rest[g[:-1]] -= part

    def p(g):
        return (n[g] + 0.1) / (total + 0.1 * (kinds + 1)) if len(g) == 1 else parts.get(g, 0) + rest[g[:-1]] * p(g[1:])

    return [sum(math.log10(p(tuple(t[max(0, i - 2) : i + 1]))) for i in range(1, len(t))) for t in tokens]


@pytest.mark.parametrize("share", [1e-6, 0.01, 0.5])
def test_rare_phrases_count_whatever_is_broadcast(spark, share):
    rng = np.random.default_rng(9)
    texts = [" ".join(f"w{int(x)}" for x in rng.geometric(0.15, rng.integers(0, 30))) for _ in range(80)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.score for r in backoff_model.score(table, learned=F.lit(True), share=share).collect()}
    assert [got[i] for i in range(80)] == pytest.approx(plain_scores(texts))


def test_probabilities_after_a_context_sum_to_at_most_one():
    bits = backoff_model._BITS
    words, counts = [b"", b"a", b"b"], np.array([10, 20, 30])
    pairs = np.array([0 << bits | 1, 1 << bits | 2, 2 << bits | 0]), np.array([9, 15, 8])
    model = backoff_model.compile_grams(words, counts, 60, pairs, (np.array([1 << bits | 2]) , np.array([7])))
    for start in range(3):
        total = 0.0
        for word in range(3):
            sums, singles = model.walk([np.array([start, word])])
            alone, one = model.walk([np.array([start])])
            total += 10 ** (sums[0] - alone[0] - (singles[0] - one[0]) * np.log10(60 + 0.1 * 4))
        assert 0.9 < total <= 1.001


def test_repeated_rows_are_left_once(spark):
    rows = [(1, "one two three"), (1, "one two three"), (2, "four five six"), (3, None), (3, None), (None, "no id"), (None, "no id")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = Counter((r.doc_id, r.text) for r in corpus_pipeline.keep_one_of_each_class(spark, table, "").collect())
    assert got == {(1, "one two three"): 1, (2, "four five six"): 1, (3, None): 1, (None, "no id"): 2}


def test_pipeline_runs_on_odd_rows(spark):
    got = corpus_pipeline.run(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001")
    assert got.where("not round_trip").count() == 0 and got.count() > 50
