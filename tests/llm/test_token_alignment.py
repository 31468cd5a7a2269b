"""Token alignment against a plain version, on made-up texts."""

import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from salesdock.llm import token_alignment
from salesdock.session import new_work_dir

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
TEXTS = [
    None, "", " ", "a", "Unbelievable misalignment happens, doesn't it?", "a\nb  c \n d", "<|endoftext|> x <s> </s> <0x41>", "▁ a", "日本 語   x\t y　z",
    "\x00 a\x1c b", "é é ﬁ ① \U0001f600", "a" + " " * 5000 + "b  ", " lead", "x\r\n  y ", "word " * 3000, "antidisestablishmentarianism " * 50 + "end", "x" * 5000,
    "\U0001f600" * 700, " " * 4000, "the cat sat", "the cat sat",
]


def plain(texts):
    """Tokens, groups and links of each text, by the definition."""
    a, b = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(x): x for x in printable} | {chr(256 + i): x for i, x in enumerate(x for x in range(256) if x not in printable)}
    found = []
    for text in texts:
        if not text:
            found.append(([], [], []))
            continue
        a_ids, b_ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        a_tokens = [bytes(byte_of[c] for c in a.id_to_token(i)) for i in a_ids]
        b_tokens = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
        if not b"".join(a_tokens) == b"".join(b_tokens) == (" " + text).encode():
            found.append(([], [], []))
            continue
        groups, i, j, left, right = [([], [])], 0, 0, 0, 0
        while i < len(a_ids) or j < len(b_ids):
            if left <= right:
                groups[-1][0].append(a_ids[i])
                left, i = left + len(a_tokens[i]), i + 1
            else:
                groups[-1][1].append(b_ids[j])
                right, j = right + len(b_tokens[j]), j + 1
            if left == right:
                groups.append(([], []))
        found.append((a_ids, b_ids, groups[:-1]))
    return found


def expected(texts):
    found, held = plain(texts), Counter()
    links = [Counter() for _ in texts]
    for own, (_, _, groups) in zip(links, found, strict=True):
        for a_ids, b_ids in groups:
            for (x, m), (y, n) in ((x, y) for x in Counter(a_ids).items() for y in Counter(b_ids).items()):
                own[x, y] += m * n
        held.update(own.keys())
    most = defaultdict(int)
    for (x, _), n in held.items():
        most[x] = max(most[x], n)
    return [
        (len(a), len(b), len(groups), sum(own.values()), sum(n for (x, y), n in own.items() if held[x, y] == most[x]), sum(n * held[pair] for pair, n in own.items()),
         ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups))
        for own, (a, b, groups) in zip(links, found, strict=True)]


@pytest.fixture(scope="module")
def stored(spark):
    table = spark.createDataFrame([(i, text, "x") for i, text in enumerate(TEXTS)], "doc_id long, text string, row string").repartition(3)
    path = new_work_dir(spark, "alignment")
    token_alignment.align(table, *FILES).write.parquet(f"{path}/aligned")
    aligned = spark.read.parquet(f"{path}/aligned")
    token_alignment.correspondence(aligned).write.parquet(f"{path}/pairs")
    return aligned, spark.read.parquet(f"{path}/pairs")


@pytest.mark.parametrize("limit", [0, 2_000_000])
def test_texts_equal_the_plain_version(stored, limit, monkeypatch):
    monkeypatch.setattr(token_alignment, "BROADCAST_PAIRS", limit)
    got = {row.doc_id: (row.n_a, row.n_b, row.n_groups, row.n_links, row.n_best, row.count_sum, row.groups) for row in token_alignment.support(*stored).collect()}
    for i, wanted in enumerate(expected(TEXTS)):
        assert got[i] == wanted, TEXTS[i]


def test_places_in_the_vector_do_not_matter(monkeypatch):
    tokenizers = token_alignment.Tokenizers(*FILES)
    whole = token_alignment.align_texts(TEXTS, tokenizers)
    monkeypatch.setattr(token_alignment, "STRETCH", 7)
    monkeypatch.setattr(token_alignment, "LARGE_GROUP", 1)
    short = token_alignment.align_texts(TEXTS, tokenizers)
    for name in whole.columns:
        assert [list(x) if hasattr(x, "__len__") else x for x in whole[name]] == [list(x) if hasattr(x, "__len__") else x for x in short[name]], name


def test_empty_table(spark):
    table = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.align(table, *FILES).count() == 0
