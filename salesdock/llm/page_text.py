"""Main text of web pages, by a recurrent labeller of blocks.

A page is read as the sequence of its text blocks.  Each block is described by
its tag path (tags, classes and ids of the elements around it), its hashed words
and a few measures.  A bidirectional LSTM reads the sequence and labels every
block as content or not, with the whole page as context.

The network is trained on a bounded sample of pages that mark their article with
``<article>`` or ``<main>``.  Each is laid out anew in several made-up site
layouts, with menus, side bars, notices, adverts, forms and reader comments whose
words come from the sampled pages, so the model learns layouts without such marks.

Null, empty and markup-only pages have an empty text.  Character references are
decoded; white space inside a block becomes one blank; scripts, styles and other
raw text never count.  Without any marked page all blocks count as content.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesdock.llm.words import use_small_batches, word_codes

TRAIN_PAGES = 300
LAYOUTS = 4
HIDDEN = 24
PATH_SIZE, WORD_SIZE, MEASURES = 96, 48, 7
INPUT = PATH_SIZE + WORD_SIZE + MEASURES
BATCH_PAGES = 512

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?][^>]*>""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_PARTS = re.compile(r"[A-Za-z]+")
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_RAW = frozenset("script style noscript template textarea select title iframe object svg math head".split())
_SELF_CLOSING = frozenset("p li dt dd tr td th option".split())

Block = tuple[str, tuple[str, ...], int]  # text, names around it, characters in links


def read_blocks(page: str | None) -> list[Block]:
    """Text blocks of a page in order.  Inline elements and ``<br>`` do not end a block."""
    page = page or ""
    blocks: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    text: list[str] = []
    linked, in_link, at = 0, 0, 0

    def close() -> None:
        nonlocal linked
        found = " ".join(html.unescape("".join(text)).split())
        if found:
            blocks.append((found, tuple(name for _, names in stack for name in names), linked))
        text.clear()
        linked = 0

    size = len(page)
    while at < size:
        match = _MARKUP.search(page, at)
        piece = page[at : match.start()] if match else page[at:]
        if piece:
            text.append(piece)
            linked += len(piece) if in_link else 0
        if not match:
            break
        at = match.end()
        tag = (match[2] or "").lower()
        if not tag:
            continue
        if tag in _INLINE:
            if tag == "a":
                in_link = max(0, in_link + (-1 if match[1] else 1))
            elif tag == "br":
                text.append(" ")
            continue
        if tag in _RAW and not match[1]:
            if not match[3].rstrip().endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}\s*>|<body[\s>]" if tag == "head" else rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
                at = size if end is None else end.start() if end[0][1] != "/" else end.end()
            continue
        close()
        in_link = 0
        if match[1]:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == tag:
                    del stack[depth:]
                    break
        elif tag not in _VOID:
            if tag in _SELF_CLOSING and stack and stack[-1][0] == tag:
                stack.pop()
            attributes = match[3]
            names = [part.lower() for found in _NAMES.findall(attributes) for part in _PARTS.findall("".join(found))] if "=" in attributes else []
            stack.append((tag, ("<" + tag, *names)))
    close()
    return blocks


@lru_cache(maxsize=10_000)
def _name_slot(name: str) -> int:
    return crc32(name.encode("utf-8", "surrogatepass")) % PATH_SIZE


def describe(blocks: list[Block]) -> np.ndarray:
    """Input vectors of a page's blocks."""
    out = np.zeros((len(blocks), INPUT), np.float32)
    total = sum(len(text) for text, _, _ in blocks)
    counts = [text.count(" ") + 1 for text, _, _ in blocks]
    codes = word_codes("\n".join(text for text, _, _ in blocks))
    slots = np.repeat(np.arange(len(blocks)), counts) * WORD_SIZE + (codes % np.uint64(WORD_SIZE)).astype(np.int64)
    hashed = np.bincount(slots, minlength=len(blocks) * WORD_SIZE).reshape(-1, WORD_SIZE)
    out[:, PATH_SIZE : PATH_SIZE + WORD_SIZE] = hashed / np.array(counts)[:, None]
    before = 0
    for row, n_words, (text, names, linked) in zip(out, counts, blocks, strict=True):
        for depth, name in enumerate(reversed(names)):
            row[_name_slot(name)] += 1.0 if depth < 4 else 0.5
        length = len(text)
        row[-MEASURES:] = (
            np.log1p(n_words) / 4, min(linked / length, 1.0), length / total, before / total, text[-1] in ".!?…\"'”»:",
            sum(map(text.count, ".,;")) / n_words, len(blocks) == 1)
        before += length
    return out


def _pad(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(p) for p in pages])
    out = np.zeros((lengths.max(), len(pages), INPUT), np.float32)
    for i, page in enumerate(pages):
        out[: len(page), i] = page
    return out, np.arange(len(out))[:, None] < lengths


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class _Direction:
    """One LSTM over padded sequences; padding leaves its state as it is."""

    def __init__(self, weights: dict[str, np.ndarray], name: str):
        self.w, self.u, self.b = (weights[f"{name}_{k}"] for k in "wub")

    def forward(self, x: np.ndarray, mask: np.ndarray, keep: list | None = None) -> np.ndarray:
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        out = np.zeros((*x.shape[:2], HIDDEN), np.float32)
        given = x @ self.w + self.b
        for t in range(len(x)):
            gates = given[t] + h @ self.u
            i, f, o = (_sigmoid(gates[:, k * HIDDEN : (k + 1) * HIDDEN]) for k in range(3))
            g = np.tanh(gates[:, 3 * HIDDEN :])
            live = mask[t][:, None]
            new_c = np.where(live, f * c + i * g, c)
            squashed = np.tanh(new_c)
            new_h = np.where(live, o * squashed, h)
            if keep is not None:
                keep.append((h, c, i, f, o, g, squashed, live))
            h, c = new_h, new_c
            out[t] = h
        return out

    def backward(self, x: np.ndarray, kept: list, slope: np.ndarray) -> dict[str, np.ndarray]:
        dw, du, db = np.zeros_like(self.w), np.zeros_like(self.u), np.zeros_like(self.b)
        dh = dc = np.zeros((x.shape[1], HIDDEN), np.float32)
        for t in range(len(x) - 1, -1, -1):
            h, c, i, f, o, g, squashed, live = kept[t]
            dh = dh + slope[t]
            into = np.where(live, dc + dh * o * (1 - squashed**2), 0)
            gates = np.concatenate([into * g * i * (1 - i), into * c * f * (1 - f), np.where(live, dh * squashed, 0) * o * (1 - o), into * i * (1 - g**2)], 1)
            dw += x[t].T @ gates
            du += h.T @ gates
            db += gates.sum(0)
            dh = np.where(live, gates @ self.u.T, dh)
            dc = np.where(live, into * f, dc)
        return {"w": dw, "u": du, "b": db}


def _reversed(x: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Each sequence back to front, padding still behind it."""
    lengths = mask.sum(0)
    place = np.where(mask, lengths - 1 - np.arange(len(x))[:, None], np.arange(len(x))[:, None])
    return np.take_along_axis(x, place[:, :, None], 0)


@dataclass(frozen=True)
class Labeller:
    """The trained network; without weights every block is content."""

    weights: dict[str, np.ndarray] | None

    def probabilities(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        if self.weights is None:
            return [np.ones(len(p)) for p in pages]
        x, mask = _pad(pages)
        ahead = _Direction(self.weights, "ahead").forward(x, mask)
        back = _reversed(_Direction(self.weights, "back").forward(_reversed(x, mask), mask), mask)
        found = _sigmoid(np.concatenate([ahead, back], 2) @ self.weights["out"] + self.weights["out_b"])[:, :, 0]
        return [found[: len(p), i] for i, p in enumerate(pages)]


def train(pages: list[tuple[np.ndarray, np.ndarray]], epochs: int = 12, rate: float = 0.01) -> Labeller:
    """Fit on (inputs, labels) of pages by Adam on the log loss of all blocks."""
    if not pages:
        return Labeller(None)
    rng = np.random.default_rng(17)
    scale = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
    weights = {"out": scale(2 * HIDDEN, 1), "out_b": np.zeros(1, np.float32)}
    for name in ("ahead", "back"):
        bias = np.zeros(4 * HIDDEN, np.float32)
        bias[HIDDEN : 2 * HIDDEN] = 1
        weights |= {f"{name}_w": scale(INPUT, 4 * HIDDEN), f"{name}_u": scale(HIDDEN, 4 * HIDDEN), f"{name}_b": bias}
    first, second, step = {k: 0.0 for k in weights}, {k: 0.0 for k in weights}, 0
    pages = sorted(pages, key=lambda p: len(p[0]))
    batches = [pages[i : i + 32] for i in range(0, len(pages), 32)]
    for _ in range(epochs):
        for b in rng.permutation(len(batches)):
            x, mask = _pad([p for p, _ in batches[b]])
            wanted = np.zeros(mask.shape, np.float32)
            for i, (_, labels) in enumerate(batches[b]):
                wanted[: len(labels), i] = labels
            turned = _reversed(x, mask)
            ahead, back = _Direction(weights, "ahead"), _Direction(weights, "back")
            kept_ahead, kept_back = [], []
            both = np.concatenate([ahead.forward(x, mask, kept_ahead), _reversed(back.forward(turned, mask, kept_back), mask)], 2)
            error = np.where(mask, _sigmoid(both @ weights["out"] + weights["out_b"])[:, :, 0] - wanted, 0)[:, :, None] / mask.sum()
            slope = error @ weights["out"].T
            gradient = {"out": np.einsum("tbh,tbo->ho", both, error), "out_b": error.sum((0, 1))}
            gradient |= {f"ahead_{k}": v for k, v in ahead.backward(x, kept_ahead, slope[:, :, :HIDDEN]).items()}
            gradient |= {f"back_{k}": v for k, v in back.backward(turned, kept_back, _reversed(slope[:, :, HIDDEN:], mask)).items()}
            step += 1
            for k, g in gradient.items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                weights[k] = (weights[k] - rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    return Labeller(weights)


# Names that sites give to parts around an article, for the made-up layouts.
_ASIDE = {
    "nav": ("menu", "nav", "navigation", "topnav", "breadcrumbs"),
    "header": ("header", "masthead", "site-header", "banner", "top"),
    "footer": ("footer", "site-footer", "bottom", "copyright", "colophon"),
    "aside": ("sidebar", "widget", "related", "popular", "side"),
    "notice": ("cookie-notice", "consent", "notice", "alert", "newsletter"),
    "ad": ("ad", "advert", "ads", "sponsored", "promo"),
    "form": ("search", "login", "subscribe", "signup", "contact"),
    "comments": ("comments", "comment-list", "replies", "discussion", "responses"),
}
_CONTENT = ("content", "post", "entry", "story", "article-body", "text", "main-content", "page")
_LANDMARKS = frozenset(("<article", "<main"))
_OUTSIDE = frozenset(("<nav", "<aside", "<footer", "<form", "<header", "<button", "<dialog", *(p for names in _ASIDE.values() for n in names for p in n.split("-") if p not in ("top", "site", "list", "side"))))


def marked_content(block: Block) -> bool:
    return bool(_LANDMARKS.intersection(block[1])) and not _OUTSIDE.intersection(block[1])


def lay_out(content: list[str], others: list[str], rng: np.random.Generator) -> tuple[str, list[bool]]:
    """A made-up page around the content, and which of its blocks are content."""
    parts: list[str] = []
    labels: list[bool] = []
    pick = lambda options: options[rng.integers(len(options))]

    def say(text: str, wrap: str, keep: bool) -> str:
        labels.append(keep)
        return wrap.format(html.escape(text))

    def words(low: int, high: int) -> str:
        found = pick(others).split()
        start = int(rng.integers(max(1, len(found) - low)))
        return " ".join(found[start : start + int(rng.integers(low, high + 1))]) or "x"

    def outer(kind: str) -> None:
        name = pick(_ASIDE[kind])
        mark = f'{pick(("class", "id"))}="{name}"'
        tag = kind if kind in ("nav", "header", "footer", "aside", "form") and rng.random() < 0.6 else "div"
        parts.append(f"<{tag} {mark}>" if tag == "div" or rng.random() < 0.5 else f"<{tag}>")
        if kind in ("nav", "aside") and rng.random() < 0.8:
            parts.append("<ul>" + "".join(say(words(1, 4), '<li><a href="/x">{}</a></li>', False) for _ in range(rng.integers(2, 8))) + "</ul>")
        elif kind == "comments":
            for _ in range(rng.integers(1, 5)):
                parts.append(f'<div class="comment">{say(words(1, 2), "<h4>{}</h4>", False)}{say(words(5, 50), "<p>{}</p>", False)}</div>')
        elif kind == "form":
            parts.append(say(words(1, 5), "<label>{}</label><input>", False) + say(words(1, 2), "<button>{}</button>", False))
        else:
            for _ in range(rng.integers(1, 3)):
                parts.append(say(words(2, 25), pick(("<p>{}</p>", "<div>{}</div>", "<div><span>{}</span></div>")), False))
        parts.append(f"</{tag}>")

    for kind in ("notice", "header", "nav", "ad", "form", "aside"):
        if rng.random() < 0.5:
            outer(kind)
    tag = pick(("article", "main", "div", "div", "section", "td"))
    parts.append(f'<{tag} class="{pick(_CONTENT)}">' if tag in ("div", "section") or rng.random() < 0.4 else f"<{tag}>")
    if rng.random() < 0.3:
        parts.append("<div>")
    middle = int(rng.integers(len(content))) if rng.random() < 0.3 else -1
    for i, text in enumerate(content):
        if i == middle:
            outer(pick(("ad", "aside", "notice")))
        parts.append(say(text, "<h1>{}</h1>" if i == 0 and rng.random() < 0.7 else pick(("<p>{}</p>", "<p>{}</p>", "<p>{}</p>", "<div>{}</div>", "<li>{}</li>", "<blockquote>{}</blockquote>", "<h2>{}</h2>")), True))
    inside = rng.random() < 0.5
    if inside and rng.random() < 0.6:
        outer("comments")
    parts.append(f"</{tag}>")
    for kind in ("comments", "aside", "form", "ad", "footer"):
        if rng.random() < (0.4 if kind != "footer" else 0.8):
            outer(kind)
    return "<body>" + "".join(parts) + "</body>", labels


def fit(pages: DataFrame, markup: str = "html", train_pages: int = TRAIN_PAGES) -> Labeller:
    """Train on at most ``train_pages`` marked pages, chosen by a hash."""
    use_small_batches(pages.sparkSession)
    sample = pages.select(F.col(markup).alias("html")).where(F.lower("html").rlike("<(article|main)[ >]"))
    rows = [r.html for r in sample.orderBy(F.xxhash64("html")).limit(train_pages).collect()]
    read = [read_blocks(page) for page in rows]
    rng, examples = np.random.default_rng(23), []
    others = [b[0] for blocks in read for b in blocks if not marked_content(b)] + [b[0] for blocks in read for b in blocks]
    for blocks in read:
        labels = np.array([marked_content(b) for b in blocks], np.float32)
        if labels.any():
            examples.append((describe(blocks), labels))
            content = [b[0] for b, keep in zip(blocks, labels, strict=True) if keep]
            for _ in range(LAYOUTS):
                page, kept = lay_out(content, others, rng)
                made = read_blocks(page)
                if len(made) == len(kept):
                    examples.append((describe(made), np.array(kept, np.float32)))
    return train(examples)


def main_text(model: Labeller, markup: Column) -> Column:
    """The main text of a page, its content blocks joined by line feeds."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            pages = [read_blocks(page) for page in batch]
            texts = [""] * len(pages)
            order = sorted((i for i, blocks in enumerate(pages) if blocks), key=lambda i: len(pages[i]))
            for at in range(0, len(order), BATCH_PAGES):
                part = order[at : at + BATCH_PAGES]
                for i, found in zip(part, shared.value.probabilities([describe(pages[i]) for i in part]), strict=True):
                    texts[i] = "\n".join(block[0] for block, p in zip(pages[i], found, strict=True) if p >= 0.5)
            yield pd.Series(texts, dtype=object)

    return extract(markup)
