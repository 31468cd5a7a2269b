"""Quality rules: a table of thresholds compiled into one projection.

``measures`` gives the numbers of a text (length, symbols, stop words, lines,
repeated words) as built-in expressions; ``judge`` turns a table of rules into
one boolean over them.  Everything is evaluated inside a single projection of
the scan, without user functions, joins or shuffles.

A null text counts as an empty one.  A text without words has all measures 0
and fails the length rule.  Equal texts get equal verdicts.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesdock.llm.words import WORD_SPACE

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a", "an", "and", "are", "as", "be", "by", "for", "from", "has", "he", "in", "is", "it", "of", "on", "or", "that", "the", "this", "to", "was", "with",
    "als", "auf", "das", "dem", "den", "der", "des", "die", "ein", "eine", "es", "für", "im", "ist", "mit", "nicht", "sich", "und", "von", "zu",
    "au", "avec", "dans", "de", "du", "en", "est", "et", "la", "le", "les", "par", "pas", "pour", "que", "qui", "sur", "un", "une",
    "al", "como", "con", "del", "el", "lo", "los", "no", "para", "por", "se", "su", "una", "y",
)


class Rule(NamedTuple):
    """``measure / per`` must lie within ``low`` and ``high`` (None: no bound)."""

    name: str
    measure: str
    per: str | None
    low: float | None
    high: float | None


RULES = (
    Rule("length", "n_words", None, 50, None),
    Rule("word length", "word_chars", "n_words", 2, 15),
    Rule("symbols", "n_symbols", "n_words", None, 0.1),
    Rule("exclamation marks", "n_shouts", "n_words", None, 0.1),
    Rule("stop words", "n_stop_words", "n_words", 0.05, None),
    Rule("repeated lines", "n_dup_lines", "n_lines", None, 0.5),
    Rule("repeated words", "n_repeat_words", "n_words", None, 0.5),
)


# Work columns, in order.  Each is read more than once by later ones, which
# keeps Spark from evaluating it again for each use.
_STEPS = {
    "words": rf"regexp_extract_all(text, r'[^{WORD_SPACE}]+', 0)",
    "lines": rf"filter(split(text, '\n'), line -> line rlike r'[^{WORD_SPACE}]')",
    # Three-word windows as (hash, place), in order: equal windows become neighbours.
    "windows": """if(size(words) < 3, array(), sort_array(transform(sequence(0, size(words) - 3),
        i -> struct(xxhash64(get(words, i), get(words, i + 1), get(words, i + 2)) as hash, i as place))))""",
    # Places of windows found twice or more.
    "places": """sort_array(transform(
        filter(windows, (w, i) -> w.hash <=> get(windows, i - 1).hash or w.hash <=> get(windows, i + 1).hash), w -> w.place))""",
}

_MEASURES = {
    "n_words": "size(words)",
    "word_chars": rf"length(regexp_replace(text, r'[{WORD_SPACE}]+', ''))",
    "n_symbols": "length(text) - length(regexp_replace(text, '[#*$%&|<>]+', ''))",
    "n_shouts": "length(text) - length(replace(text, '!', ''))",
    "n_stop_words": "size(filter(words, w -> lower(w) in ({})))".format(", ".join(f"'{w}'" for w in dict.fromkeys(STOP_WORDS))),
    "n_lines": "size(lines)",
    "n_dup_lines": "size(lines) - size(array_distinct(lines))",
    # Each repeated window adds the words that the one before it did not cover.
    "n_repeat_words": "aggregate(places, named_struct('sum', 0L, 'last', -3), (a, p) -> named_struct('sum', a.sum + least(3, p - a.last), 'last', p), a -> a.sum)",
}


def with_measures(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures of a text column as long columns.

    Other columns stay, except that a measure replaces a column of its name.
    Two different windows of one text count as equal only if their 64-bit hashes
    agree, whatever its length.
    """
    kept = [c for c in documents.columns if c not in _MEASURES]
    frame = documents.select(F.struct(*[documents[f"`{c}`"] for c in kept]).alias("row"), F.coalesce(documents[f"`{text}`"], F.lit("")).alias("text"))
    for name, step in _STEPS.items():
        frame = frame.withColumn(name, F.expr(step))
    return frame.select("row.*", *[F.expr(m).cast("long").alias(name) for name, m in _MEASURES.items()])


def judge(rules: tuple[Rule, ...] = RULES) -> Column:
    """Whether all rules hold, as one expression over the measures.

    A ratio with nothing to divide by is 0."""
    verdict = F.lit(True)
    for rule in rules:
        value = F.col(rule.measure).cast("double")
        if rule.per:
            value = F.when(F.col(rule.per) > 0, value / F.col(rule.per)).otherwise(0.0)
        if rule.low is not None:
            verdict &= value >= rule.low
        if rule.high is not None:
            verdict &= value <= rule.high
    return verdict
