"""Text quality from rules that may be wrong.

Each rule looks at one property of a text and votes for good or poor, or
abstains where the property says little.  Keeping only texts that pass every
rule would lose a good text for one false alarm.  Here the true quality is
taken as unknown: expectation-maximisation finds how often each rule votes
right on good and on poor texts, from where the rules agree, and gives each
text the probability that it is good.  No labels are needed.

A text's votes are a number below three to the power of the rules, so the
documents are counted by their votes in Spark, and the estimates come from
these counts of the whole collection, whatever its size.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.rows import map_texts, text_offsets
from tillroll.llm.spans import SpanTable
from tillroll.llm.words import Words, split_words

WINDOW = 3
SYMBOLS = b"#*$%&|<>"
# Columns of text_measures, all counts.
MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_doubled_words",
            "n_plain_words", "n_capitals", "n_exclamations"]


class Rule(NamedTuple):
    """Votes on ``count / of``: good up to ``good``, poor from ``poor`` on and
    nothing between.  For a property that good texts have, ``poor`` is the
    smaller one.  Rules abstain where ``of`` is below ``least``."""

    count: str
    of: str
    good: float
    poor: float
    least: int = 1


RULES = [
    Rule("n_symbols", "n_words", 0.02, 0.1),
    Rule("n_exclamations", "n_words", 0.05, 0.3),
    Rule("n_capitals", "word_chars", 0.08, 0.3, 30),
    Rule("n_repeat_words", "n_words", 0.15, 0.4, 20),
    Rule("n_doubled_words", "n_words", 0.03, 0.15, 10),
    Rule("n_dup_lines", "n_lines", 0.1, 0.35, 4),
    Rule("n_plain_words", "n_words", 0.9, 0.7, 5),
    Rule("word_chars", "n_words", 8.0, 12.0, 5),
]
GOOD, POOR = 1, 2  # votes; 0 abstains


def _marked(marks: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(marks))


_SYMBOL, _EXCLAMATION, _CAPITAL = _marked(SYMBOLS), _marked(b"!"), _marked(bytes(range(0x41, 0x5B)))
_CONTINUED = _marked(bytes(range(0x80, 0xC0)))
# Letters, and all characters beyond ASCII.
_LETTER = _marked(bytes([*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]))
_PUNCTUATION = _marked(b".,;:?!)\"'")


def _repeated_words(names: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Marks the words inside windows of ``WINDOW`` words that occur twice or
    more in their text.  ``names`` has one number for equal words of a text."""
    edges = np.zeros(len(names) + 1, np.int64)
    if len(names) >= WINDOW:
        inside = np.flatnonzero(owner[: 1 - WINDOW] == owner[WINDOW - 1:])
        key = names[inside]
        for place in range(1, WINDOW):
            # Numbering the shorter windows keeps the products below 2**63.
            key = np.unique(key, return_inverse=True)[1] * np.int64(len(names)) + names[inside + place]
        _, number, times = np.unique(key, return_inverse=True, return_counts=True)
        again = inside[times[number] > 1]
        edges[again] += 1
        edges[again + WINDOW] -= 1
    return edges[:-1].cumsum() > 0


def text_measures(texts: pa.Array) -> list[np.ndarray]:
    """The ``MEASURES`` of each text."""
    words, offsets, n = split_words(texts), text_offsets(texts)[1], len(texts)
    data, starts, ends = words.data, words.starts, words.ends
    owner = np.repeat(np.arange(n), words.counts)
    names = SpanTable(data, starts, ends, owner).equal_to()

    def characters(mark: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mark[data]), offsets))

    def of_words(mark: np.ndarray) -> np.ndarray:
        return np.bincount(owner[mark], minlength=n)

    # Lines lie between line feeds and the ends of texts; only those with a word count.
    feeds = np.flatnonzero(data == 0x0A)
    begins, stops = np.sort(np.concatenate((feeds + 1, offsets[:-1]))), np.sort(np.concatenate((feeds, offsets[1:])))
    line = np.searchsorted(begins, starts, side="right") - 1
    first = np.flatnonzero(np.diff(line, prepend=-1))
    lines = SpanTable(data, begins[line[first]], stops[np.searchsorted(stops, starts[first], side="right")], owner[first]).equal_to()
    copied = np.bincount(owner[first][lines != np.arange(len(lines))], minlength=n)

    letters = np.concatenate(([0], np.cumsum(_LETTER[data])))
    spelt = letters[ends] - letters[starts]
    plain = (spelt > 0) & (spelt + _PUNCTUATION[data[ends - 1]] == ends - starts)
    size = np.bincount(owner, ends - starts, n).astype(np.int64)
    return [words.counts, size - characters(_CONTINUED), characters(_SYMBOL), np.bincount(owner[first], minlength=n), copied,
            of_words(_repeated_words(names, owner)), of_words(np.concatenate(([False], names[1:] == names[:-1]))[: len(names)]),
            of_words(plain), characters(_CAPITAL), characters(_EXCLAMATION)]


def measure_texts(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the columns ``MEASURES``: words and their code points;
    characters of ``SYMBOLS``; lines with a word and those equal to an earlier
    one; words in windows of three words that occur again in the text; words
    equal to the one before; words of letters alone; capitals A-Z and
    exclamation marks.  They are all 0 for null and empty texts."""

    def measure(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(found, pa.int64()) for found in text_measures(texts)]

    return map_texts(docs, text, docs.columns if keep is None else keep, [(n, T.LongType()) for n in MEASURES], measure)


def rule_votes(rules: list[Rule]) -> list[Column]:
    """The vote of each rule on a row with ``MEASURES``."""

    def vote(rule: Rule) -> Column:
        value, share = F.col(rule.count), F.col(rule.of)
        rising = rule.poor > rule.good
        good = value <= rule.good * share if rising else value >= rule.good * share
        poor = value >= rule.poor * share if rising else value <= rule.poor * share
        return F.when(share < rule.least, 0).when(good, GOOD).when(poor, POOR).otherwise(0)

    return [vote(rule) for rule in rules]


class RuleModel(NamedTuple):
    """``good`` is the share of good texts.  ``right[quality, rule]`` is how
    often a rule that does not abstain votes right on good (0) and on poor
    texts (1)."""

    rules: list[Rule]
    good: float
    right: np.ndarray


def estimate(votes: np.ndarray, counts: np.ndarray, rules: list[Rule], rounds: int = 200) -> RuleModel:
    """Expectation-maximisation over distinct rows of ``votes``, found in
    ``counts`` texts each.  It starts from all texts without a vote against
    them as good.

    Few texts say little, so the estimates also count made-up votes: 20 on
    good texts, of which 19 are right, and 2 on poor texts, one of them right.
    A rule's vote against a text never speaks for it.
    """
    said_good, said_poor = votes == GOOD, votes == POOR
    chance = np.where(said_poor.any(axis=1), 0.1, 0.9)
    share, right = 0.9, np.full((2, len(rules)), 0.5)
    for _ in range(rounds):
        good, poor = counts * chance, counts * (1 - chance)
        share = (good.sum() + 0.9) / (counts.sum() + 1)
        right[0] = (good @ said_good + 19) / (good @ (said_good | said_poor) + 20)
        right[1] = (poor @ said_poor + 1) / (poor @ (said_good | said_poor) + 2)
        right[1] = np.maximum(right[1], 1 - right[0])
        before, chance = chance, 1 / (1 + np.exp(-_margin(share, right, said_good, said_poor)))
        if np.abs(chance - before).max(initial=0) < 1e-9:
            break
    return RuleModel(rules, float(share), right)


def _margin(share: float, right: np.ndarray, said_good: np.ndarray, said_poor: np.ndarray) -> np.ndarray:
    for_good, for_poor = np.log(right[0] / (1 - right[1])), np.log((1 - right[0]) / right[1])
    return np.log(share / (1 - share)) + said_good @ for_good + said_poor @ for_poor


def fit_rules(measured: DataFrame, rules: list[Rule] = RULES) -> RuleModel:
    """How reliable each rule is on all rows of ``measured``.  The driver gets
    one row for each combination of votes."""
    names = [f"_{i}" for i in range(len(rules))]
    found = measured.select(*[v.alias(n) for v, n in zip(rule_votes(rules), names)]).groupBy(*names).agg(
        F.count(F.lit(1)).alias("n")).orderBy(*names).toPandas()
    return estimate(found[names].to_numpy(np.int64), found["n"].to_numpy(float), rules)


def good_chance(model: RuleModel) -> Column:
    """The probability, from 0 to 1, that a row with ``MEASURES`` is a good
    text."""
    one = np.eye(len(model.rules), dtype=bool)
    none = np.zeros_like(one)
    prior = np.log(model.good / (1 - model.good))
    for_good, for_poor = (_margin(model.good, model.right, *said) - prior for said in ((one, none), (none, one)))
    margin = F.lit(float(prior))
    for vote, up, down in zip(rule_votes(model.rules), for_good, for_poor):
        margin = margin + F.when(vote == GOOD, float(up)).when(vote == POOR, float(down)).otherwise(0.0)
    return 1 / (1 + F.exp(-margin))
