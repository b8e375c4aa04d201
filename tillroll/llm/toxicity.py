"""Toxicity scores from positive and unlabelled texts.

A list of texts confirmed as toxic is never complete, so unlabelled texts
cannot be taken for clean ones.  The classifier is therefore trained on
confirmed toxic examples and on unlabelled texts with the non-negative
positive-unlabelled risk: with ``prior`` the share of toxic texts, the loss
of the unlabelled texts as negatives is lowered by ``prior`` times the loss
of the positives as negatives, and where this estimate falls below zero the
step is turned back, which keeps the model from learning the examples by
heart.

The model is linear over the distinct words of a text and the beginnings of
those words.  It is trained with numpy on a bounded sample and scores whole
texts in batches on the executors.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.rows import map_texts, pieces
from tillroll.llm.words import LOWER_CASE, NOT_ALPHANUMERIC, Words, mixed, split_words, word_hashes

FEATURE_BITS = 18
PREFIX_BYTES = (5, 7, 9)
# Texts with this score and above are taken for toxic.
TOXIC = 0.7


class ToxicityModel(NamedTuple):
    """``weights`` has one entry for each feature, most of them zero."""

    weights: np.ndarray
    bias: float


def text_features(texts: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of each text, or those marked in ``wanted``, as
    (text index, feature) in order."""
    words = split_words(texts, NOT_ALPHANUMERIC, LOWER_CASE)
    owner = np.repeat(np.arange(len(texts), dtype=np.int64), words.counts)
    lengths = words.ends - words.starts
    found = []
    for size in (0, *PREFIX_BYTES):
        rows = np.flatnonzero(lengths > size)
        ends = words.starts[rows] + size if size else words.ends
        cut = Words(words.data, words.starts[rows], ends, words.first)
        feature = (mixed(word_hashes(cut) + np.uint64(size)) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
        if wanted is not None:
            use = wanted[feature]
            rows, feature = rows[use], feature[use]
        found.append((owner[rows] << FEATURE_BITS) | feature)
    pairs = np.unique(np.concatenate(found))
    return pairs >> FEATURE_BITS, pairs & ((1 << FEATURE_BITS) - 1)


def telling_features(owner: np.ndarray, feature: np.ndarray, positive: np.ndarray, most: int = 300,
                     least_ratio: float = 2.5) -> np.ndarray:
    """The features found in clearly more of the positive texts than of the
    others: at most ``most``, by the difference in standard errors.  With few
    positives, all other features would only be learnt by heart."""
    toxic = positive[owner]
    n_toxic, n_rest = positive.sum(), (~positive).sum()
    with_toxic = np.bincount(feature[toxic], minlength=1 << FEATURE_BITS)
    with_rest = np.bincount(feature[~toxic], minlength=1 << FEATURE_BITS)
    share, rest = with_toxic / n_toxic, (with_rest + 0.5) / (n_rest + 1)
    errors = (share - rest) / np.sqrt(rest * (1 - np.minimum(rest, 0.999)) / n_toxic + rest / n_rest)
    errors[(with_toxic < 3) | (share < least_ratio * rest)] = 0
    chosen = np.argsort(-errors, kind="stable")[:most]
    return np.sort(chosen[errors[chosen] > 4])


def train(toxic: pa.Array, unlabelled: pa.Array, prior: float, steps: int = 800, rate: float = 0.05,
          decay: float = 3e-4) -> ToxicityModel:
    """A model from texts confirmed as ``toxic`` and from texts drawn from
    the whole collection, a share ``prior`` of which is toxic too.  Without
    both kinds every text scores ``prior``."""
    model = ToxicityModel(np.zeros(1 << FEATURE_BITS), float(np.log(prior / (1 - prior))))
    if not len(toxic) or not len(unlabelled):
        return model
    positive = np.arange(len(toxic) + len(unlabelled)) < len(toxic)
    texts = pa.concat_arrays([toxic.cast(pa.large_string()), unlabelled.cast(pa.large_string())])
    parts, begin = [], 0
    for part in pieces(pa.RecordBatch.from_arrays([texts], ["text"]), 0):
        owner, feature = text_features(part.column(0))
        parts.append((owner + begin, feature))
        begin += len(part)
    owner, feature = (np.concatenate(x) for x in zip(*parts))
    telling = telling_features(owner, feature, positive)
    use = np.isin(feature, telling)
    table = np.zeros((len(texts), len(telling) + 1), np.float32)
    table[owner[use], np.searchsorted(telling, feature[use])] = 1
    table[:, -1] = 1
    examples, others = table[positive], table[~positive]
    weights = np.zeros(table.shape[1])
    weights[-1] = model.bias
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        m_toxic, m_rest = examples @ weights, others @ weights
        p_toxic, p_rest = 1 / (1 + np.exp(-m_toxic)), 1 / (1 + np.exp(-m_rest))
        # The risk of clean texts: unlabelled ones taken as clean, less the
        # toxic ones among them.
        clean_risk = np.logaddexp(0, m_rest).mean() - prior * np.logaddexp(0, m_toxic).mean()
        clean_slope = others.T @ (p_rest / len(p_rest)) - prior * (examples.T @ (p_toxic / len(p_toxic)))
        if clean_risk >= 0:
            gradient = clean_slope + prior * (examples.T @ ((p_toxic - 1) / len(p_toxic))) + decay * weights
        else:
            gradient = -clean_slope
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient ** 2
        weights -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    model.weights[telling] = weights[:-1]
    return model._replace(bias=float(weights[-1]))


def scores(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    """The chance, from 0 to 1, that each text is toxic."""
    owner, feature = text_features(texts, model.weights != 0)
    margin = np.bincount(owner, model.weights[feature], len(texts)) + model.bias
    return 1 / (1 + np.exp(-np.clip(margin, -500, 500)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "toxic",
                 most_toxic: int = 3000, most_unlabelled: int = 6000) -> ToxicityModel:
    """Train on ``docs`` joined to ``labels`` by ``key``.

    The driver receives about ``most_toxic`` confirmed texts and
    ``most_unlabelled`` texts of the whole collection, drawn by a hash of
    their key, whatever the size of the tables.  ``prior`` is the share of
    toxic texts among the labelled ones.  A null label or key confirms
    nothing; labels that contradict each other count as toxic.
    """
    marks = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).groupBy(key).agg(
        F.max(label).alias("_toxic"))
    total = docs.where(F.col(key).isNotNull()).select(key).join(marks, key, "left").agg(
        F.count(F.lit(1)).alias("rows"), F.count("_toxic").alias("labelled"),
        F.coalesce(F.sum(F.col("_toxic")), F.lit(0)).alias("toxic")).first()
    prior = min(max(total["toxic"] / max(total["labelled"], 1), 0.001), 0.5)

    def sample(rows: DataFrame, found: int, most: int) -> pa.Array:
        drawn = rows.where(_fraction(F.col(key)) < most / max(found, 1)).select(
            F.coalesce(F.col(text), F.lit("")).alias("text"), F.xxhash64(key).alias("_order"))
        table = drawn.toArrow().sort_by([("_order", "ascending"), ("text", "ascending")])
        return table.column("text").combine_chunks()

    present = docs.where(F.col(key).isNotNull())
    # The keys of the toxic sample, about ``most_toxic`` in number, go to the
    # texts, so that the texts need not be shuffled.
    confirmed = present.select(key).join(marks.where(F.col("_toxic") == 1), key, "left_semi").where(
        _fraction(F.col(key)) < most_toxic / max(total["toxic"], 1)).distinct()
    toxic = present.join(F.broadcast(confirmed), key, "left_semi")
    return train(sample(toxic, total["toxic"], most_toxic), sample(present, total["rows"], most_unlabelled), prior)


def _fraction(column: Column) -> Column:
    """A number from 0 to 1 fixed by the value."""
    return F.pmod(F.xxhash64(column, F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with a column ``score``, the chance that the text is toxic.
    Null and empty texts get the score of a text without words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(scores(shared.value, texts))]

    return map_texts(docs, text, docs.columns if keep is None else keep, [("score", T.DoubleType())], score)
