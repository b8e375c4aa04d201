"""Language identification with a small convolutional network over bytes.

A window of ``WINDOW`` bytes is read as a row of learned byte vectors.
Filters of several widths slide over it, each keeps its highest response, and
a softmax layer turns these into one probability for each language.  A text
is cut into windows from end to end, and the probabilities of its windows are
averaged by length.  Training and prediction use numpy.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.rows import map_texts, text_offsets
from tillroll.llm.words import LOWER_CASE

WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS = 16
BYTE_SIZE = 8
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    languages: list[str]
    letters: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


def windows_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of the texts (zeros after the end), the text each belongs
    to and its length in bytes."""
    data, offsets = text_offsets(texts)
    sizes = np.diff(offsets)
    number = -(-sizes // WINDOW)
    owner = np.repeat(np.arange(len(texts)), number)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(number) - number, number)
    length = np.minimum(sizes[owner] - place * WINDOW, WINDOW)
    grid = np.zeros((len(owner), WINDOW), np.uint8)
    inside = np.arange(WINDOW) < length[:, None]
    grid[inside] = LOWER_CASE[data]
    return grid, owner, length


def _patches(letters: np.ndarray, grid: np.ndarray) -> np.ndarray:
    """The byte vectors of every ``max(WIDTHS)`` neighbouring bytes."""
    vectors = letters[grid]
    wide = max(WIDTHS)
    shape = (len(grid), WINDOW - wide + 1, wide * BYTE_SIZE)
    row, column, item = vectors.strides
    return np.lib.stride_tricks.as_strided(vectors, shape, (row, column, item))


def _respond(model: LanguageModel, grid: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    patches = _patches(model.letters, grid)
    flat = np.ascontiguousarray(patches).reshape(-1, patches.shape[2])
    return patches, (flat @ model.filters).reshape(len(grid), patches.shape[1], -1)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def probabilities(model: LanguageModel, grid: np.ndarray, block: int = 256) -> np.ndarray:
    """One row of language probabilities for each window."""
    out = np.empty((len(grid), len(model.languages)), np.float32)
    for at in range(0, len(grid), block):
        pooled = np.maximum(_respond(model, grid[at: at + block])[1].max(axis=1) + model.filter_bias, 0)
        out[at: at + block] = _softmax(pooled @ model.output + model.output_bias)
    return out


def train(grid: np.ndarray, target: np.ndarray, languages: list[str], steps: int = 500, batch: int = 128,
          rate: float = 0.004, seed: int = 3) -> LanguageModel:
    """A model from windows and the index of each one's language."""
    rng = np.random.default_rng(seed)
    wide, total = max(WIDTHS), FILTERS * len(WIDTHS)
    # Narrow filters ignore the last bytes of a patch.
    used = np.zeros((wide * BYTE_SIZE, total), np.float32)
    for i, width in enumerate(WIDTHS):
        used[: width * BYTE_SIZE, i * FILTERS: (i + 1) * FILTERS] = 1
    letters = rng.normal(0, 0.5, (256, BYTE_SIZE)).astype(np.float32)
    letters[0] = 0
    parts = [letters, rng.normal(0, 0.2, used.shape).astype(np.float32) * used, np.zeros(total, np.float32),
             rng.normal(0, 0.1, (total, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32)]
    mean, spread = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    for step in range(1, steps + 1):
        rows = rng.integers(0, len(grid), batch)
        model = LanguageModel(languages, *parts)
        patches, response = _respond(model, grid[rows])
        at = response.argmax(axis=1)
        one = np.arange(batch)[:, None]
        pooled = np.maximum(response[one, at, np.arange(total)] + model.filter_bias, 0)
        error = _softmax(pooled @ model.output + model.output_bias)
        error[np.arange(batch), target[rows]] -= 1
        error /= batch
        back = (error @ model.output.T) * (pooled > 0)
        best = patches[one, at]
        to_bytes = (back[:, :, None] * model.filters.T[None]).reshape(batch, total, wide, BYTE_SIZE)
        which = grid[rows][one[:, :, None], at[:, :, None] + np.arange(wide)].ravel()
        to_letters = np.stack([np.bincount(which, to_bytes[..., d].ravel(), 256) for d in range(BYTE_SIZE)], axis=1)
        to_letters[0] = 0
        slopes = [to_letters, np.einsum("bfk,bf->kf", best, back, optimize=True) * used, back.sum(axis=0),
                  pooled.T @ error, error.sum(axis=0)]
        for i, slope in enumerate(slopes):
            mean[i] = 0.9 * mean[i] + 0.1 * slope
            spread[i] = 0.99 * spread[i] + 0.01 * slope ** 2
            parts[i] = (parts[i] - rate * (mean[i] / (1 - 0.9 ** step))
                        / (np.sqrt(spread[i] / (1 - 0.99 ** step)) + 1e-7)).astype(np.float32)
    return LanguageModel(languages, *parts)


def fit_languages(docs: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id",
                  most_texts: int = 600) -> LanguageModel:
    """Train on about ``most_texts`` texts of each language in ``docs``,
    drawn by a hash of their key.  Rows without a language teach nothing."""
    known = docs.where(F.col(language).isNotNull() & F.col(text).isNotNull())
    found = {r[0]: r[1] for r in known.groupBy(language).count().collect()}
    if not found:
        return LanguageModel([], *[np.zeros(0, np.float32)] * 5)
    rates = F.create_map(*[F.lit(x) for name, n in found.items() for x in (name, min(1.0, most_texts / n))])
    drawn = F.pmod(F.xxhash64(key, F.lit("language")), F.lit(1 << 30)) / float(1 << 30) < rates[F.col(language)]
    table = known.where(drawn).select(F.col(text).alias("text"), F.col(language).alias("language"),
                                      F.xxhash64(key).alias("order")).toArrow()
    table = table.sort_by([("order", "ascending"), ("text", "ascending")])
    languages = sorted(found)
    names = np.array([languages.index(x) for x in table.column("language").to_pylist()], int)
    grid, owner, length = windows_of(table.column("text").combine_chunks())
    # Each language gets as many windows as the others, short ones included.
    rng = np.random.default_rng(5)
    target = names[owner]
    chosen = np.concatenate([rng.choice(np.flatnonzero(target == i), 3000) for i in range(len(languages))
                             if (target == i).any()] or [np.zeros(0, int)])
    if not len(chosen):
        return LanguageModel([], *[np.zeros(0, np.float32)] * 5)
    return train(grid[chosen], target[chosen], languages)


def predict(model: LanguageModel, texts: pa.Array) -> tuple[list[str], np.ndarray]:
    """The language of each text and its probability; ``und`` and 0 for
    null, for texts without a letter, and without a trained language."""
    letters = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
    if not model.languages:
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    grid, owner, length = windows_of(texts)
    weighted = probabilities(model, grid) * length[:, None]
    total = np.stack([np.bincount(owner, weighted[:, i], len(texts)) for i in range(len(model.languages))], axis=1)
    share = total / np.maximum(total.sum(axis=1, keepdims=True), 1e-9)
    best = share.argmax(axis=1)
    names = [model.languages[i] if ok else UNKNOWN for i, ok in zip(best, letters)]
    return names, np.where(letters, np.clip(share.max(axis=1), 0, 1), 0.0)


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, as :func:`predict` has them."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def name(texts: pa.Array) -> list[pa.Array]:
        names, score = predict(shared.value, texts)
        return [pa.array(names, pa.string()), pa.array(score, pa.float64())]

    return map_texts(docs, text, docs.columns if keep is None else keep,
                     [("lang_pred", T.StringType()), ("score", T.DoubleType())], name)


def in_fold(key: str | Column, parts: int, fold: int) -> Column:
    """Whether the CRC-32 of the key, written as text, leaves ``fold`` when
    divided by ``parts``: splits rows for training and testing.  A null key
    is in no fold."""
    key = F.col(key) if isinstance(key, str) else key
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % parts == fold, F.lit(False))
