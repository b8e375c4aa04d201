"""Words of many texts at once, and 64-bit fingerprints of words and word
sequences, as numpy arrays."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillroll.llm.rows import text_offsets

# Separators: the space and the ASCII controls from tab to carriage return.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
# Separators: every ASCII character but digits and lower-case letters, for
# texts whose letters A-Z are folded first.
NOT_ALPHANUMERIC = np.array([b < 0x80 and not (0x30 <= b < 0x3A or 0x61 <= b < 0x7B) for b in range(256)])
UNCHANGED = np.arange(256, dtype=np.uint8)
LOWER_CASE = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], np.uint8)


def mixed(x: np.ndarray) -> np.ndarray:
    """The finalising step of splitmix64: spreads every bit over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def random_words(n: int, seed: int) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit numbers."""
    return mixed((np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 32)) * np.uint64(0x9E3779B97F4A7C15))


class Words(NamedTuple):
    """Words of a column of texts.  ``first`` has the index of each text's
    first word, and at its end the number of words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def split_words(texts: pa.Array, separators: np.ndarray = WHITE_SPACE, fold: np.ndarray = UNCHANGED) -> Words:
    """The maximal runs of bytes that are no ``separators`` after ``fold``."""
    data, offsets = text_offsets(texts)
    if fold is not UNCHANGED:
        data = fold[data]
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(separators[data], out=inside[:-1])
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    stops = inside[:-1] & ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins[cuts] = inside[cuts]
    stops[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets))


_place: list[np.ndarray] = [np.zeros(0, np.uint64)]


def _places(n: int) -> np.ndarray:
    """Odd pseudo-random factors, one for each place in a word."""
    if len(_place[0]) < n:
        _place[0] = random_words(max(1024, 2 * n), 1) | np.uint64(1)
    return _place[0]


def word_hashes(words: Words, seed: int = 2) -> np.ndarray:
    """A 64-bit fingerprint of each word's bytes."""
    if not len(words.starts):
        return np.zeros(0, np.uint64)
    lengths = words.ends - words.starts
    before = np.concatenate(([0], np.cumsum(lengths)))
    place = np.arange(before[-1]) - np.repeat(before[:-1], lengths)
    at = place + np.repeat(words.starts, lengths)
    terms = random_words(256, seed)[words.data[at]] * _places(int(lengths.max()))[place]
    return mixed(np.add.reduceat(terms, before[:-1]) + lengths.astype(np.uint64))


class Sequences:
    """Fingerprints of any run of words, from running sums of the word
    fingerprints times powers of an odd number."""

    _powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def __init__(self, hashes: np.ndarray, base: int = 0x5851F42D4C957F2D):
        n = len(hashes) + 1
        if base not in self._powers or len(self._powers[base][0]) < n:
            size = max(1 << 16, 2 * n)
            inverse = pow(base, -1, 1 << 64)
            ups = [np.cumprod(np.concatenate(([np.uint64(1)], np.full(size - 1, b, np.uint64)))) for b in (base, inverse)]
            self._powers[base] = (ups[0], ups[1])
        up, self.down = self._powers[base]
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * up[: n - 1])))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        raw = (self.sums[ends] - self.sums[starts]) * self.down[starts]
        return mixed(raw ^ mixed((ends - starts).astype(np.uint64)))
