"""Passages that occur earlier in the collection, found by recompression.

Texts are rewritten in rounds: runs of one word, then chosen pairs of
neighbours, are replaced by a symbol named by its content.  Whether two
neighbours are paired depends on their names alone, so equal passages get
equal symbols everywhere but near their ends, in every task, without exchange.

Each symbol knows how many words to its left and right had a say in it.  A
window of words is filed under one of the symbols that it settles by itself,
so equal windows are filed alike.  Windows in a row with one symbol form a
group, and Spark compares groups in place of single windows:

* a symbol found in one document only: none of its windows is in another;
* equal groups: every window is repeated in all documents but the first;
* different groups under one symbol (the ends of repeated passages): their
  windows are compared one by one, for the first document of each group only.

Windows that repeat within one document are found when it is rewritten.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.rows import map_texts, pieces, ship_package, stored
from tillroll.llm.words import Sequences, Words, mixed, split_words, word_hashes

ROUNDS = 3
_NAME = np.uint64(0x9E3779B97F4A7C15)


class Groups(NamedTuple):
    """Groups of windows in a row: the text they are in, the first window and
    the number of windows, the symbol they are filed under, and the content
    of all of them together."""

    owner: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    symbol: np.ndarray
    content: np.ndarray


def symbols(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words ``[left, right)`` that settle each symbol of the last round,
    in order.  They reach beyond the text where its end had a say."""
    n = len(hashes)
    counts = np.diff(first)
    opens, closes = np.zeros(n, bool), np.zeros(n, bool)
    opens[first[:-1][counts > 0]] = True
    closes[first[1:][counts > 0] - 1] = True

    # Runs of one word; where they end shows in the words beside them.
    begins = opens.copy()
    begins[1:] |= hashes[1:] != hashes[:-1]
    start = np.flatnonzero(begins)
    end = np.append(start[1:], n)
    name = mixed(hashes[start] + (end - start).astype(np.uint64) * _NAME)
    left, right = start - 1, end + 1
    opens, closes = opens[start], closes[end - 1]

    for turn in range(ROUNDS):
        # Names fall into two halves; one of the first half joins a
        # neighbour of the second half on its right.
        second = (mixed(name + np.uint64(turn + 1)) & np.uint64(1)).astype(bool)
        joins = np.zeros(len(name), bool)
        joins[:-1] = ~second[:-1] & second[1:] & ~closes[:-1]
        joined = np.zeros(len(name), bool)
        joined[1:] = joins[:-1]
        after = np.append(right[1:], n + 1)
        before = np.append(-1, left[:-1])
        outside_left, outside_right = left.copy(), right.copy()
        outside_left[opens] = np.minimum(left[opens], start[opens] - 1)
        outside_right[closes] = np.maximum(right[closes], end[closes] + 1)
        new_left = np.where(second & ~joined, np.where(opens, outside_left, before), left)
        new_right = np.where(second, right, np.where(closes, outside_right, after))
        new_name, new_end, new_closes = name.copy(), end.copy(), closes.copy()
        at = np.flatnonzero(joins)
        new_name[at] = mixed(name[at] * _NAME + name[at + 1])
        new_end[at], new_closes[at] = end[at + 1], closes[at + 1]
        keep = ~joined
        name, start, end = new_name[keep], start[keep], new_end[keep]
        left, right, opens, closes = new_left[keep], new_right[keep], opens[keep], new_closes[keep]
    return left, right


def window_groups(words: Words, size: int) -> tuple[Groups, Sequences]:
    """All windows of ``size`` words of the texts, in groups."""
    hashes, first = word_hashes(words), words.first
    sequences = Sequences(hashes)
    number = np.maximum(words.counts - size + 1, 0)
    owner = np.repeat(np.arange(len(number)), number)
    window = first[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(number) - number, number)
    if not len(window):
        none = np.zeros(0, np.int64)
        return Groups(none, none, none, none.astype(np.uint64), none.astype(np.uint64)), sequences
    left, right = symbols(hashes, first)
    usable = (right - left <= size) & (left >= 0) & (right <= len(hashes))
    left, right = left[usable], right[usable]
    name = sequences.of(left, right)
    # The symbols settled within a window are neighbours; the least name wins.
    low, high = np.searchsorted(left, window), np.searchsorted(right, window + size, side="right")
    chosen = np.where(low < high, low, -1)
    for step in range(1, int((high - low).max(initial=0))):
        other = np.flatnonzero(low + step < high)
        closer = name[low[other] + step] < name[chosen[other]]
        chosen[other[closer]] = low[other[closer]] + step
    # A window that settles no symbol is a group of its own.
    new = np.ones(len(window), bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | (chosen[1:] < 0) | (owner[1:] != owner[:-1])
    begin = np.flatnonzero(new)
    windows = np.diff(np.append(begin, len(window)))
    start = window[begin]
    content = sequences.of(start, start + windows + size - 1)
    picked = chosen[begin]
    symbol = np.where(picked >= 0, name[picked] if len(name) else content, content)
    return Groups(owner[begin], start, windows, symbol, content), sequences


def _each(start: np.ndarray, number: np.ndarray) -> np.ndarray:
    """``start``, ``start + 1`` and so on, ``number`` of them, for each."""
    return np.repeat(start - (np.cumsum(number) - number), number) + np.arange(int(number.sum()))


def _list_members(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The row and value of all entries of a column of lists of numbers."""
    lists = pa.array(lists.to_pylist(), lists.type) if lists.offset else lists
    sizes = np.diff(lists.offsets.to_numpy())
    sizes[lists.is_null().to_numpy(zero_copy_only=False)] = 0
    return np.repeat(np.arange(len(lists)), sizes), lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)


def _marked(owner: np.ndarray, value: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Whether the list of a value's row holds it."""
    rows, members = _list_members(lists)
    wanted = np.unique(mixed(members.view(np.uint64) ^ mixed(rows.astype(np.uint64))))
    return np.isin(mixed(value.view(np.uint64) ^ mixed(owner.astype(np.uint64))), wanted)


def repeated_words(texts: pa.Array, groups: pa.Array, windows: pa.Array, size: int) -> tuple[Words, np.ndarray]:
    """The words of the texts, and whether a window over them is in the lists
    or occurs earlier in the same text."""
    words = split_words(texts)
    found, sequences = window_groups(words, size)
    covered = np.zeros(len(words.starts) + 1, np.int64)

    def cover(starts: np.ndarray, ends: np.ndarray) -> None:
        np.add.at(covered, starts, 1)
        np.add.at(covered, ends, -1)

    whole = _marked(found.owner, found.content, groups)
    cover(found.start[whole], found.start[whole] + found.windows[whole] + size - 1)
    window = _each(found.start, found.windows)
    owner = np.repeat(found.owner, found.windows)
    content = sequences.of(window, window + size)
    order = np.lexsort((window, content, owner))
    again = np.zeros(len(window), bool)
    again[order[1:]] = (content[order[1:]] == content[order[:-1]]) & (owner[order[1:]] == owner[order[:-1]])
    again |= _marked(owner, content, windows)
    cover(window[again], window[again] + size)
    return words, np.cumsum(covered[:-1]) > 0


def find_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 20) -> DataFrame:
    """``(key, text, groups, windows)``: each document with the fingerprints
    of the window groups and single windows that a document with a smaller
    key has too.  Documents without an id are not compared with others, and
    those that share an id are taken for one document."""
    ship_package(docs.sparkSession)
    ids = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    named = ids.where("doc is not null")

    def filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in pieces(batch, 1):
                found = window_groups(split_words(some.column(1)), size)[0]
                yield pa.RecordBatch.from_arrays(
                    [some.column(0).take(pa.array(found.owner)), pa.array(found.symbol.view(np.int64)),
                     pa.array(found.content.view(np.int64))], ["doc", "symbol", "content"])

    groups = stored(named.mapInArrow(filed, "doc long, symbol long, content long"), "window-groups")
    # Symbols of more than one document, and whether all groups are equal.
    shared = stored(groups.groupBy("symbol").agg(
        F.min("doc").alias("first"), F.max("doc").alias("last"), F.min("content").alias("_a"), F.max("content").alias("_b"),
    ).where("first < last").select("symbol", "first", (F.col("_a") == F.col("_b")).alias("equal")), "shared-symbols")
    groups = stored(groups.join(shared.hint("merge"), "symbol"), "shared-groups")
    repeated = groups.where("equal and doc > first").select("doc", "content")
    differing = groups.where("not equal")
    kinds = stored(differing.groupBy("symbol", "content").agg(F.min("doc").alias("first_doc")), "group-kinds")
    repeated = repeated.union(differing.join(kinds.hint("merge"), ["symbol", "content"]).where(
        "doc > first_doc").select("doc", "content"))

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in pieces(batch, 1):
                found, sequences = window_groups(split_words(some.column(1)), size)
                use = _marked(found.owner, found.content, some.column(2))
                window = _each(found.start[use], found.windows[use])
                yield pa.RecordBatch.from_arrays(
                    [some.column(0).take(pa.array(np.repeat(found.owner[use], found.windows[use]))),
                     pa.array(sequences.of(window, window + size).view(np.int64))], ["doc", "window"])

    # A document's lists are no longer than the document.
    firsts = kinds.groupBy(F.col("first_doc").alias("doc")).agg(F.collect_set("content").alias("contents"))
    windows = stored(named.join(firsts.hint("merge"), "doc").select("doc", "text", "contents").mapInArrow(
        single, "doc long, window long"), "single-windows")
    common = stored(windows.groupBy("window").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where(
        "first < last").select("window", "first"), "common-windows")
    later = windows.join(common.hint("merge"), "window").where("doc > first").select("doc", "window")
    marks = repeated.select("doc", "content", F.lit(None).cast("long").alias("window")).unionByName(
        later.select("doc", F.lit(None).cast("long").alias("content"), "window"))
    marks = stored(marks.groupBy("doc").agg(F.collect_set("content").alias("groups"),
                                            F.collect_set("window").alias("windows")), "repeated-passages")
    return ids.join(marks.hint("merge"), "doc", "left").select(F.col("doc").alias(key), F.col("text").alias(text), "groups", "windows")


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 20) -> DataFrame:
    """``(key, n_words, n_removed, kept)``: each text without the words of
    passages of ``size`` words and more that also start earlier: in a document
    with a smaller key, or further up in the same one.  The kept words are
    joined by one space.  Null texts have no words."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in pieces(batch, 1):
                words, gone = repeated_words(some.column(1), some.column(2), some.column(3), size)
                total = np.concatenate(([0], np.cumsum(gone)))
                removed = total[words.first[1:]] - total[words.first[:-1]]
                keep = np.flatnonzero(~gone)
                # Kept words and one separator after each, as new texts.
                lengths = words.ends[keep] - words.starts[keep] + 1
                ends = np.concatenate(([0], np.cumsum(lengths)))
                data = np.append(words.data, np.uint8(32))[_each(words.starts[keep], lengths)]
                data[ends[1:] - 1] = 32
                bounds = ends[np.searchsorted(keep, words.first)]
                raw = data.tobytes()
                kept = [raw[a: b - 1 if b > a else b].decode() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), pa.array(words.counts), pa.array(removed), pa.array(kept, pa.string())],
                    ["doc", "n_words", "n_removed", "kept"])

    found = find_repeats(docs, key, text, size)
    return found.mapInArrow(cut, "doc long, n_words long, n_removed long, kept string").withColumnRenamed("doc", key)
