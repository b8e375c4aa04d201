"""Passages of benchmark items in documents.

Words are runs of letters and digits, with A-Z folded.  Every 13 words in a
row of an item (or the whole item, if it is shorter) form a window, and one
Aho-Corasick automaton over all windows finds them in one pass over each
normalised text.  Matches are mapped back to the word numbers of the text.
"""

from __future__ import annotations

import uuid

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.rows import map_texts
from tillroll.llm.words import LOWER_CASE, NOT_ALPHANUMERIC

# Lower-case letters, digits and all bytes of non-ASCII characters stay; any
# other byte becomes a space.
NORMALISED = bytes(np.where(NOT_ALPHANUMERIC[LOWER_CASE], 0x20, LOWER_CASE).astype(np.uint8))

_automata: dict[str, ahocorasick.Automaton | None] = {}


def _kept_automaton(name: str, shared, size: int) -> ahocorasick.Automaton | None:
    """The automaton of the broadcast items, built once in each worker."""
    if name not in _automata:
        _automata.clear()
        _automata[name] = window_automaton(shared.value, size)
    return _automata[name]


def _words(text: str) -> list[bytes]:
    return text.encode().translate(NORMALISED).split()


def _line(words: list[bytes]) -> str:
    """The words with a space before and after each, one character a byte."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def window_automaton(items: list[tuple[str | None, str]], size: int) -> ahocorasick.Automaton | None:
    """An automaton whose matches give a window's number of words and items."""
    owners: dict[str, tuple[int, set]] = {}
    for item, text in items:
        words = _words(text)
        for i in range(max(1, len(words) - size + 1) if words else 0):
            window = words[i: i + size]
            pattern = _line(window)
            owners.setdefault(pattern, (len(window), set()))[1].add(item)
    if not owners:
        return None
    automaton = ahocorasick.Automaton()
    for pattern, (length, ids) in owners.items():
        automaton.add_word(pattern, (length, frozenset(ids)))
    automaton.make_automaton()
    return automaton


def find_windows(automaton, text: str | None) -> tuple[int, list[int], list[str]]:
    """The number of words of ``text``, the numbers of the words inside
    windows, and the items those belong to."""
    words = _words(text or "")
    if automaton is None or not words:
        return len(words), [], []
    matches = list(automaton.iter(_line(words)))
    if not matches:
        return len(words), [], []
    ends = np.cumsum([len(w) + 1 for w in words])
    hit = np.zeros(len(words), bool)
    items: set = set()
    for end, (length, ids) in matches:
        last = int(np.searchsorted(ends, end))
        hit[last - length + 1: last + 1] = True
        items |= ids
    return len(words), np.flatnonzero(hit).tolist(), sorted(i for i in items if i is not None)


def find_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", keep: list[str] | None = None,
                       item: str = "item_id", item_text: str = "text", window: int = 13,
                       automaton_bytes: int = 4 << 20) -> DataFrame:
    """``docs`` with ``n_words``, ``hits`` (the numbers of the words inside
    benchmark windows, ascending) and ``items`` (the ids of the items found,
    as strings in order).

    Benchmarks are sent to the executors in parts of about
    ``automaton_bytes`` of text, each with an automaton of its own.  One part
    is the rule; the results of several are united by document.  Null texts
    have no words; an item without an id marks words but is not listed.
    """
    keep = docs.columns if keep is None else keep
    items = benchmark.where(F.col(item_text).isNotNull()).select(
        F.col(item).cast("string").alias("id"), F.col(item_text).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-size // automaton_bytes))
    fields = [("n_words", T.LongType()), ("hits", T.ArrayType(T.IntegerType())), ("items", T.ArrayType(T.StringType()))]
    results = []
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).collect()
        shared = docs.sparkSession.sparkContext.broadcast(sorted(((r["id"], r["text"]) for r in rows), key=str))

        def scan(texts: pa.Array, shared=shared, name=uuid.uuid4().hex) -> list[pa.Array]:
            automaton = _kept_automaton(name, shared, window)
            found = [find_windows(automaton, t) for t in texts.to_pylist()]
            return [pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.list_(pa.int32())),
                    pa.array([f[2] for f in found], pa.list_(pa.string()))]

        results.append(map_texts(docs, text, keep, fields, scan))
    if parts == 1:
        return results[0]
    kept = [c for c in keep if c not in ("n_words", "hits", "items")]
    united = results[0]
    for more in results[1:]:
        united = united.unionByName(more)
    # Equal rows have equal results, so each is united once and repeated.
    return united.groupBy(*[F.col(f"`{c}`") for c in kept], "n_words").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("hits")))).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        F.expr(f"cast(count(1) / {parts} as int)").alias("_times"),
    ).withColumn("_copy", F.explode(F.sequence(F.lit(1), "_times"))).drop("_times", "_copy")


def is_contaminated(hits, words, share: int = 20):
    """At least one word in ``share`` lies inside a benchmark window."""
    return (F.size(hits) > 0) & (share * F.size(hits) >= words)
