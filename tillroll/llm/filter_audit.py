"""How text filters interact: what each removes alone, after others, and at
the cost of which good texts, for every order in which they can be applied.

A table-driven transducer reads the UTF-8 bytes of each text once.  For every
byte a table gives what it means after the state before it: a word begins or
has ended, a capital, a symbol, the rest of a character.  The word spans go
into a hash table that compares bytes (:mod:`tillroll.llm.spans`), which
counts the distinct words.

Each document becomes a set of failed filters.  Documents are then only
counted by that set, so all orders are worked out from a few rows.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.rows import map_texts, stored, text_offsets
from tillroll.llm.spans import SpanTable

BETWEEN, INSIDE = 0, 1  # states: outside and inside a word
BEGIN, END, CAPITAL, SYMBOL, CONTINUED = 1, 2, 4, 8, 16  # what a byte can mean
SYMBOLS = b"#$%&*|"
WHITE_SPACE = b" \t\n\v\f\r"

# The filters, each named by the texts that fail it.
FILTERS = {
    "A": "fewer than 200 words",
    "B": "fewer than half of the words distinct",
    "C": "more than 3% capitals",
    "D": "a symbol of #$%&*|",
    "E": "a copy of a text with a smaller id",
}


def _transducer() -> tuple[np.ndarray, np.ndarray]:
    """``(next state by byte, meaning by state and byte)``.  In this machine
    the next state depends on the byte alone."""
    state = np.full(256, INSIDE, np.uint8)
    state[list(WHITE_SPACE)] = BETWEEN
    meaning = np.zeros((2, 256), np.uint8)
    meaning[:, ord("A"): ord("Z") + 1] |= CAPITAL
    meaning[:, list(SYMBOLS)] |= SYMBOL
    meaning[:, 0x80:0xC0] |= CONTINUED
    meaning[BETWEEN, state == INSIDE] |= BEGIN
    meaning[INSIDE, state == BETWEEN] |= END
    return state, meaning.ravel()


NEXT_STATE, MEANING = _transducer()


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Words, distinct words, capitals, symbols and code points of each text."""
    data, offsets = text_offsets(texts)
    after = NEXT_STATE[data]
    before = np.empty_like(after)
    before[1:] = after[:-1]
    filled = np.flatnonzero(np.diff(offsets))
    before[offsets[filled]] = BETWEEN
    meaning = MEANING[before.astype(np.int16) << 8 | data]

    def where(mark: int) -> np.ndarray:
        return np.flatnonzero(meaning & mark)

    def counted(places: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(places, offsets))

    # The end of a text ends its last word.
    last = offsets[filled + 1]
    begins, ends = where(BEGIN), np.sort(np.concatenate((where(END), last[after[last - 1] == INSIDE])))
    words = counted(begins)
    owner = np.repeat(np.arange(len(texts)), words)
    first = SpanTable(data, begins, ends, owner).equal_to() == np.arange(len(begins))
    return {"words": words, "distinct_words": np.bincount(owner[first], minlength=len(texts)),
            "capitals": counted(where(CAPITAL)), "symbols": counted(where(SYMBOL)),
            "code_points": np.diff(offsets) - counted(where(CONTINUED))}


def count_text(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the columns ``words``, ``distinct_words`` (letter case
    matters), ``capitals`` (A-Z), ``symbols`` and ``code_points``.  Null texts
    count as empty."""
    names = ["words", "distinct_words", "capitals", "symbols", "code_points"]

    def count(texts: pa.Array) -> list[pa.Array]:
        counts = text_counts(texts)
        return [pa.array(counts[name], pa.int64()) for name in names]

    return map_texts(docs, text, docs.columns if keep is None else keep, [(n, T.LongType()) for n in names], count)


def failed_filters(docs: DataFrame, labels: DataFrame, part: str = "lang", text: str = "text", key: str = "doc_id") -> DataFrame:
    """``(part, failed, good, toxic, n)``: the number of documents for each
    set of failed filters, written as their letters, and each pair of labels.

    The first document of equal texts has the smallest id.  To find it no
    group of equal texts is brought together: all documents are counted as
    copies, and the first ones, one for each text, are moved to the others.
    """
    rows = docs.select(F.col(f"`{key}`").cast("long").alias("_key"), F.coalesce(F.col(f"`{part}`").cast("string"), F.lit("")).alias("_part"),
                       F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("_text"))
    rows = rows.select("*", F.unhex(F.sha2("_text", 256)).alias("_digest"))
    counted = count_text(rows, "_text", ["_key", "_part", "_digest"])
    fails = [F.col("words") < 200, 100 * F.col("distinct_words") < 50 * F.col("words"),
             100 * F.col("capitals") > 3 * F.col("code_points"), F.col("symbols") > 0]
    failed = F.concat(*[F.when(fail, letter).otherwise("") for letter, fail in zip(FILTERS, fails)])
    # Rows without an id match no label; the second column spreads them.
    spread = F.when(F.col("_key").isNull(), F.xxhash64("_digest")).otherwise(0)
    marked = counted.select("_key", spread.alias("_spread"), "_part", "_digest", failed.alias("failed"))
    marks = labels.where(F.col(key).isNotNull()).groupBy(F.col(key).cast("long").alias("_key"), F.lit(0).cast("long").alias("_spread")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"))
    kind = ["_part", "failed", "good", "toxic"]
    # Stored, as the texts would be read again for each of its two uses.
    counts = stored(marked.join(marks, ["_key", "_spread"], "left").na.fill(False, ["good", "toxic"]).groupBy(
        "_key", "_spread", "_digest", *kind).agg(F.count(F.lit(1)).alias("n")), "failed-filters")
    # Rows of one id and text, of which there is more than one only where rows are repeated.
    alike = counts.groupBy("_key", "_spread", "_digest").agg(F.collect_list(F.struct(*kind, "n")).alias("kinds"))
    named = F.col("_key").isNotNull()
    first = alike.where(named).groupBy("_digest").agg(F.min_by("kinds", "_key").alias("kinds")).select(F.inline("kinds"))
    as_copy = F.concat("failed", F.lit("E"))
    copies = counts.withColumn("failed", F.when(named, as_copy).otherwise(F.col("failed"))).select(*kind, "n")
    moved = first.unionByName(first.withColumn("failed", as_copy).withColumn("n", -F.col("n")))
    return copies.unionByName(moved).groupBy(F.col("_part").alias("part"), "failed", "good", "toxic").agg(
        F.sum("n").alias("n")).where(F.col("n") > 0)


def audit_orders(counts: DataFrame) -> DataFrame:
    """``(part, filter_order, step, kept, removed, redundant, unique_fails,
    good_lost, toxic_lost, shapley)`` for each part and each order of the
    filters, from the result of :func:`failed_filters`.

    ``redundant`` documents fail the step's filter but are gone already;
    ``unique_fails`` fail no other filter; ``shapley`` sums what the filter
    removes over all orders, at whatever step.
    """
    orders = " ".join("".join(order) for order in permutations(FILTERS))
    rows = counts.withColumn("filter_order", F.explode(F.split(F.lit(orders), " "))).withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.length("filter_order"))))
    rows = rows.withColumn("filter", F.substring("filter_order", F.col("step"), F.lit(1)))
    earlier = F.substring("filter_order", F.lit(1), F.col("step") - 1)
    fails = F.contains("failed", "filter")
    gone = F.call_function("translate", "failed", earlier, F.lit("")) != F.col("failed")

    def total(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    audit = rows.groupBy("part", "filter_order", "step", "filter").agg(
        total(~fails & ~gone).alias("kept"), total(fails & ~gone).alias("removed"), total(fails & gone).alias("redundant"),
        total(F.col("failed") == F.col("filter")).alias("unique_fails"), total(fails & ~gone & F.col("good")).alias("good_lost"),
        total(fails & ~gone & F.col("toxic")).alias("toxic_lost"))
    return audit.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter"))).drop("filter")


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "lang", text: str = "text", key: str = "doc_id") -> DataFrame:
    """The interaction of the five ``FILTERS`` over ``docs``, for each value
    of ``part`` (null: the empty text); see :func:`audit_orders`.

    A document is good or toxic if a label of its id says so; null labels and
    ids say nothing.  Null texts count as empty.  Rows without an id are no
    copies of others and make none; rows that repeat an id and its text are
    both first.  Without documents there are no rows.
    """
    return audit_orders(failed_filters(docs, labels, part, text, key))
