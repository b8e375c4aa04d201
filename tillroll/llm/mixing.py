"""Mixing sources to target weights with balanced sampling.

Each source gets a share of the mix by its weight, but never more than a
given number of times its own size; what a capped source leaves is shared
out again.  A source that is to appear ``m`` times takes every document
``floor(m)`` times, and once more with probability ``m - floor(m)``.

These last draws use the cube method: the probabilities move together, along
directions that change neither the expected number of documents nor that of
words, until each is 0 or 1.  Two documents at most stay undecided in every
block; the undecided ones of all blocks are balanced against each other in
turn, and the last two of a source are rounded to the nearest word total.  If
one of them is very long, a few other documents make up for the difference.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.rows import ship_package, stored

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_ROWS = 1000


def source_targets(sizes: DataFrame, weights: tuple[float, ...], total: float, most: float) -> DataFrame:
    """``(source, source_size, source_rows, target)``: the sources in code
    point order, null last, have the ``weights`` in turn and share ``total``
    times all sizes; no target is above ``most`` times the source's size.

    A target is the lesser of the cap and ``level * weight``.  With sources
    in the order of the level at which they reach their cap, running sums
    show which ones are capped, and from that the common level.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("source_rows"))
    sources = sources.withColumn(
        "_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))).cast("int") + 1)
    ).withColumn("_cap", F.col("source_size") * float(most)).withColumn("_reached", F.col("_cap") / F.col("_weight"))
    everything = Window.partitionBy()
    reached = Window.orderBy("_reached")
    wanted = F.sum("source_size").over(everything) * float(total)
    heavier = F.sum("_weight").over(everything) - F.sum("_weight").over(reached)
    sources = sources.withColumn("_wanted", wanted).withColumn(
        "_capped", F.sum("_cap").over(reached) + F.col("_reached") * heavier <= F.col("_wanted"))
    free = F.sum(F.when(~F.col("_capped"), F.col("_weight"))).over(everything)
    used = F.coalesce(F.sum(F.when(F.col("_capped"), F.col("_cap"))).over(everything), F.lit(0.0))
    level = (F.col("_wanted") - used) / free
    return sources.withColumn("_level", level).select(
        "source", "source_size", "source_rows",
        F.when(F.col("_capped"), F.col("_cap")).otherwise(
            F.least("_cap", F.col("_level") * F.col("_weight"))).alias("target"))


def balance(chances: list[float], sizes: list[int], draw: random.Random) -> list[float]:
    """Move the chances to 0 or 1, all but two at most, keeping their sum and
    the sum of chance times size."""
    out = list(chances)
    waiting = iter([i for i, c in enumerate(out) if 0.0 < c < 1.0])
    active = [i for _, i in zip(range(3), waiting)]
    while len(active) == 3:
        a, b, c = active
        x, y, z = sizes[a], sizes[b], sizes[c]
        move = (y - z, z - x, x - y) if (x, y) != (y, z) else (1, -1, 0)
        up = min((1 - out[i]) / m if m > 0 else out[i] / -m for i, m in zip(active, move) if m)
        down = min(out[i] / m if m > 0 else (1 - out[i]) / -m for i, m in zip(active, move) if m)
        step = up if draw.random() * (up + down) < down else -down
        for i, m in zip(active, move):
            value = out[i] + step * m
            out[i] = 0.0 if value < 1e-9 else 1.0 if value > 1 - 1e-9 else value
        active = [i for i in active if 0.0 < out[i] < 1.0]
        for i in waiting:
            active.append(i)
            if len(active) == 3:
                break
    return out


def land(chances: list[float], sizes: list[int]) -> list[float]:
    """Round the last chances to the combination nearest in words, then in
    documents, to what is expected."""
    open_rows = [i for i, c in enumerate(chances) if 0.0 < c < 1.0]
    words = sum(chances[i] * sizes[i] for i in open_rows)
    number = sum(chances[i] for i in open_rows)
    best = min(range(1 << len(open_rows)), key=lambda bits: (
        abs(words - sum(sizes[i] for k, i in enumerate(open_rows) if bits >> k & 1)),
        abs(number - bits.bit_count()), bits))
    out = list(chances)
    for k, i in enumerate(open_rows):
        out[i] = float(best >> k & 1)
    return out


def settle(done: list[float], chances: list[float], sizes: list[int]) -> list[float]:
    """Turn round a few decisions, from the longest document down, each of
    which at least halves the distance to the expected number of words."""
    out = list(done)
    ahead = sum(d * s for d, s in zip(done, sizes)) - sum(c * s for c, s in zip(chances, sizes))
    for i in sorted(range(len(out)), key=lambda i: -sizes[i]):
        if 0.0 < chances[i] < 1.0:
            after = ahead + (1 - 2 * out[i]) * sizes[i]
            if abs(after) <= abs(ahead) / 2:
                out[i], ahead = 1 - out[i], after
    return out


def _balance_blocks(rows: DataFrame, blocks, last: bool) -> DataFrame:
    """Balance the rows in blocks of one source; ``blocks`` is a column with
    the number of blocks of a row's source."""
    rows = rows.withColumn("_block", F.when(F.lit(last), F.lit(0)).otherwise(
        F.pmod(F.xxhash64("_key", "size", blocks), blocks).cast("int")))

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("_order", "ascending"), ("_key", "ascending"), ("size", "ascending")])
        sizes, chances = table.column("size").to_pylist(), table.column("chance").to_pylist()
        source, block = table.column("source")[0].as_py(), table.column("_block")[0].as_py()
        draw = random.Random(zlib.crc32(f"{source}/{block}/{len(sizes)}".encode()))
        done = balance(chances, sizes, draw)
        if last:
            done = settle(land(done, sizes), chances, sizes)
        return table.set_column(table.column_names.index("chance"), "chance", pa.array(done, pa.float64()))

    return rows.groupBy("source", "_block").applyInArrow(run, rows.schema).drop("_block")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), total: float = 1.5, most: float = 2.0,
                key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """How often each document is taken: ``key``, ``size`` (words),
    ``source_size``, ``target``, ``copies`` and ``taken`` (words).

    A null text has no words and adds nothing; a null source is a source of
    its own.  Rows with equal keys are drawn one by one.  The same rows give
    the same mix.
    """
    ship_package(docs.sparkSession)
    sizes = docs.select(
        F.col(key).alias("_key"), F.col(source).cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    sizes = stored(sizes, "mixing-sizes")
    targets = stored(source_targets(sizes, weights, total, most), "mixing-targets")
    largest = targets.agg(F.max("source_rows")).first()[0] or 0
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    named = targets.withColumnRenamed("source", "_source")
    rows = sizes.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source").withColumns({
        "_whole": F.floor(times + 1e-9), "_order": F.xxhash64("_key", F.lit("order")),
        "_blocks": F.ceil(F.col("source_rows") / F.lit(BLOCK_ROWS))})
    rows = rows.withColumn("chance", F.greatest(times - F.col("_whole"), F.lit(0.0)))
    undecided = (F.col("chance") > 0) & (F.col("chance") < 1)
    decided = []
    while True:
        last = largest <= BLOCK_ROWS
        rows = stored(_balance_blocks(rows, F.col("_blocks"), last), "mixing-round")
        if last:
            decided.append(rows)
            break
        decided.append(rows.where(~undecided))
        # Two rows at most are left of each block.
        largest = 2 * -(-largest // BLOCK_ROWS)
        rows = rows.where(undecided).withColumn("_blocks", F.ceil(2 * F.col("_blocks") / F.lit(BLOCK_ROWS)))
    out = decided[0]
    for more in decided[1:]:
        out = out.unionByName(more)
    copies = (F.col("_whole") + F.col("chance")).cast("long")
    return out.select(F.col("_key").alias(key), "size", "source_size", "target", copies.alias("copies"),
                      (copies * F.col("size")).alias("taken"))
