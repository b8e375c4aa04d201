"""Short codes for vectors: each part of a vector is replaced by the number of
the nearest entry of that part's codebook (product quantisation).

The nearest entry is found by equal-average search.  Two vectors whose
components sum to values ``gap`` apart have a squared distance of at least
``gap * gap / dimensions``.  A codebook's entries are therefore sorted by
their sum, and the search starts at the sum of the wanted part and goes
outwards on both sides, until the bound is above the best distance found.

Components are made integers, so distances are exact and the codebooks do
not depend on how the rows are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.rows import ship_package

ROWS, STEP = 256, 16


class Codebooks(NamedTuple):
    """``entries[part, entry, position]`` are components times ``scale``."""

    entries: np.ndarray
    scale: int

    def read(self, lists: pa.Array) -> np.ndarray:
        """``[row, part, position]``: the integer components of vectors that
        are :func:`usable`."""
        return _integers(lists, self.entries.shape[0], self.entries.shape[2], self.scale)


def _integers(lists: pa.Array, parts: int, width: int, scale: int) -> np.ndarray:
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    owner = np.repeat(np.arange(len(lists)), sizes)
    values = np.floor(scale * lists.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False))
    # Within this limit squared distances are below 2**52.
    limit = int(2**25 / width**0.5)
    table = np.zeros((len(lists), parts * width), np.int64)
    table[owner, np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = np.clip(values, -limit, limit)
    return table.reshape(len(lists), parts, width)


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))


def nearest_entries(wanted: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(entry, squared distance)`` of the entry of ``book`` nearest to each
    row of ``wanted``; ties go to the lower entry."""
    order = np.argsort(book.sum(axis=1), kind="stable")
    sums, size, width = book.sum(axis=1)[order], len(book), book.shape[1]
    # Floating point is exact here, as all numbers are whole and small enough.
    by_sum, rows = book[order].astype(float), wanted.astype(float)
    squares, own_squares, own = (by_sum ** 2).sum(axis=1), (rows ** 2).sum(axis=1), wanted.sum(axis=1)
    # Distance times the number of entries, plus the entry: the least one is the nearest, ties settled.
    best = np.full(len(wanted), np.iinfo(np.int64).max)

    def look(at: np.ndarray, begin: int, end: int) -> None:
        apart = own_squares[at, None] + squares[begin:end] - 2 * (rows[at] @ by_sum[begin:end].T)
        best[at] = np.minimum(best[at], (apart.astype(np.int64) * size + order[begin:end]).min(axis=1))

    def within_bound(at: np.ndarray, place: int) -> np.ndarray:
        return at[(sums[place] - own[at]) ** 2 <= width * (best[at] // size)]

    # Rows with sums near each other search together, a few entries at a time.
    by_own = np.argsort(own, kind="stable")
    for start in range(0, len(wanted), ROWS):
        group = by_own[start: start + ROWS]
        low = max(int(np.searchsorted(sums, own[group[0]])) - 1, 0)
        high = min(int(np.searchsorted(sums, own[group[-1]])) + 1, size)
        look(group, low, high)
        left = right = group
        while low > 0 and len(left := within_bound(left, low - 1)):
            look(left, max(low - STEP, 0), low)
            low = max(low - STEP, 0)
        while high < size and len(right := within_bound(right, high)):
            look(right, high, min(high + STEP, size))
            high = min(high + STEP, size)
    return best % size, best // size


def _entry_sums(rows: DataFrame, books: Codebooks) -> tuple[np.ndarray, np.ndarray]:
    """How many parts are nearest to each entry, and their sums."""
    shared = rows.sparkSession.sparkContext.broadcast(books)
    parts, size, width = books.entries.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(parts * size, np.int64), np.zeros((parts * size, width), np.int64)
        for batch in batches:
            vectors = shared.value.read(batch.column(0))
            for part in range(parts):
                entry = nearest_entries(vectors[:, part], shared.value.entries[part])[0] + part * size
                counts += np.bincount(entry, minlength=len(counts))
                np.add.at(sums, entry, vectors[:, part])
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))],
                                         ["entry", "n", "sums"])

    found = rows.mapInArrow(run, "entry long, n long, sums array<long>").groupBy("entry").agg(
        F.sum("n"), *[F.sum(F.get("sums", F.lit(i))) for i in range(width)]).toPandas().to_numpy(np.int64)
    counts, sums = np.zeros(parts * size, np.int64), np.zeros((parts * size, width), np.int64)
    counts[found[:, 0]], sums[found[:, 0]] = found[:, 1], found[:, 2:]
    return counts.reshape(parts, size), sums.reshape(parts, size, width)


def fit_codebooks(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024,
                  key: str = "vec_id", vector: str = "embedding") -> Codebooks:
    """Codebooks for ``parts`` equal parts of all usable vectors.

    They start as the vectors with the smallest keys (null last, ties by the
    vector), fewer than ``entries`` if there are fewer vectors.  Each round
    replaces an entry by the mean of the parts nearest to it, rounded down;
    unused entries stay.  Shorter vectors count as ending in zeros, as do all
    if their length is no multiple of ``parts``.  Components beyond plus and
    minus 2**25 / sqrt(length of a part), after scaling, count as that.
    """
    if entries > 256:
        raise ValueError("a code has one byte for each part, so a codebook holds at most 256 entries")
    ship_package(vectors.sparkSession)
    named = vectors.select(F.col(f"`{key}`").alias("key"), F.col(f"`{vector}`").alias("vector")).where(usable(F.col("vector")))
    width = max(1, -(-(named.agg(F.max(F.size("vector"))).first()[0] or 0) // parts))
    first = named.orderBy(F.col("key").asc_nulls_last(), "vector").limit(entries).select("vector").toArrow().combine_chunks()
    chosen = _integers(first.column(0).combine_chunks(), parts, width, scale)
    books = Codebooks(chosen.transpose(1, 0, 2).copy(), scale)
    for _ in range(rounds if len(chosen) else 0):
        counts, sums = _entry_sums(named.select("vector"), books)
        books = books._replace(entries=np.where(counts[..., None] > 0, sums // np.maximum(counts, 1)[..., None], books.entries))
    return books


def encode_vectors(vectors: DataFrame, books: Codebooks, vector: str = "embedding", keep: list[str] | None = None) -> DataFrame:
    """The usable rows of ``vectors`` with ``code``, one byte for each part,
    and ``error``, the squared distance (of components times the scale) from
    the entries it stands for.  A kept column of these names gives way."""
    ship_package(vectors.sparkSession)
    kept = [c for c in (vectors.columns if keep is None else keep) if c not in ("code", "error")]
    shared = vectors.sparkSession.sparkContext.broadcast(books)
    packed = vectors.where(usable(F.col(f"`{vector}`"))).select(
        F.struct(*[F.col(f"`{c}`") for c in kept], F.lit(True).alias("_present")).alias("_row"), F.col(f"`{vector}`").alias("_vector"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = shared.value.read(batch.column(1))
            found = [nearest_entries(wanted[:, part], book) for part, book in enumerate(shared.value.entries)]
            codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([row.tobytes() for row in codes], pa.binary()), pa.array(sum(error for _, error in found))],
                ["_row", "code", "error"])

    schema = packed.select("_row", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")).schema
    return packed.mapInArrow(run, schema).select(*[F.col(f"_row.`{c}`") for c in kept], "code", "error")


def decode_vectors(coded: DataFrame, books: Codebooks, code: str = "code", name: str = "restored") -> DataFrame:
    """``coded`` with the vector that each code stands for: the middles of the
    steps to which components were rounded down."""
    tables = [F.array(*[F.array(*[F.lit(float(x)) for x in entry]) for entry in (book + 0.5) / books.scale]) for book in books.entries]
    numbers = [F.conv(F.hex(F.substring(F.col(f"`{code}`"), part + 1, 1)), 16, 10).cast("int") for part in range(len(tables))]
    return coded.withColumn(name, F.concat(*[F.get(table, number) for table, number in zip(tables, numbers)]))
