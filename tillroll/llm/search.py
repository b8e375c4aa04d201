"""Exact search for the vectors with the highest inner product.

Components are made integers, so that scores are exact.  The k-th highest
score of each query is located with histograms: all scores are counted in a
few hundred bins, then the bin with the k-th score is counted in finer bins,
until a bin is a single value.  A last pass takes the scores above that
value, and of those equal to it the smallest ids.

Queries are handled in blocks of bounded size, each sent to all executors;
the vectors stay where they are read.  Of a task's histogram only the bins of
its k highest scores matter, so that is all it passes on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.rows import ship_package

BINS = 256
QUERY_ROWS = 4096
VECTOR_ROWS = 512


def read_vectors(ids: pa.Array, lists: pa.Array, scale: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and integer components, zeros after the end of shorter vectors.
    Rows without an id, null vectors and those with a null or non-finite
    component are left out."""
    sizes = np.diff(lists.offsets.to_numpy())
    values = lists.values.slice(lists.offsets[0].as_py(), int(sizes.sum())) if len(lists) else lists.values
    flat = np.floor(scale * values.cast(pa.float64()).to_numpy(zero_copy_only=False))
    owner = np.repeat(np.arange(len(lists)), sizes)
    good = ids.is_valid().to_numpy(zero_copy_only=False) & lists.is_valid().to_numpy(zero_copy_only=False)
    good[owner[~np.isfinite(flat)]] = False
    table = np.zeros((len(lists), width))
    table[owner, np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = flat
    return ids.fill_null(0).to_numpy()[good].astype(np.int64), table[good]


def _blocks(batches, queries: np.ndarray, table: np.ndarray, scale: int):
    """Scores of all queries (rows) with some vectors (columns) at a time;
    a query's own vector scores minus infinity."""
    for batch in batches:
        ids, vectors = read_vectors(batch.column(0), batch.column(1), scale, table.shape[1])
        for at in range(0, len(ids), VECTOR_ROWS):
            some = ids[at: at + VECTOR_ROWS]
            scores = table @ vectors[at: at + VECTOR_ROWS].T
            place = np.minimum(np.searchsorted(queries, some), len(queries) - 1)
            own = np.flatnonzero(queries[place] == some)
            scores[place[own], own] = -np.inf
            yield some, scores


def _histograms(rows: DataFrame, shared, scale: int, k: int) -> DataFrame:
    """``(query, bin, n)``: how many scores lie in each bin, the highest bins
    of each task.  Bin ``BINS`` holds what is above the searched range."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, table, low, width = shared.value
        counts = np.zeros((len(queries), BINS + 1), np.int64)
        base = (np.arange(len(queries)) * (BINS + 1))[:, None]
        for _, scores in _blocks(batches, queries, table, scale):
            bins = np.minimum((scores - low[:, None]) / width[:, None], BINS)
            inside = bins >= 0
            flat = (np.where(inside, bins, 0).astype(np.int64) + base)[inside]
            counts += np.bincount(flat, minlength=counts.size).reshape(counts.shape)
        above = counts[:, ::-1].cumsum(axis=1)[:, ::-1] - counts
        query, place = np.nonzero((counts > 0) & (above < k))
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(place), pa.array(counts[query, place])],
                                         ["query", "bin", "n"])

    return rows.mapInArrow(run, "query long, bin long, n long").groupBy("query", "bin").agg(F.sum("n").alias("n"))


def _highest(rows: DataFrame, shared, scale: int, k: int) -> DataFrame:
    """``(query_id, vec_id, score)``: each task's best ``k`` of the scores
    that are not below the query's k-th score."""

    def best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, ...]:
        order = np.lexsort((ids, -scores, query))
        query, ids, scores = query[order], ids[order], scores[order]
        keep = np.arange(len(query)) - np.searchsorted(query, query) < k
        return query[keep], ids[keep], scores[keep]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, table, least, _ = shared.value
        found = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        for ids, scores in _blocks(batches, queries, table, scale):
            query, at = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
            if len(query):
                found = best(*[np.concatenate(x) for x in zip(found, (query, ids[at], scores[query, at]))])
        query, ids, scores = found
        yield pa.RecordBatch.from_arrays(
            [pa.array(queries[query]), pa.array(ids), pa.array(np.clip(scores, -2.0**63, 2.0**63 - 1024).astype(np.int64))],
            ["query_id", "vec_id", "score"])

    return rows.mapInArrow(run, "query_id long, vec_id long, score long")


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64, key: str = "vec_id",
                       vector: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each row that ``is_query``
    marks, the ``k`` other rows with the highest inner product of
    ``floor(scale * component)``, ties to the smaller id.

    Null ids, null vectors and vectors with a null or non-finite component
    take no part.  Shorter vectors count as ending in zeros.  Rows that share
    an id are candidates one by one, but no candidates for a query of that
    id, of which one row is used.  Scores are exact below 2**53.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    asked = vectors.where(is_query).select(
        F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector")).where("id is not null")
    shape = rows.agg(F.max(F.size("vector")), F.max(F.array_max(F.transform(
        F.filter("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.abs)))).first()
    dims, largest = max(shape[0] or 0, 1), (shape[1] or 0.0) * scale + 1
    n_blocks = max(1, -(-asked.count() // QUERY_ROWS))
    results = []
    for block in range(n_blocks):
        drawn = asked.where(F.pmod(F.xxhash64("id"), F.lit(n_blocks)) == block).toArrow().combine_chunks()
        drawn = drawn.append_column("order", pa.array([str(v) for v in drawn.column("vector").to_pylist()], pa.string()))
        drawn = drawn.sort_by([("id", "ascending"), ("order", "ascending")]).combine_chunks()
        if not len(drawn):
            continue
        ids, table = read_vectors(drawn.column("id").combine_chunks(), drawn.column("vector").combine_chunks(), scale, dims)
        ids, first = np.unique(ids, return_index=True)
        if not len(ids):
            continue
        table = table[first]
        # No score is further from zero than this.
        reach = np.floor(np.abs(table).sum(axis=1) * largest) + 1
        low, width = -reach, np.ceil((2 * reach + 1) / BINS)
        few = np.zeros(len(ids), bool)
        while True:
            shared = spark.sparkContext.broadcast((ids, table, low, width))
            down = Window.partitionBy("query").orderBy(F.desc("bin"))
            counts = _histograms(rows, shared, scale, k).withColumn("_to", F.sum("n").over(down))
            place = counts.where(F.col("_to") >= k).groupBy("query").agg(F.max("bin").alias("bin")).toArrow()
            query = place.column("query").to_numpy()
            few[np.setdiff1d(np.arange(len(ids)), query)] = True
            low[query] += place.column("bin").to_numpy() * width[query]
            if width.max() <= 1:
                break
            width = np.ceil(width / BINS)
        # A query with fewer than k candidates takes them all.
        low[few] = -np.inf
        shared = spark.sparkContext.broadcast((ids, table, low, width))
        best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        results.append(_highest(rows, shared, scale, k).withColumn("rank", F.row_number().over(best)).where(
            F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
    if not results:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out
