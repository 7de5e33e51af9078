"""Exact top-k search by inner product with a vector-approximation file.

Vectors hold whole numbers.  Each block of vectors keeps, next to the exact
ones, the number of the cell that every component falls into, in one byte.  A scan
of the cells alone bounds each vector's distance from a query, that is, how high
its score can be.  Exact vectors are then read in the order of these bounds, the
most promising first, until no bound left can reach the kth score found.

Queries and vectors meet block by block, so memory depends on the block sizes
only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.shipping import ship_by_value
from tidepool.llm.common import in_small_batches, settle
from tidepool.llm.vectors import is_complete, matrices
from tidepool.sources.tables import read_table

ship_by_value(__name__)

CELLS = 256  # per component, so that a cell's number takes one byte
READ = 64  # exact vectors read at a time, k at least
QUERY_ROWS, VECTOR_ROWS = 1024, 8192
# Below the first, products of whole numbers and their sums are exact in floating point.  Vectors with larger ones are
# kept apart and compared in whole numbers; the second is the largest number they hold.
NARROW, LARGEST = 1 << 20, 1 << 62


def blocks(vectors: DataFrame, scale: float, rows: int, name: str) -> DataFrame:
    """Whole-number vectors floor(scale * x) in blocks: dimensions, ids, cells and exact values as bytes.

    Cells of a block are equally wide and begin at its smallest number, ``low``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, x in matrices(batch.column("vec_id"), batch.column("embedding")):
                exact = np.floor(scale * x)
                wide = (np.abs(exact) >= NARROW).any(axis=1)
                for kind in (False, True):
                    of_kind = np.flatnonzero(wide == kind)
                    for at in range(0, len(of_kind), rows):
                        part = exact[of_kind[at:at + rows]].clip(-LARGEST, LARGEST).astype("<i8" if kind else "<i4")
                        low = int(part.min())
                        width = (int(part.max()) - low) // CELLS + 1
                        yield pa.RecordBatch.from_pylist([{
                            "dims": x.shape[1], "low": low, "width": width,
                            "ids": ids[of_kind[at:at + rows]].astype("<i8").tobytes(),
                            "cells": None if kind else ((part - low) // width).astype(np.uint8).tobytes(),
                            "exact": part.tobytes()}], schema)

    schema = pa.schema([*((c, pa.int64()) for c in ("dims", "low", "width")),
                        *((c, pa.binary()) for c in ("ids", "cells", "exact"))])
    return settle(vectors.where(is_complete(F.col("embedding")) & F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long"), "embedding")
                  .mapInArrow(run, "dims long, low long, width long, ids binary, cells binary, exact binary"), name)


def best_of_block(queries: np.ndarray, query_ids: np.ndarray, cells: np.ndarray, low: int, width: int,
                  exact: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per query its k best (vec_id, score) of a block, all if fewer; ties go to the smaller vec_id."""
    half = (width - 1) / 2
    middle = cells * float(width) + (low + half)
    # Sums of halves stay exact in single precision up to 2**22, and in double precision for all numbers of such blocks.
    small = np.abs(queries).max(initial=0) * (np.abs(middle).max(initial=0) + width) * queries.shape[1] < 2 ** 22
    kind = np.float32 if small else np.float64
    highest = queries.astype(kind) @ middle.astype(kind).T + np.abs(queries).sum(axis=1, dtype=kind)[:, None] * kind(half)
    highest[query_ids[:, None] == ids] = -np.inf
    step = max(k, READ)
    for q, bound, own in zip(queries.astype(np.float64), highest, query_ids):
        found, scores = np.empty(0, np.int64), np.empty(0)
        # The bounds of the next vectors are only put in order when they are needed.
        left = np.flatnonzero(bound > -np.inf)
        while len(left):
            if len(left) > step:
                left = left[np.argpartition(-bound[left], step)]
            read, left = left[:step], left[step:]
            scores = np.concatenate([scores, exact[read].astype(np.float64) @ q])
            found = np.concatenate([found, ids[read]])
            best = np.lexsort((found, -scores))[:k]
            found, scores = found[best], scores[best]
            if len(found) == k:
                left = left[bound[left] >= scores[-1]]  # an equal score can still win by its smaller id
        if len(found):
            yield own, found, scores


def best_of_wide(queries: np.ndarray, query_ids: np.ndarray, exact: np.ndarray, ids: np.ndarray,
                 k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``best_of_block`` for numbers of any size; a score that 64 bits cannot hold becomes the nearest one they can."""
    fits = float(np.abs(queries).max()) * float(np.abs(exact).max()) * exact.shape[1] < 2.0 ** 62
    kind, edge = np.int64 if fits else object, np.iinfo(np.int64)
    exact = exact.astype(kind)
    for own, q in zip(query_ids, queries.astype(kind)):
        scores = (exact @ q).clip(edge.min, edge.max).astype(np.int64)
        best = np.lexsort((ids, ~scores))  # ~ turns the order around for every number
        best = best[ids[best] != own][:k]
        if len(best):
            yield own, ids[best], scores[best]


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, scale: float = 64.0) -> DataFrame:
    """The k highest inner products of each query with all other vectors: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and embedding; components count as
    floor(scale * x).  NULL vectors and those with NULL or non-finite
    components take no part, nor do rows without a vec_id, and only vectors of
    equal length are compared.
    Rows with the query's vec_id are its own and never results.
    """
    queries = blocks(vectors.where(is_query), scale, QUERY_ROWS, "query_blocks").drop("cells", "low", "width").withColumnsRenamed(
        {"ids": "q_ids", "exact": "q_exact", "dims": "q_dims"})
    stored = blocks(vectors, scale, VECTOR_ROWS, "vector_blocks")
    # A task gets one block of queries and few of vectors, whatever their number.
    queries = queries.repartition(max(1, queries.count()))
    stored = stored.repartition(max(1, stored.count() // 2))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                dims = r["dims"]
                if dims != r["q_dims"]:  # as a join condition this would send all blocks of one length to one task
                    continue
                q_ids, ids = (np.frombuffer(r[c], "<i8") for c in ("q_ids", "ids"))
                q, exact = (np.frombuffer(r[c], f"<i{len(r[c]) // (len(n) * dims)}").reshape(-1, dims)
                            for c, n in (("q_exact", q_ids), ("exact", ids)))
                if r["cells"] is None or q.itemsize == 8:
                    found = list(best_of_wide(q, q_ids, exact, ids, k))
                else:
                    cells = np.frombuffer(r["cells"], np.uint8).reshape(-1, dims)
                    found = list(best_of_block(q, q_ids, cells, r["low"], r["width"], exact, ids, k))
                if found:
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.repeat([f[0] for f in found], [len(f[1]) for f in found])),
                        pa.array(np.concatenate([f[1] for f in found])),
                        pa.array(np.concatenate([f[2] for f in found]).astype(np.int64))],
                        ["query_id", "vec_id", "score"])

    pairs = in_small_batches(queries).crossJoin(stored)
    found = pairs.mapInArrow(run, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all vectors."""
    return top_k(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)
