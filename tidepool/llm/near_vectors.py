"""Near-duplicate vectors by spherical k-means cells and blocked cosine products.

Cells are fitted on a bounded sample.  Every vector joins the cells of its
nearest few centres, so near vectors on both sides of a border still meet.
Inside a cell, vectors are dealt into parts of bounded size, and each pair of
parts is one task: a cell that holds a third of all vectors is many tasks.  A
task returns sums and one link per vector, never the pairs.  Equal vectors are
bundled first, so that thousands of copies are compared as a few.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.shipping import ship_by_value
from tidepool.llm.common import settle
from tidepool.llm.graph import components
from tidepool.llm.vectors import is_complete, matrices
from tidepool.sources.tables import read_table

ship_by_value(__name__)

PART_ROWS = 1500
BUNDLE_ROWS = 1000


def unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def fit_centres(x: np.ndarray, cells: int, passes: int = 12, seed: int = 0) -> np.ndarray:
    """Spherical k-means: unit centres of unit vectors."""
    random = np.random.default_rng(seed)
    centres = x[random.choice(len(x), min(cells, len(x)), replace=False)]
    for _ in range(passes):
        home = (x @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, x)
        size = np.linalg.norm(sums, axis=1)
        empty = size < 1e-9
        sums[empty], size[empty] = x[random.choice(len(x), empty.sum())], 1.0
        centres = sums / size[:, None]
    return centres


def linked_block(x: np.ndarray, y: np.ndarray | None, cell: int, in_x: np.ndarray, in_y: np.ndarray,
                 least: float) -> np.ndarray:
    """Which rows of x and y (None: x itself) link in this cell and in none with a smaller number."""
    near = (x @ (x if y is None else y).T) >= least
    if y is None:
        np.fill_diagonal(near, False)
    a, b = np.nonzero(near)
    seen = np.zeros(len(a), bool)
    for i in range(in_x.shape[1]):
        for j in range(in_y.shape[1]):
            seen |= (in_x[a, i] == in_y[b, j]) & (in_x[a, i] < cell)
    near[a[seen], b[seen]] = False
    return near


def near_links(vectors: DataFrame, least: float = 0.95, sample_rows: int = 10_000, cell_rows: int = 500,
               most_cells: int = 1000, memberships: int = 3) -> tuple[DataFrame, DataFrame]:
    """Link counts (vec_id, n) and links that join each group (a, b) among ``vectors``.

    ``vectors`` has vec_id, embedding and copies, the number of vectors that a
    row stands for; n counts every one of the rows linked with.
    The centres come from ``sample_rows`` vectors at most.  There is one cell
    for each ``cell_rows`` vectors, ``most_cells`` at most.  ``vectors`` must be
    complete, not zero, of one length, and have no vec_id twice.
    """
    rows = vectors.count()
    sample = np.array([r[0] for r in vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows)
                      .select("embedding").collect()], dtype=np.float64)
    cells = int(min(most_cells, max(1, rows // cell_rows), max(1, len(sample) // 10)))
    centres = vectors.sparkSession.sparkContext.broadcast(
        fit_centres(unit(sample), cells) if len(sample) else np.zeros((1, 1)))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, x in matrices(batch.column("vec_id"), batch.column("embedding")):
                u = unit(x)
                many = min(memberships, len(centres.value))
                own = np.argsort(-(u @ centres.value.T), axis=1, kind="stable")[:, :many].astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), batch.column("copies"), pa.array([v.tobytes() for v in u], pa.binary()),
                     pa.array(list(own))], ["vec_id", "copies", "unit", "cells"])

    placed = settle(vectors.mapInArrow(assign, "vec_id long, copies long, unit binary, cells array<int>"), "vector_cells")
    members = placed.withColumn("cell", F.explode("cells"))
    parts = members.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / PART_ROWS).alias("parts"))
    part = F.pmod(F.xxhash64("vec_id", "cell"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), (F.col("parts") - 1).cast("int")))
    dealt = members.join(F.broadcast(parts), "cell").withColumn("part", part).withColumn("other", other).select(
        "cell", F.least("part", "other").alias("p"), F.greatest("part", "other").alias("q"), "part", "vec_id", "copies",
        "unit", "cells")

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        cell, p, q = (k.as_py() for k in key)
        ids, part = table["vec_id"].to_numpy(), table["part"].to_numpy()
        u = np.frombuffer(b"".join(table["unit"].to_pylist()), np.float64).reshape(len(ids), -1)
        own, copies = np.array(table["cells"].to_pylist()), table["copies"].to_numpy()
        left, right = np.flatnonzero(part == p), np.flatnonzero(part == q)
        counts, label = np.zeros(len(ids), np.int64), ids.copy()
        if len(left) and len(right):
            near = linked_block(u[left], None if p == q else u[right], cell, own[left], own[right], least)
            counts[left] += near @ copies[right]
            if p != q:
                counts[right] += copies[left] @ near
            highest = np.iinfo(np.int64).max
            while True:  # smallest id reachable inside the block
                before = label.copy()
                label[left] = np.minimum(label[left], np.where(near, label[right], highest).min(axis=1))
                label[right] = np.minimum(label[right], np.where(near.T, label[left], highest).min(axis=1))
                if (label == before).all():
                    break
        hit = counts > 0
        return pa.table({"vec_id": ids[hit], "n": counts[hit], "first": label[hit]})

    found = settle(dealt.groupBy("cell", "p", "q").applyInArrow(compare, "vec_id long, n long, first long"),
                   "vector_links")
    return (found.groupBy("vec_id").agg(F.sum("n").alias("n")),
            found.where("vec_id != first").select(F.col("vec_id").alias("a"), F.col("first").alias("b")))


def deduplicate(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """One row per row of ``vectors``: vec_id, n_links, component_id and kept (the group's representative).

    Two vectors link when they have one length and their cosine is at least
    ``least``.  NULL vectors, zero vectors and those with NULL or non-finite
    components link with nothing and are kept.  component_id is the smallest
    vec_id of the group, NULL if no member has one.  Rows that share a vec_id are
    vectors of their own; those with the group's smallest vec_id are all kept.
    """
    rows = settle(vectors.select(F.col("vec_id").cast("long"), "embedding"), "vectors")
    whole = is_complete(F.col("embedding")) & F.exists("embedding", lambda x: x != 0)
    # Equal vectors go to bundles of about BUNDLE_ROWS at most, which are compared like single vectors.
    part = F.pmod(F.xxhash64("vec_id"), F.lit(rows.count() // BUNDLE_ROWS + 1)).alias("part")
    bundles = settle(rows.where(whole).groupBy("embedding", part).agg(
        F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies"),
        F.collect_list(F.struct("vec_id")).alias("members")).withColumn("bundle", F.xxhash64("embedding", "part")),
        "vector_bundles")
    found = [near_links(bundles.where(F.size("embedding") == n).select(F.col("bundle").alias("vec_id"), "embedding", "copies"),
                        least) for n, in bundles.select(F.size("embedding")).distinct().collect()]
    known = bundles.select("bundle", "first", "copies", "members")
    if found:
        counts, links = (reduce(DataFrame.unionByName, part) for part in zip(*found))
        groups = components(links).withColumnRenamed("id", "bundle")
        heads = groups.join(known, "bundle").groupBy("component").agg(F.min("first").alias("head"))
        known = known.join(counts.withColumnRenamed("vec_id", "bundle"), "bundle", "left").join(
            groups.join(heads, "component"), "bundle", "left")
    else:
        known = known.withColumns({"n": F.lit(0), "head": F.lit(None).cast("long")})
    linked = known.select(F.inline("members"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                          F.coalesce("head", "first").alias("component_id"))
    alone = rows.where(~whole).select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                      F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("component_id").eqNullSafe(F.col("vec_id")))


def embedding_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups among all vectors, by cosine from 0.95."""
    return deduplicate(read_table(spark, root, "embeddings"))
