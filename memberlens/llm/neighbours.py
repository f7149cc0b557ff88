"""Nearest neighbours by inner product, with a permutation index.

A vector is represented by the order of its nearest pivots.  Two vectors are close if their orders
are, which Spearman's footrule measures.  The vectors are dealt into blocks, and every block posts its
vectors in one inverted file per pivot.  A query visits the files of its own pivots, ranks the block's
vectors by footrule distance, and compares the best share of them exactly.

Orders say nothing of lengths and little of vectors that lie in tight groups, so a check follows.
The components of two vectors along the pivots bound their inner product, and every vector whose bound
reaches the k-th best score so far is compared exactly too.  No neighbour is missed.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from memberlens.sources.sinks import cut_lineage

PIVOTS, PREFIX = 128, 32
RERANKED = 0.05
LEAST_RERANKED = 500
BLOCK_VECTORS, BLOCK_QUERIES = 8192, 2048
#: So many queries are bounded at once, and so much of the product of two lengths is left for rounding.
BOUNDED_QUERIES, ROUNDING = 256, 1e-7


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = pa.concat_arrays([c.flatten() for c in column.chunks]) if column.num_chunks else pa.array([], pa.float64())
    return flat.to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, prefix: int = PREFIX) -> np.ndarray:
    """The nearest pivots of each vector, nearest first."""
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :prefix]


def upper_bounds(vectors: np.ndarray, pivots: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """A function of some queries that gives numbers no inner product with ``vectors`` exceeds, a row per query.

    They are the products within the span of the pivots, plus those of the lengths of what lies outside it.
    """
    basis = np.linalg.qr(pivots.T)[0]

    def parts(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inside = x @ basis
        outside = np.linalg.norm(x - inside @ basis.T, axis=1)
        return np.c_[inside, outside], np.linalg.norm(x, axis=1)

    known, lengths = parts(vectors)

    def bounds(queries: np.ndarray) -> np.ndarray:
        asked, asked_lengths = parts(queries)
        return asked @ known.T + ROUNDING * np.outer(asked_lengths, lengths)

    return bounds


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, pivots: np.ndarray, k: int):
    """For every query, the ids and inner products of its ``k`` nearest among a block's vectors."""
    prefix = min(PREFIX, len(pivots))
    order = nearest_pivots(vectors, pivots, prefix)
    posted = np.argsort(order.ravel(), kind="stable")
    files = np.searchsorted(order.ravel()[posted], np.arange(len(pivots) + 1))
    vector, rank = posted // prefix, posted % prefix
    share = max(LEAST_RERANKED, k + 1, int(np.ceil(RERANKED * len(ids))))
    bounds = upper_bounds(vectors, pivots)
    for i, (query_id, query, near) in enumerate(zip(query_ids, queries, nearest_pivots(queries, pivots, prefix), strict=True)):
        if i % BOUNDED_QUERIES == 0:
            most = bounds(queries[i : i + BOUNDED_QUERIES])
        # The footrule distance is a constant less twice the sum of (prefix - larger rank) over common pivots.
        common = np.zeros(len(ids), np.int32)
        for r, p in enumerate(near):
            file = slice(files[p], files[p + 1])
            common[vector[file]] += prefix - np.maximum(rank[file], r)
        best = np.argpartition(-common, share)[:share] if share < len(ids) else np.arange(len(ids))
        best = best[ids[best] != query_id]
        score = (vectors[best] * query).sum(axis=1)  # row by row, so equal vectors get equal scores
        if share < len(ids):
            open_ = ~(most[i % BOUNDED_QUERIES] < np.partition(score, -k)[-k])  # also where a bound overflows
            open_[best] = False
            rest = np.flatnonzero(open_ & (ids != query_id))
            best, score = np.r_[best, rest], np.r_[score, (vectors[rest] * query).sum(axis=1)]
        top = np.lexsort((ids[best], -score))[:k]
        yield ids[best[top]], score[top]


def _searched(pivots: np.ndarray, k: int) -> Callable:
    kinds = pa.schema([("query_id", pa.int64()), ("ids", pa.list_(pa.int64())), ("scores", pa.list_(pa.float64()))])

    def run(block: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(block) or not len(queries):
            return kinds.empty_table()
        asked = queries.column("vec_id").to_numpy()
        found = search_block(
            block.column("vec_id").to_numpy(), _matrix(block.column("vec")), asked, _matrix(queries.column("vec")), pivots, k
        )
        ids, scores = zip(*found, strict=True)
        return pa.table([pa.array(asked), pa.array(list(ids), kinds.types[1]), pa.array(list(scores), kinds.types[2])], schema=kinds)

    return run


def usable_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One (vec_id, vec) per id, without vectors that are null, zero, or hold a null or non-finite component.

    Of several vectors under one id the smallest counts, and only vectors of the most frequent length.
    """
    vec = F.col(vector_col).cast("array<double>")
    finite = F.forall(vec, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(id_col).isNotNull() & finite & F.exists(vec, lambda x: x != 0))
    rows = rows.groupBy(F.col(id_col).alias("vec_id")).agg(F.min(vec).alias("vec"))
    length = rows.groupBy(F.size("vec").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vec") == (length["n"] if length else 0))


def nearest_neighbours(
    vectors: DataFrame, queries: str, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` nearest vectors by inner product of every vector that the SQL condition ``queries`` selects.

    The condition may use vec_id.  Returns query_id, rank (from 1), vec_id and score (the exact inner
    product), nearest first and ties by smaller id.  A query is never its own neighbour; with fewer than
    ``k`` other vectors it gets them all.  :func:`usable_vectors` says which rows take part.

    The pivots are ``PIVOTS`` vectors, taken in the order of a hash.  Of equal vectors only the first
    k + 1 are indexed, because no later one can be among the nearest.
    """
    rows = cut_lineage(usable_vectors(vectors, id_col, vector_col))
    pivots = np.array([r["vec"] for r in rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()], np.float64)
    if len(pivots):
        pivots /= np.linalg.norm(pivots, axis=1, keepdims=True)
    copies = Window.partitionBy("vec").orderBy("vec_id")
    indexed = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).select("vec_id", "vec")
    asked = rows.where(queries)
    n_blocks = rows.count() // BLOCK_VECTORS + 1
    n_packs = asked.count() // BLOCK_QUERIES + 1

    def dealt(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        """Deal rows into ``n`` groups, each of which meets every group of the other side."""
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n))).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(m - 1))))

    blocks = dealt(indexed, "block", n_blocks, "pack", n_packs).groupBy("block", "pack")
    packs = dealt(asked, "pack", n_packs, "block", n_blocks).groupBy("block", "pack")
    found = blocks.cogroup(packs).applyInArrow(_searched(pivots, k), "query_id long, ids array<long>, scores array<double>")
    found = found.select("query_id", F.explode(F.arrays_zip("ids", "scores")).alias("x")).select("query_id", "x.ids", "x.scores")
    nearest = Window.partitionBy("query_id").orderBy(F.desc("scores"), "ids")
    found = found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
    return found.select("query_id", "rank", F.col("ids").alias("vec_id"), F.col("scores").alias("score"))
