"""Goods that a member has not bought yet, ranked by what buyers of the same goods also bought.

The model is the share of the buyers of one good that also bought another.  Shares of rarely bought
goods are drawn towards the other good's overall share.  A member's score for a good is its mean share over the
goods the member has bought.  Each task counts its own buyers first, so only one small matrix per task is
shuffled, and no pair of goods is ever a row of a buyer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.sources.sinks import cut_lineage

SUGGESTIONS = 5
#: Buyers of a good that weigh as much as the overall share of the other one.
PRIOR_BUYERS = 200
#: The most goods whose matrix of shares is sent to the tasks (32 MB).
MOST_GOODS = 2000


def baskets(members: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """``member_id, goods``: the distinct goods that each registered member has ever bought."""
    placed = orders.where(F.col("member_id").isNotNull()).select("order_id", "member_id").dropDuplicates(["order_id"])
    lines = items.where(F.col("commodity_id").isNotNull()).distinct()
    bought = placed.join(lines, "order_id").select("member_id", "commodity_id").distinct()
    ids = members.select(F.col("id").alias("member_id"))
    return bought.join(ids, "member_id", "left_semi").groupBy("member_id").agg(F.collect_list("commodity_id").alias("goods"))


def _bought(column: pa.Array, goods: np.ndarray) -> np.ndarray:
    """A row per member with 1 for each of ``goods`` in its basket."""
    held = np.zeros((len(column), len(goods)), np.float32)
    rows = np.repeat(np.arange(len(column)), column.value_lengths().to_numpy(zero_copy_only=False))
    held[rows, np.searchsorted(goods, column.flatten().to_numpy())] = 1
    return held


def shared_buyers(found: DataFrame, goods: np.ndarray) -> np.ndarray:
    """How many members bought each two of ``goods`` (on the diagonal: each one)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(goods), len(goods)), np.int64)
        for batch in batches:
            held = _bought(batch.column(0), goods)
            total += (held.T @ held).astype(np.int64)
        a, b = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(total[a, b])], ["a", "b", "n"])

    counts = found.select("goods").mapInArrow(count, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))
    matrix = np.zeros((len(goods), len(goods)))
    for row in counts.collect():  # at most the square of the number of goods
        matrix[row.a, row.b] = row.n
    return matrix


def recommend_goods(
    members: DataFrame, orders: DataFrame, items: DataFrame, k: int = SUGGESTIONS, prior: float = PRIOR_BUYERS
) -> DataFrame:
    """``member_id, rank, commodity_id, score``: the ``k`` goods each buyer is most likely to want next.

    Suggested goods have been bought by some buyer but not by this one.  A buyer gets fewer if fewer are left, and no row
    if none is.  Equal scores are ranked by goods id.
    """
    found = cut_lineage(baskets(members, orders, items))
    ids = found.select(F.explode("goods").alias("id")).distinct().limit(MOST_GOODS + 1).collect()
    if len(ids) > MOST_GOODS:
        raise ValueError(f"more than {MOST_GOODS} goods; recommend product families instead")
    goods = np.array(sorted(r.id for r in ids), np.int64)
    both, buyers = shared_buyers(found, goods), max(found.count(), 1)
    each = np.diag(both)
    share = (both + prior * each / buyers) / (each[:, None] + prior)

    def suggest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = _bought(batch.column(1), goods)
            score = held @ share / np.maximum(held.sum(axis=1, keepdims=True), 1)
            score[held > 0] = -1
            best = np.argsort(-score, axis=1, kind="stable")[:, :k]
            row, rank = np.nonzero(np.take_along_axis(score, best, 1) >= 0)
            good = best[row, rank]
            columns = [batch.column(0).take(pa.array(row)), pa.array(rank + 1, pa.int32()), pa.array(goods[good]), pa.array(score[row, good])]
            yield pa.RecordBatch.from_arrays(columns, ["member_id", "rank", "commodity_id", "score"])

    return found.mapInArrow(suggest, "member_id long, rank int, commodity_id long, score double")
