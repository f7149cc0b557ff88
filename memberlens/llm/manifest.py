"""A Merkle manifest of a dataset: one root hash, and for each row a proof that it belongs to it.

Rows are hashed and numbered within their group by a global sort.  The hashes above them are built in
blocks of 1024 neighbours.  Within a block, one window orders the rows, and every level is made of lag and lead
columns at a fixed offset: they give a node its siblings, and the row of each run's first child hashes the
parent.  The top of each block is a row of the next, 1024 times smaller table.  So no task ever holds a whole
group, however large it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from memberlens.sources.sinks import cut_lineage

FANOUT = 2
BLOCK_LEVELS = 10


def joined_hash(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the concatenated texts."""
    return F.sha2(F.concat(*parts), 256)


def field(value: Column) -> Column:
    """A value as ``length:text``, or ``-`` if it is null, so that no two rows give the same text."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_hash(*values: Column) -> Column:
    """The hash of a row's ``values``."""
    return joined_hash(*map(field, values))


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``at``, their place from 0 within ``group`` by ``order``, and ``size``, the group's rows.

    A global sort spreads even a single large group over all tasks; its rows are then counted by partition.
    """
    ordered = cut_lineage(rows.sort(group, *order).withColumn("line", F.monotonically_increasing_id()))
    partition = F.shiftright("line", 33)
    counts = ordered.groupBy(group, partition.alias("partition")).agg(F.count("*").alias("n"), F.min("line").alias("first"))
    whole = Window.partitionBy(group)
    before = F.sum("n").over(whole.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select(
        group, "partition", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("size")
    )
    placed = ordered.withColumn("partition", partition).join(starts, [group, "partition"])
    return placed.withColumn("at", F.col("line") + F.col("shift")).drop("line", "shift", "partition")


def _climb(nodes: DataFrame, fanout: int, levels: int) -> DataFrame:
    """Add to ``nodes`` (group, at, size, node) the ``path`` of siblings up to the top of their ``block``, and that ``top``.

    ``path`` has a struct (left, right) of concatenated sibling hashes for each level.  ``top`` is set on the
    first row of each block.
    """
    order = Window.partitionBy("group", "block").orderBy("at")  # one column for all levels, so that rows are moved once
    held, siblings = nodes.withColumn("block", F.floor(F.col("at") / fanout**levels)).withColumn("top", F.col("node")), []
    for level in range(levels):
        step = fanout**level
        slot = F.floor(F.col("at") / step) % fanout
        first_row = (F.col("at") % step == 0) & (F.col("size") > step)  # a run of one node ends a group's tree
        left = [F.when(slot >= k, F.lag("top", k * step).over(order)) for k in range(fanout - 1, 0, -1)]
        right = [F.when(slot + k < fanout, F.lead("top", k * step).over(order)) for k in range(1, fanout)]
        name = f"siblings_{level}"
        held = held.withColumn(name, F.when(first_row, F.struct(F.concat_ws("", *left).alias("left"), F.concat_ws("", *right).alias("right"))))
        parent = F.when(slot == 0, joined_hash(F.col("top"), F.col(f"{name}.right")))
        held = held.withColumn("top", F.when(first_row, parent).when(F.col("at") % step == 0, F.col("top")))
        siblings.append(name)
    # A node's siblings stand on its first row, which is the last one before or at each of its leaves.
    nearest = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    path = F.array_compact(F.array(*[F.last(name, ignorenulls=True).over(nearest) for name in siblings]))
    return held.withColumn("path", path).drop(*siblings)


def hash_trees(nodes: DataFrame, fanout: int = FANOUT, levels: int = BLOCK_LEVELS) -> tuple[DataFrame, DataFrame]:
    """The hash trees over ``nodes`` (group, at, size, node): ``nodes`` with each one's ``path``, and the roots (group, root).

    ``at`` numbers the ``size`` nodes of a group from 0.  While a group has several nodes, every ``fanout``
    consecutive ones (the last run: fewer, even one) are replaced by the hash of their hashes.
    """
    block = fanout**levels
    climbed = _climb(nodes, fanout, levels)
    tops = climbed.where(F.col("at") % block == 0).select(
        "group", F.col("block").alias("at"), F.ceil(F.col("size") / block).alias("size"), F.col("top").alias("node")
    )
    tops = cut_lineage(tops)
    if tops.where("size > 1").isEmpty():
        return climbed.drop("block", "top"), tops.select("group", F.col("node").alias("root"))
    upper, roots = hash_trees(tops, fanout, levels)
    rest = upper.select("group", F.col("at").alias("block"), F.col("path").alias("rest"))
    found = climbed.join(rest, ["group", "block"])
    return found.withColumn("path", F.concat("path", "rest")).drop("rest", "block", "top"), roots


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its path."""
    return F.aggregate(path, leaf, lambda node, s: joined_hash(s["left"], node, s["right"]))


def build_manifest(
    docs: DataFrame, leaf: Column, id_col: str = "doc_id", group_col: str = "lang", carry: tuple[str, ...] = (), fanout: int = FANOUT
) -> DataFrame:
    """One row per row of ``docs``: doc_id, leaf, subroot (of its group), root, path, proof_sha256 and the columns to ``carry``.

    ``leaf`` is a hash of the row, such as :func:`row_hash`.  Leaves of a group are ordered by id (null first), equal
    ids by hash, so repeated rows are leaves of their own.  The groups' roots, null first and then by the bytes of their
    names, are the nodes of the last tree.  ``path`` holds the sibling hashes from the leaf to the root, which
    prove the row with :func:`folded`; ``proof_sha256`` is a digest of them.  An empty table has no rows.  Texts are
    hashed in place, so their length does not matter.
    """
    # The group as text that sorts null before all names.
    group = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    kept = F.struct(*carry) if carry else F.lit(None)
    leaves = docs.select(F.col(id_col).alias("doc_id"), group.alias("group"), leaf.alias("node"), kept.alias("carried"))
    rows, subroots = hash_trees(numbered(leaves, "group", ["doc_id", "node"]), fanout)
    tops = subroots.select(F.lit("").alias("group"), F.col("group").alias("name"), F.col("root").alias("node"))
    tops, roots = hash_trees(numbered(tops, "group", ["name"]), fanout)
    tops = tops.join(roots, "group").select(F.col("name").alias("group"), F.col("node").alias("subroot"), "root", F.col("path").alias("rest"))
    path = F.concat("path", "rest")
    siblings = F.concat_ws("", F.transform(path, lambda s: F.concat(s["left"], s["right"])))
    return rows.join(tops, "group").select(
        "doc_id", F.col("node").alias("leaf"), "subroot", "root", path.alias("path"),
        F.sha2(siblings, 256).alias("proof_sha256"), *[F.col("carried")[c].alias(c) for c in carry],
    )
