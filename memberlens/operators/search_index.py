"""Search-index documents of member profiles, and what changes in them from one day to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.functions.tags import FIELDS
from memberlens.operators.profiles import PROFILE_COLUMNS


def search_documents(profiles: DataFrame) -> DataFrame:
    """``doc_id, doc``: each profile as JSON with camelCase keys, under its member id."""
    doc = F.to_json(F.struct(*[F.col(c).alias(FIELDS[c][0]) for c in PROFILE_COLUMNS]))
    return profiles.select(F.col("member_id").alias("doc_id"), doc.alias("doc"))


def changed_documents(before: DataFrame, after: DataFrame) -> DataFrame:
    """``doc_id, action, doc`` of documents that are new (``create``) or differ (``update``) ``after``.

    Both sides are written in the same way, so equal documents have equal texts.
    """
    old = before.select("doc_id", F.col("doc").alias("old"))
    action = F.when(F.col("old").isNull(), "create").otherwise("update")
    joined = after.join(old, "doc_id", "left").where(~F.col("doc").eqNullSafe(F.col("old")))
    return joined.select("doc_id", action.alias("action"), "doc")


def load_lines(documents: DataFrame) -> DataFrame:
    """``value``: two lines of newline-delimited JSON per document, its id and then the document.

    A search server replaces the document under that id, so loading the same lines twice changes nothing.
    """
    head = F.to_json(F.struct(F.struct(F.col("doc_id").cast("string").alias("_id")).alias("index")))
    return documents.select(F.concat(head, F.lit("\n"), F.col("doc")).alias("value"))
