"""From raw documents to packed training sequences.

Five stages run one after the other: quality rules, removal of boilerplate lines, one document per
group of near-duplicates, removal of repeated strings, and packing.  Each is a function of
(spark, docs, source) on what the stage before has kept.  All but the last return the columns of the
documents table: doc_id, text, lang, source and n_chars.  Documents without an id take part
under an id made from their text.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.llm.line_dedup import remove_boilerplate_lines
from memberlens.llm.near_duplicates import near_duplicates
from memberlens.llm.packing import pack_documents
from memberlens.llm.quality import judge_quality
from memberlens.llm.queries import tokenizer_file
from memberlens.llm.suffix_dedup import remove_repeated_strings
from memberlens.sources.sinks import cut_lineage, shared_dir
from memberlens.sources.tables import table_path

CARRIED = ("doc_id", "lang", "source")
#: Documents that share this much of their word shingles count as one.
SIMILARITY_PERCENT = 80


def _key() -> Column:
    return F.coalesce("doc_id", F.xxhash64("text"))


def _with_own_keys(docs: DataFrame) -> DataFrame:
    """The documents with a ``key``: their id, or one made from id and text where different texts share an id."""
    keyed = docs.withColumn("key", _key())
    text = F.xxhash64("text")
    shared = keyed.groupBy("key").agg(F.min(text).alias("low"), F.max(text).alias("high")).where("low < high")
    shared = cut_lineage(shared.select("key", F.lit(True).alias("shared")))
    if shared.isEmpty():
        return keyed
    own = F.xxhash64("key", "text").bitwiseAND((1 << 62) - 1).bitwiseOR(F.lit(1 << 62))  # behind the usual ids
    return keyed.join(shared, "key", "left").withColumn("key", F.when(F.col("shared"), own).otherwise(F.col("key"))).drop("shared")


def _document(text: Column) -> list[Column]:
    return [F.col("carried.doc_id"), text.alias("text"), F.col("carried.lang"), F.col("carried.source"), F.length(text).cast("long").alias("n_chars")]


def good_documents(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Leave out the documents that the quality rules reject."""
    verdicts = judge_quality(docs, spark.read.parquet(table_path(source, "labels")))
    good = verdicts.where("kept").select(F.col("doc_id").alias("id"), "text_key")
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("text") == F.col("text_key"))
    return docs.join(good, same, "left_semi")


def without_boilerplate(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Take out the lines that many sites carry."""
    return remove_boilerplate_lines(docs, carry=CARRIED).select(*_document(F.col("text")))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates, and one of each repeated row."""
    keyed = _with_own_keys(docs)
    kept = near_duplicates(keyed, id_col="key", similarity_percent=SIMILARITY_PERCENT).where("kept").select(F.col("doc_id").alias("key"))
    return keyed.join(kept, "key", "left_semi").dropDuplicates(["key", "text"]).select(docs.columns)


def without_repeated_strings(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Take out long strings that occur earlier; a character that a cut would split goes as a whole."""
    found = remove_repeated_strings(docs.withColumn("key", _key()), id_col="key", carry=CARRIED, whole_characters=True)
    return found.select(*_document(F.col("kept").cast("string")))


def packed(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Tokenize what is left and place it in sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_boilerplate),
    ("near-duplicates", without_near_duplicates),
    ("repeated strings", without_repeated_strings),
    ("packing", packed),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """Run all stages on the documents of ``source``; each is stored, and the next one reads it.

    The results lie in a new folder under the cluster's shared folder.  Those of the stages before the
    last are deleted at the end.
    """
    docs, folder = spark.read.parquet(table_path(source, "documents")), shared_dir(spark, "corpus", uuid.uuid4().hex)
    paths = [f"{folder}/{k}" for k in range(len(STAGES))]
    for path, (_, stage) in zip(paths, STAGES, strict=True):
        stage(spark, docs, source).write.parquet(path)
        docs = spark.read.parquet(path)
    for path in paths[:-1]:
        made = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        made.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(made, True)
    return docs
