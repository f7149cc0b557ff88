"""The corpus operators applied to the tables of a folder: functions of (spark, source).

``source`` holds ``documents.parquet``, ``labels.parquet`` and ``embeddings.parquet``.  Tokenizer files
come from ``tokenizers``, by default the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.llm.alignment import align_tokenizers
from memberlens.llm.factor_dedup import remove_repeated_passages
from memberlens.llm.language import identify_languages
from memberlens.llm.licences import find_licences
from memberlens.llm.line_dedup import remove_boilerplate_lines
from memberlens.llm.manifest import build_manifest, folded, row_hash
from memberlens.llm.near_duplicates import near_duplicates
from memberlens.llm.neighbours import nearest_neighbours
from memberlens.llm.packing import pack_documents
from memberlens.llm.pieces import encoding_digests
from memberlens.llm.quality import judge_quality
from memberlens.llm.suffix_dedup import remove_repeated_strings
from memberlens.llm.token_counts import count_tokens
from memberlens.sources.tables import table_path


def _table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source, name))


def tokenizer_file(name: str, tokenizers: str | None = None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def licence_notices(spark: SparkSession, source: str) -> DataFrame:
    """The licence that each document states, with all its notices."""
    return find_licences(_table(spark, source, "documents"))


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """The language of each document; a quarter of them is held out from the training."""
    docs = _table(spark, source, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify_languages(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", F.size("stretches").alias("n_stretches"))


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicates(_table(spark, source, "documents"))


def packed_sequences(spark: SparkSession, source: str, tokenizers: str | None = None) -> DataFrame:
    """The place of each document's tokens in training sequences of 2048 tokens."""
    return pack_documents(_table(spark, source, "documents"), tokenizer_file("word_bpe_49k.json", tokenizers))


def passages_removed(spark: SparkSession, source: str) -> DataFrame:
    """What is left of each document without passages of 50 words that an earlier document has."""
    found = remove_repeated_passages(_table(spark, source, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"), "n_spans")


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Text statistics of each document and whether it is worth keeping."""
    return judge_quality(_table(spark, source, "documents"), _table(spark, source, "labels"))


def strings_removed(spark: SparkSession, source: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that occur earlier in the corpus."""
    found = remove_repeated_strings(_table(spark, source, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def piece_encodings(spark: SparkSession, source: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of each document's subword encoding and of its decoding."""
    return encoding_digests(_table(spark, source, "documents"), tokenizer_file("piece_bpe_32k.model", tokenizers))


def nearest_vectors(spark: SparkSession, source: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest_neighbours(_table(spark, source, "embeddings"), "vec_id % 20 = 0")


def boilerplate_removed(spark: SparkSession, source: str) -> DataFrame:
    """Each document without the lines that ten or more sites carry."""
    return remove_boilerplate_lines(_table(spark, source, "documents"))


def dataset_manifest(spark: SparkSession, source: str) -> DataFrame:
    """A hash tree over all documents, and whether each document as found still belongs to its root.

    The check must notice changes, so a seventh of the documents is checked with one character too many in
    ``n_chars``; those are reported as not verified.
    """
    docs = _table(spark, source, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    changed = (F.crc32(F.col("doc_id").cast("string")) % 7 == 0) & F.col("n_chars").isNotNull()
    altered = row_hash(*[f + 1 if i == 3 else f for i, f in enumerate(fields)])
    found = build_manifest(docs.withColumn("altered", F.when(changed, altered)), row_hash(*fields), carry=("altered",))
    found = found.withColumn("folded_root", folded(F.coalesce("altered", "leaf"), F.col("path")))
    return found.select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )


def token_counts(spark: SparkSession, source: str, tokenizers: str | None = None) -> DataFrame:
    """The length of each document in tokens of a byte-level vocabulary."""
    return count_tokens(_table(spark, source, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizers))


def aligned_tokenizers(spark: SparkSession, source: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies correspond in each document, and how usual its links are in the corpus."""
    files = [tokenizer_file(name, tokenizers) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return align_tokenizers(_table(spark, source, "documents"), *files)[0]
