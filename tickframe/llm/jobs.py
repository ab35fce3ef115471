"""The corpus operators as jobs over the stored tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm import (
    byte_pairs,
    embedding_duplicates,
    language_models,
    mixing,
    near_duplicates,
    personal_data,
    pieces,
    quality_rules,
    quality_trees,
    repeated_lines,
    token_files,
)
from tickframe.llm.tables import documents
from tickframe.session import new_folder

PIECE_MODEL, WORD_TOKENIZER, END_ID = "piece_bpe_32k.model", "word_bpe_49k.json", 2
BYTE_PAIRS = "byte_bpe_50k.json"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 80 % or more of their four-word shingles."""
    return near_duplicates.near_duplicates(documents(spark, root), shingle_words=4)


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of vectors with a cosine of 0.95 or more."""
    return embedding_duplicates.similar_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    return mixing.mixed_sizes(documents(spark, root))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.stop)), ",")


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of each document: counts by kind, all places, and a digest of those found by form."""
    found = personal_data.personal_data(documents(spark, root))
    kinds = F.transform("spans", lambda span: span.kind)
    counts = [
        (F.size("spans") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
        for kind in personal_data.KINDS
    ]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(_joined(F.col("spans")).cast("binary"), 256).alias("base_sha256"),
        _joined(F.concat("spans", "terms")).alias("spans"),
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is good, learned from four fifths of the labels.

    Documents whose id has a CRC-32 that five divides are held out from learning, so that the
    scores can be judged on them.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out)
    scores = quality_trees.quality_scores(documents(spark, root), labels.select("doc_id", F.col("quality").alias("label")))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """How much each document resembles those labelled good rather than the rest of the corpus."""
    good = spark.read.parquet(f"{root}/labels.parquet").where("quality = 1")
    return language_models.scored_texts(documents(spark, root), good)


def quality_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Measurements, failed rules and the verdict of the current policy for each document."""
    return quality_rules.judged(documents(spark, root))


def piece_ids(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SentencePiece ids, and the text that they decode to."""
    model = tokenizer_file(PIECE_MODEL)
    texts = documents(spark, root).select("doc_id", "text")
    return pieces.encoded_and_decoded(texts, model).withColumn("n_pieces", F.size("piece_ids"))


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents to a token file, read it back, and say where each document lies in it."""
    path = new_folder(spark, "token-file")
    token_files.write_token_file(documents(spark, root), path, tokenizer_file(WORD_TOKENIZER), END_ID)
    read = token_files.read_token_file(spark, path)
    return read.select("doc_id", "start", F.size("ids").cast("long").alias("n_tokens"), "ids_crc32")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """All documents, without passages of three lines or sentences or more that stand earlier in the corpus."""
    return repeated_lines.without_repeated_lines(documents(spark, root))


def byte_pair_ids(spark: SparkSession, root: str) -> DataFrame:
    """Digests of each document's byte-pair ids and of the text that they decode to."""
    texts = documents(spark, root).select("doc_id", "text")
    found = byte_pairs.encoded(texts, tokenizer_file(BYTE_PAIRS), decode=True)
    return found.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
