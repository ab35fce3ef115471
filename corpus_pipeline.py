"""From raw documents to token ids: filter, de-duplicate, mix and encode a corpus.

Each stage takes the documents that the stage before it left and returns those it leaves, with
the columns of ``documents``; the last returns token ids. Stages are written as Parquet one by
one, so that a failed run can go on from its last whole stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm import jobs, mixing, near_duplicates, pieces, quality_rules, repeated_lines
from tickframe.llm.tables import documents, saved


def _recounted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` as its changed texts have it."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.accepted(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages that stand in an earlier one; those with no word left go."""
    cut = repeated_lines.without_repeated_lines(docs)
    left = (F.col("n_removed") == 0) | F.col("text").rlike(r"[^ \t-\r]")
    return _recounted(cut.where(left).select(*docs.columns))


def one_of_each_kind(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates.

    Documents are told apart by id and text, so that texts which share an id, or have none, are
    judged each on its own. Rows that repeat both are one document, of which one row stays.
    """
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("key"))
    found = near_duplicates.near_duplicates(rows.select(F.col("key").alias("doc_id"), "row.text"))
    found = found.groupBy(F.col("doc_id").alias("key")).agg(F.first("kept").alias("kept"), F.count("*").alias("n"))
    found = saved(found.where("NOT kept OR n > 1"), "corpus")
    # Repeated rows are few as a rule; only they are gathered by key.
    once = rows.join(found.where("kept").select("key"), "key", "left_semi").dropDuplicates(["key"])
    return rows.join(found.select("key"), "key", "left_anti").unionByName(once).select("row.*")


def mixed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The sources in their target shares: documents in part, whole or twice."""
    return _recounted(mixing.mixed_texts(docs))


def encoded(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each text, with the text as it decodes from them."""
    model = jobs.tokenizer_file(jobs.PIECE_MODEL)
    texts = docs.select("doc_id", "lang", "source", "text")
    return pieces.encoded_and_decoded(texts, model).withColumnRenamed("decoded", "text")


STAGES = [
    ("quality rules", good_documents),
    ("line de-duplication", without_repeats),
    ("near-duplicates", one_of_each_kind),
    ("source mix", mixed),
    ("token ids", encoded),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs = documents(spark, root)
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, root), "corpus")
    return docs
