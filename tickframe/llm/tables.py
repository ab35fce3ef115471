"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.session import new_folder


def saved(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps then neither repeat its work nor depend on the executors that did it.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def matched(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Rows of ``docs`` as a column ``row``, joined to what was found on them, a column ``match``.

    ``found`` has ``doc_id`` and ``text_key``, the hash of the text, null read as empty. As each side
    is one column, their names can't clash. Null ids match each other.
    """
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("key"))
    same = F.col("row.doc_id").eqNullSafe(F.col("match.doc_id")) & (F.col("key") == F.col("match.text_key"))
    return rows.join(found.select(F.struct("*").alias("match")), same, how)
