"""Sinks: keyed JSON messages, append-only logs and versioned tables.

Messages are written in the key/value layout of a message topic. With ``kafka_servers``
they go to Kafka (the Kafka connector must be on the classpath); otherwise to JSON files in a
folder, which is also what tests read back.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def as_messages(df: DataFrame, key: str) -> DataFrame:
    """``key`` and ``value`` string columns: the key column and the whole row as JSON."""
    row = F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})
    return df.select(F.col(key).cast("string").alias("key"), row.alias("value"))


def publish_json(df: DataFrame, key: str, target: str, kafka_servers: str | None = None) -> None:
    """Publish every row as a JSON message keyed by ``key`` to a topic or a folder."""
    msgs = as_messages(df, key)
    if kafka_servers:
        msgs.write.format("kafka").option("kafka.bootstrap.servers", kafka_servers).option("topic", target).save()
    else:
        msgs.write.mode("append").json(target)


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> str:
    """Write a table version to a folder that must not exist yet (never over its own input)."""
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def current_version(spark: SparkSession, base: str) -> str | None:
    """The newest version folder recorded for the versioned table at ``base``, if any."""
    try:
        log = spark.read.parquet(f"{base}/_versions")
    except AnalysisException:
        return None
    row = log.orderBy(F.col("written_at").desc(), F.col("path").desc()).select("path").first()
    return row["path"] if row else None


def commit_version(spark: SparkSession, base: str, df: DataFrame, stamp: str) -> str:
    """Write ``df`` as a new version of the table at ``base`` and record it as current.

    Readers follow the version log, so a version only becomes visible once it is complete, and
    the folder a plan reads from is never overwritten.
    """
    path = write_table(df, f"{base}/v-{stamp}")
    spark.createDataFrame([(path, stamp)], "path string, written_at string").write.mode("append").parquet(
        f"{base}/_versions")
    return path
