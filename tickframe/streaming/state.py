"""Result tables of streams, written per micro-batch.

Each batch writes its outputs under ``<folder>/<table>/batch_id=<n>`` with overwrite, so a
batch that Spark re-runs after a failure rewrites the same files: outputs are written exactly
once per batch id, and a restart from the stream checkpoint neither loses nor repeats rows.
What a stream must remember is not here but in Spark's own state store.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class BatchTables:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}"

    def write(self, df: DataFrame, table: str, batch_id: int) -> DataFrame:
        """Write this batch's rows of ``table`` and return them as read back."""
        target = f"{self.path(table)}/batch_id={batch_id}"
        df.write.mode("overwrite").parquet(target)
        return self.spark.read.parquet(target)

    def read(self, table: str, schema: str) -> DataFrame:
        """All rows of ``table`` with their ``batch_id``."""
        full = f"{schema}, batch_id BIGINT"
        try:
            return self.spark.read.schema(full).parquet(self.path(table))
        except AnalysisException:  # no batch has written it yet
            return self.spark.createDataFrame([], full)

    def latest(self, table: str, schema: str, keys: list[str]) -> DataFrame:
        """The newest row of each key over all batches, for tables whose rows replace earlier ones."""
        df = self.read(table, schema)
        cols = [c for c in df.columns if c not in keys and c != "batch_id"]
        return df.groupBy(*keys).agg(F.max_by(F.struct(*cols), "batch_id").alias("_r")).select(*keys, "_r.*")


def write_once(df: DataFrame, folder: str, batch_id: int) -> DataFrame:
    """Write a batch's rows to ``<folder>/batch_id=<n>`` for another stream to read, unless they are there.

    Returns them as read back.

    The files appear together, by renaming their folder, so that a reader never sees a part of a
    batch, and a batch that runs again adds nothing.
    """
    jvm, conf = df.sparkSession._jvm, df.sparkSession._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(f"{folder}/batch_id={batch_id}")
    files = target.getFileSystem(conf)
    if not files.exists(target):
        staged = f"{folder}_staged/{uuid.uuid4().hex}"
        df.write.parquet(staged)
        files.mkdirs(target.getParent())
        files.rename(jvm.org.apache.hadoop.fs.Path(staged), target)
    return df.sparkSession.read.parquet(target.toString())


def written_stream(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """What ``write_once`` puts into ``folder``, as a stream that may start before the first batch is there."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(path)
    # The folders' names give a column, which has to be there from the start.
    return spark.readStream.schema(f"{schema}, batch_id BIGINT").parquet(folder).drop("batch_id")


def use_key_value_store(spark: SparkSession) -> None:
    """Let streams started from now on keep their state in RocksDB, which reads only the keys a batch touches."""
    spark.conf.set(
        "spark.sql.streaming.stateStore.providerClass",
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    )


def run_batches(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                processing_time: str | None = None, output_mode: str = "append"):
    """Run ``handle`` on every micro-batch. Without ``processing_time`` the query processes
    everything available and stops (``availableNow``); with it, it keeps running."""
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(handle).option("checkpointLocation", checkpoint)
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
