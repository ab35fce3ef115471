"""Bar files: one CSV per ticker inside its sector folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickframe.functions.text import symbol_from_file

BAR_FILE_COLUMNS = ("ticker", "date", "open", "high", "low", "close", "volume")


def write_bars_csv(bars: DataFrame, root: str, sector: str = "sector", symbol: str = "stock_symbol") -> str:
    """Write one CSV file per symbol under ``root/sector=<S>/symbol=<T>/``.

    The header is ``ticker,date,open,high,low,close,volume``. Rows are clustered by
    (sector, symbol) first, so every symbol is written by one task into one file and one
    folder only; the folders are Spark's partition layout, which any Spark reader scans back
    with the sector and symbol as columns.
    """
    out = bars.select(
        F.col(sector).alias("sector"), F.col(symbol).alias("symbol"),
        F.col(symbol).alias("ticker"), *[F.col(c) for c in BAR_FILE_COLUMNS[1:]],
    )
    (
        out.repartition("sector", "symbol")
        .sortWithinPartitions("sector", "symbol", "date")
        .write.mode("errorifexists")
        .partitionBy("sector", "symbol")
        .option("header", True)
        .csv(root)
    )
    return root


def read_bars_csv(spark: SparkSession, root: str, schema: StructType | str) -> DataFrame:
    """Scan every bar CSV under ``root`` (recursively) with an explicit schema.

    Adds ``sector`` and ``stock_symbol`` from each file's path, as the loaders do rather than
    trusting the ticker cell: ``<sector>/<SYMBOL>.csv`` (the vendor layout, a ``_suffix`` after
    the symbol is dropped) or ``sector=<S>/symbol=<T>/part-...csv`` (the layout of
    ``write_bars_csv``).
    """
    df = spark.read.schema(schema).option("header", True).option("recursiveFileLookup", True).csv(root)
    path = F.col("_metadata.file_path")
    in_folder = F.regexp_extract(path, r"/symbol=([^/]+)/[^/]*$", 1)
    sector_key = F.regexp_extract(path, r"/sector=([^/]+)/", 1)
    parent = F.regexp_extract(path, r"/([^/]+)/[^/]*$", 1)
    return df.withColumn(
        "stock_symbol", F.when(in_folder != "", in_folder).otherwise(symbol_from_file(path, cut_at_underscore=True))
    ).withColumn("sector", F.when(sector_key != "", sector_key).otherwise(parent))
