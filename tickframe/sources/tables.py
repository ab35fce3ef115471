"""Explicit schemas and readers for the exchange's tables.

Every table is read with its declared schema, so a job never depends on inference and a
stream can be started over the same files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS: dict[str, str] = {
    # matched trades as they come off the trade topic
    "trade_tape": (
        "seq BIGINT, received_at TIMESTAMP, trade_id STRING, stock_symbol STRING, "
        "buy_order_id STRING, sell_order_id STRING, buy_user_id STRING, sell_user_id STRING, "
        "matched_price DOUBLE, matched_quantity INT, trade_timestamp TIMESTAMP"
    ),
    # raw order commands off the command topic
    "command_log": (
        "seq BIGINT, received_at TIMESTAMP, order_id STRING, user_id STRING, stock_symbol STRING, "
        "order_type STRING, price DOUBLE, quantity INT, created_timestamp STRING, action_type STRING"
    ),
    # order state changes published by the matcher
    "order_events": (
        "event_seq BIGINT, received_at TIMESTAMP, order_id STRING, status_at_event STRING, "
        "filled_quantity_at_event INT, filled_price_avg_at_event DOUBLE, event_timestamp STRING, "
        "event_details STRING"
    ),
    # the stored orders table
    "placed_orders": (
        "order_id STRING, user_id BIGINT, stock_symbol STRING, order_type STRING, "
        "price DECIMAL(10,2), quantity INT, filled_quantity INT, filled_price_avg DECIMAL(10,2), "
        "status STRING, created_timestamp TIMESTAMP, last_updated_timestamp TIMESTAMP"
    ),
    # stored daily bars
    "stored_bars": (
        "stock_symbol STRING, date DATE, open_price DECIMAL(10,2), high_price DECIMAL(10,2), "
        "low_price DECIMAL(10,2), close_price DECIMAL(10,2), volumes BIGINT"
    ),
    # raw vendor daily bar cells, all text
    "vendor_bars": (
        "source_file STRING, vendor STRING, fetched_at TIMESTAMP, line_no INT, ticker STRING, "
        "time STRING, open STRING, high STRING, low STRING, close STRING, volume STRING"
    ),
    # intraday one-minute bar files
    "minute_bars": (
        "source_file STRING, ticker STRING, bar_time TIMESTAMP, open DOUBLE, high DOUBLE, "
        "low DOUBLE, close DOUBLE, volume DOUBLE, fetched_at TIMESTAMP"
    ),
    "instruments": (
        "stock_id BIGINT, stock_symbol STRING, stock_name STRING, major STRING, market_name STRING"
    ),
    "accounts": (
        "user_id BIGINT, user_name STRING, user_email STRING, balance BIGINT, created_at TIMESTAMP"
    ),
    "login_attempts": (
        "attempt_id BIGINT, user_email STRING, login_time TIMESTAMP, password_ok BOOLEAN"
    ),
}


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``root`` with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(root, name))


def read_stream(spark: SparkSession, root: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Read table ``name`` under ``root`` as a file stream, each file once and oldest first.

    The table is every file in ``root`` named ``<name>*.parquet``, and every file in folders of
    such names, as Spark writes a table. New files become new micro-batches. A table that isn't
    there is an error, as it is in a batch.
    """
    files = f"{root.rstrip('/')}/{name}*.parquet"
    spark.read.schema(schema_of(name)).parquet(files)
    reader = spark.readStream.schema(schema_of(name)).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(files)
