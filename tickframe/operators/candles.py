"""OHLCV candles and volume alerts over trades."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.functions.time import shift_seconds, tumble_start


def candles(
    trades: DataFrame,
    width_seconds: int = 60,
    symbol: str = "stock_symbol",
    ts: str = "trade_timestamp",
    price: str = "matched_price",
    quantity: str = "matched_quantity",
) -> DataFrame:
    """Per symbol and UTC-aligned tumbling window: open, high, low, close and volume.

    open is the price at the earliest timestamp (the lowest on a tie) and close the price at
    the latest (the highest on a tie), via min/max of ``(ts, price)`` structs. Windows without
    trades give no row, and a trade without a time belongs to no window. Partial aggregation runs before the shuffle, so a busy symbol-window
    is combined map-side.
    """
    # Only trades with a time and a price can open or close a candle.
    point = F.when(F.col(price).isNotNull(), F.struct(F.col(ts).alias("t"), F.col(price).alias("p")))
    return (
        trades.where(F.col(ts).isNotNull())
        .withColumn("window_start", tumble_start(F.col(ts), width_seconds))
        .groupBy(symbol, "window_start")
        .agg(
            F.min(point).alias("_first"),
            F.max(point).alias("_last"),
            F.max(price).alias("high"),
            F.min(price).alias("low"),
            F.sum(quantity).cast("bigint").alias("volume"),
        )
        .select(
            F.col(symbol).alias("stock_symbol"),
            "window_start",
            shift_seconds(F.col("window_start"), width_seconds).alias("window_end"),
            F.col("_first.p").alias("open"),
            "high",
            "low",
            F.col("_last.p").alias("close"),
            "volume",
        )
    )


def volume_alerts(
    trades: DataFrame,
    width_seconds: int = 60,
    threshold: int = 1000,
    symbol: str = "stock_symbol",
    ts: str = "trade_timestamp",
    quantity: str = "matched_quantity",
) -> DataFrame:
    """Symbol windows whose summed quantity is strictly above ``threshold``."""
    return (
        trades.where(F.col(ts).isNotNull())
        .withColumn("window_start", tumble_start(F.col(ts), width_seconds))
        .groupBy(symbol, "window_start")
        .agg(F.sum(quantity).cast("bigint").alias("total_volume"))
        .where(F.col("total_volume") > threshold)
        .select(
            F.col(symbol).alias("stock_symbol"),
            "window_start",
            shift_seconds(F.col("window_start"), width_seconds).alias("window_end"),
            "total_volume",
        )
    )
