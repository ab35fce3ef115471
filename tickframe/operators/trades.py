"""The trade tape as analytics see it: one row per trade, first delivery wins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRADE_COLUMNS = (
    "received_at", "stock_symbol", "buy_order_id", "sell_order_id", "buy_user_id", "sell_user_id",
    "matched_price", "matched_quantity", "trade_timestamp",
)


# What candles, indicators and alerts read.
ANALYTIC_COLUMNS = ("stock_symbol", "matched_price", "matched_quantity", "trade_timestamp")


def distinct_trades(tape: DataFrame, columns: tuple[str, ...] = TRADE_COLUMNS) -> DataFrame:
    """Drop undecodable messages (null ``trade_id``) and redelivered copies.

    Of rows sharing a ``trade_id`` only the one with the smallest ``seq`` counts. This is an
    aggregation rather than a window, so copies collapse in the map-side partial aggregate
    and a trade redelivered many times never lands whole in one task. Pass only the
    ``columns`` a job needs: all of them take part in the aggregate and are shuffled.
    """
    # seq is unique, so the smallest (seq, ...) struct is exactly the first delivery.
    kept = [c for c in columns if c in tape.columns]
    first = F.min(F.struct("seq", *kept)).alias("_first")
    return (
        tape.where(F.col("trade_id").isNotNull())
        .groupBy("trade_id")
        .agg(first)
        .select("trade_id", "_first.*")
    )
