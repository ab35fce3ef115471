"""Price-move alerts between consecutive trades of a symbol in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.operators.sequence import SeriesLayout, own_rows, series, series_window

# Arrival order, one earlier row is all a price move needs.
ARRIVAL_LAYOUT = SeriesLayout(key="stock_symbol", order=("seq",), halo_rows=1)


def price_alerts(trades: DataFrame, threshold_pct: float = 1.0, layout: SeriesLayout = ARRIVAL_LAYOUT) -> DataFrame:
    """Trades whose price moved more than ``threshold_pct`` percent from the symbol's previous
    trade in arrival (``seq``) order. The first trade never alerts; a previous price of 0 gives
    no alert."""
    base = trades.select(
        "stock_symbol", "seq", "trade_timestamp", F.col("matched_price").alias("current_price")
    )
    s = series(base, layout).withColumn(
        "prev_price", F.lag("current_price").over(series_window(layout))
    )
    prev, cur = F.col("prev_price"), F.col("current_price")
    pct = (cur - prev) / prev * F.lit(100.0)
    alert = prev.isNotNull() & (prev != 0) & (F.abs(pct) > F.lit(threshold_pct))
    return (
        own_rows(s.where(alert).withColumn("change_pct", pct))
        .select("stock_symbol", "seq", "trade_timestamp", "prev_price", "current_price", "change_pct")
    )
