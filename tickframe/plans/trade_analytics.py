"""Batch analytics over the trade tape: candles, volume alerts and symbol lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators.candles import candles, volume_alerts
from tickframe.operators.instruments import symbol_info
from tickframe.operators.trades import ANALYTIC_COLUMNS, distinct_trades
from tickframe.session import use_utc
from tickframe.sources.tables import read_table

# The distinct trades: non-null trade_id, smallest seq per trade_id.
DISTINCT_TRADES_SQL = """
WITH trades AS (
  SELECT * FROM trade_tape WHERE trade_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY seq) = 1
)"""

# One-minute candles per symbol, in DuckDB, as a cross-check of trade_candles.
TRADE_CANDLES_SQL = DISTINCT_TRADES_SQL + """
SELECT stock_symbol,
       to_timestamp(floor(epoch_us(trade_timestamp) / 60000000) * 60) AS window_start,
       to_timestamp(floor(epoch_us(trade_timestamp) / 60000000) * 60 + 60) AS window_end,
       first(matched_price ORDER BY trade_timestamp, matched_price) FILTER (WHERE matched_price IS NOT NULL) AS open,
       max(matched_price) AS high,
       min(matched_price) AS low,
       last(matched_price ORDER BY trade_timestamp, matched_price) FILTER (WHERE matched_price IS NOT NULL) AS close,
       CAST(sum(matched_quantity) AS BIGINT) AS volume
FROM trades WHERE trade_timestamp IS NOT NULL GROUP BY ALL
"""

# One-hour candles per symbol, in DuckDB, as a cross-check of hourly_candles.
HOURLY_CANDLES_SQL = TRADE_CANDLES_SQL.replace("60000000", "3600000000").replace("* 60", "* 3600").replace("+ 60)", "+ 3600)")

# Minutes whose summed volume is above 1,000 shares, as a cross-check of volume_alerts.
VOLUME_ALERTS_SQL = DISTINCT_TRADES_SQL + """
SELECT stock_symbol,
       to_timestamp(floor(epoch_us(trade_timestamp) / 60000000) * 60) AS window_start,
       to_timestamp(floor(epoch_us(trade_timestamp) / 60000000) * 60 + 60) AS window_end,
       CAST(sum(matched_quantity) AS BIGINT) AS total_volume
FROM trades WHERE trade_timestamp IS NOT NULL GROUP BY ALL HAVING sum(matched_quantity) > 1000
"""

# Symbol lookups for every symbol on the tape, as a cross-check of trade_symbol_info.
TRADE_SYMBOL_INFO_SQL = """
SELECT s.stock_symbol, i.stock_symbol IS NOT NULL AS listed, i.stock_name, i.major, i.market_name
FROM (SELECT DISTINCT stock_symbol FROM trade_tape WHERE stock_symbol IS NOT NULL) s
LEFT JOIN instruments i ON i.stock_symbol = s.stock_symbol
"""


def load_trades(spark: SparkSession, root: str, columns: tuple[str, ...] = ANALYTIC_COLUMNS) -> DataFrame:
    """The distinct trades of the tape under ``root``, with ``columns`` besides trade_id and seq."""
    use_utc(spark)
    return distinct_trades(read_table(spark, root, "trade_tape"), columns)


def trade_candles(spark: SparkSession, root: str) -> DataFrame:
    """One-minute OHLCV candles per symbol from the trade tape."""
    return candles(load_trades(spark, root), width_seconds=60)


def hourly_candles(spark: SparkSession, root: str) -> DataFrame:
    """One-hour OHLCV candles per symbol, the width used when minute volumes are small."""
    return candles(load_trades(spark, root), width_seconds=3600)


def minute_volume_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Symbol-minutes whose traded volume is above 1,000 shares."""
    return volume_alerts(load_trades(spark, root), width_seconds=60, threshold=1000)


def trade_symbol_info(spark: SparkSession, root: str) -> DataFrame:
    """Name, sector and market of every symbol on the tape; unlisted symbols flagged."""
    use_utc(spark)
    tape = read_table(spark, root, "trade_tape")
    symbols = tape.where(F.col("stock_symbol").isNotNull()).select("stock_symbol").distinct()
    return symbol_info(symbols, read_table(spark, root, "instruments"))
