"""The streaming jobs, run over the stored tables as streams until everything is read.

Each run gets its own folder under the shared checkpoint root for its stream checkpoint,
state and outputs, and returns the job's final table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tickframe.operators.trades import distinct_trades
from tickframe.session import new_folder, use_utc
from tickframe.sources.tables import read_stream, read_table
from tickframe.streaming import command_streams as CS
from tickframe.streaming import holding_streams as HS
from tickframe.streaming import lifecycle_streams as LS
from tickframe.streaming import order_streams as OS
from tickframe.streaming import trade_streams as TS
from tickframe.streaming.state import BatchTables


def _trades(spark: SparkSession, root: str, files_per_batch: int | None = None) -> DataFrame:
    use_utc(spark)
    return read_stream(spark, root, "trade_tape", files_per_batch)


def candle_stream_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Live one-minute candles with ten seconds of allowed lateness; the final candles."""
    folder = folder or new_folder(spark, "candle_stream")
    TS.run_candle_stream(_trades(spark, root), folder)
    return TS.final_candles(BatchTables(spark, folder))


def volume_alert_stream_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Streaming one-minute volume alerts above 1,000 shares; the final alert per window."""
    folder = folder or new_folder(spark, "volume_alert_stream")
    TS.run_volume_alert_stream(_trades(spark, root), folder)
    return TS.final_volume_alerts(BatchTables(spark, folder))


def price_alert_stream_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Streaming price-move alerts with last prices kept across batches; all alerts raised."""
    folder = folder or new_folder(spark, "price_alert_stream")
    TS.run_price_alert_stream(_trades(spark, root), folder)
    return TS.final_price_alerts(BatchTables(spark, folder))


def indicator_stream_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Streaming indicators and signals; the final row of every trade."""
    folder = folder or new_folder(spark, "indicator_stream")
    TS.run_indicator_stream(_trades(spark, root), folder)
    return TS.final_indicator_rows(BatchTables(spark, folder))


def trade_relay_batches(spark: SparkSession, root: str) -> DataFrame:
    """The 5-second pushes of matched trades to connected clients, one row per trade pushed."""
    use_utc(spark)
    return TS.relay_batches(distinct_trades(read_table(spark, root, "trade_tape")))


def trade_push_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Push the trade stream to clients, one message for every five seconds with trades; all messages."""
    folder = folder or new_folder(spark, "trade_push")
    TS.run_trade_push(_trades(spark, root), folder)
    return TS.final_pushes(BatchTables(spark, folder), dt.datetime.now(dt.timezone.utc))


def holdings_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Settle the trade stream into holdings; each user's position in each stock as it ends."""
    folder = folder or new_folder(spark, "holdings")
    HS.run_holdings(_trades(spark, root), read_table(spark, root, "accounts"), read_table(spark, root, "instruments"), folder)
    return HS.final_holdings(BatchTables(spark, folder))


def order_persistence_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Consume the order-event stream into the history log and the current orders table."""
    use_utc(spark)
    folder = folder or new_folder(spark, "order_persistence")
    orders = read_table(spark, root, "placed_orders")
    OS.run_order_persistence(read_stream(spark, root, "order_events"), orders, folder)
    return OS.final_orders(BatchTables(spark, folder), orders)


def login_lockout_stream_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Login lockouts on the attempt stream with checkpointed per-user state; all outcomes."""
    use_utc(spark)
    folder = folder or new_folder(spark, "login_lockouts")
    OS.run_login_lockouts(read_stream(spark, root, "login_attempts"), read_table(spark, root, "accounts"), folder)
    return BatchTables(spark, folder).read("outcomes", OS.OUTCOME_SCHEMA).drop("batch_id")


def order_matching_stream_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Match the command stream from its first row with the book as checkpointed state;
    writes trades, order events and ignored commands per batch and publishes trades keyed by
    symbol. Returns every fill."""
    use_utc(spark)
    folder = folder or new_folder(spark, "order_matching_stream")
    CS.run_order_matching(read_stream(spark, root, "command_log"), folder)
    return CS.final_trades(BatchTables(spark, folder))


def order_lifecycle_job(spark: SparkSession, root: str, folder: str | None = None,
                        kafka_servers: str | None = None) -> DataFrame:
    """Carry order requests from entry through matching to stored orders; every placed order as it ends."""
    use_utc(spark)
    folder = folder or new_folder(spark, "order_lifecycle")
    accounts, instruments = read_table(spark, root, "accounts"), read_table(spark, root, "instruments")
    LS.run_order_lifecycle(read_stream(spark, root, "command_log"), accounts, instruments, folder,
                           kafka_servers=kafka_servers)
    return LS.final_lifecycle_orders(BatchTables(spark, folder))


# Which 5-second push each distinct trade goes out in.
TRADE_RELAY_BATCHES_SQL = """
WITH t AS (
  SELECT * FROM trade_tape WHERE trade_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY seq) = 1
)
SELECT to_timestamp(floor(epoch_us(received_at) / 5000000) * 5) AS push_start,
       to_timestamp(floor(epoch_us(received_at) / 5000000) * 5 + 5) AS push_end,
       seq, trade_id, stock_symbol, buy_order_id, sell_order_id, matched_price AS price,
       matched_quantity AS quantity, trade_timestamp
FROM t
"""

# The messages pushed to clients: trades by five seconds of arrival.
TRADE_PUSH_JOB_SQL = """
SELECT to_timestamp(floor(epoch_us(received_at) / 5000000) * 5) AS push_start,
       to_timestamp(floor(epoch_us(received_at) / 5000000) * 5 + 5) AS push_end,
       count(*) AS trades, list(seq ORDER BY seq) AS seqs
FROM trade_tape WHERE trade_id IS NOT NULL GROUP BY ALL
"""

# Shares held and mean purchase price per user and stock.
HOLDINGS_JOB_SQL = """
WITH t AS (
  SELECT * FROM trade_tape WHERE trade_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY seq) = 1
), s AS (
  SELECT TRY_CAST(buy_user_id AS BIGINT) AS user_id, stock_symbol, CAST(matched_price AS DECIMAL(18,6)) AS price,
         matched_quantity AS bought, 0 AS sold FROM t
  UNION ALL
  SELECT TRY_CAST(sell_user_id AS BIGINT), stock_symbol, CAST(matched_price AS DECIMAL(18,6)), 0, matched_quantity FROM t
)
SELECT s.user_id, i.stock_id, s.stock_symbol, CAST(sum(bought - sold) AS BIGINT) AS quantity,
       CAST(CASE WHEN sum(bought) > 0 THEN
         CAST((CAST(2 * sum(price * bought) * 1000000 AS HUGEINT) + CAST(sum(bought) AS HUGEINT) * 10000)
              // (CAST(2 * sum(bought) AS HUGEINT) * 10000) AS DECIMAL(18,0)) / 100 ELSE 0 END AS DECIMAL(10,2)) AS mean_price
FROM s JOIN (SELECT DISTINCT user_id FROM accounts) a ON a.user_id = s.user_id JOIN instruments i ON i.stock_symbol = s.stock_symbol
WHERE price IS NOT NULL AND bought IS NOT NULL AND sold IS NOT NULL
GROUP BY ALL
"""

# Final candles once late trades (window ended at or before the latest earlier trade time
# minus 10 seconds, in arrival order) are dropped.
CANDLE_STREAM_JOB_SQL = """
WITH trades AS (
  SELECT * FROM trade_tape WHERE trade_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY seq) = 1
), w AS (
  SELECT *, max(trade_timestamp) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS w
  FROM trades
), kept AS (
  SELECT * FROM w
  WHERE trade_timestamp IS NOT NULL
    AND (w IS NULL OR floor(epoch_us(trade_timestamp) / 60000000) * 60000000 + 60000000 > epoch_us(w) - 10000000)
)
SELECT stock_symbol,
       to_timestamp(floor(epoch_us(trade_timestamp) / 60000000) * 60) AS window_start,
       to_timestamp(floor(epoch_us(trade_timestamp) / 60000000) * 60 + 60) AS window_end,
       first(matched_price ORDER BY trade_timestamp, matched_price) FILTER (WHERE matched_price IS NOT NULL) AS open,
       max(matched_price) AS high, min(matched_price) AS low,
       last(matched_price ORDER BY trade_timestamp, matched_price) FILTER (WHERE matched_price IS NOT NULL) AS close,
       CAST(sum(matched_quantity) AS BIGINT) AS volume
FROM kept GROUP BY ALL
"""
