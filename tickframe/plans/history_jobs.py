"""Stored history as screens ask for it: bars by zoom level, orders by id, fills by user and day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.functions.time import local_date, tumble_start
from tickframe.operators.orders import order_details as details_of
from tickframe.plans.ingest_jobs import MINUTE_BAR_LOAD_JOB_SQL, minute_bar_load_job
from tickframe.plans.matching_jobs import matched_trades
from tickframe.session import use_utc
from tickframe.sources.tables import read_table

BAR_COLUMNS = ("open_price", "high_price", "low_price", "close_price", "volumes")


def bar_history(spark: SparkSession, root: str) -> DataFrame:
    """Every symbol's stored daily and minute bars as they are, numbered from the oldest."""
    use_utc(spark)
    daily = read_table(spark, root, "stored_bars").select(
        "stock_symbol", F.lit("daily").alias("grain"), F.col("date").cast("timestamp").alias("bar_time"), *BAR_COLUMNS)
    minute = minute_bar_load_job(spark, root).select("stock_symbol", F.lit("minute").alias("grain"), "bar_time", *BAR_COLUMNS)
    # A symbol has one bar a day or minute, so the calendar bounds the window.
    number = F.row_number().over(Window.partitionBy("stock_symbol", "grain").orderBy("bar_time"))
    return daily.unionByName(minute).select(
        "stock_symbol", "grain", number.cast("bigint").alias("bar_no"), "bar_time", *BAR_COLUMNS)


def intraday_bars(spark: SparkSession, root: str, widths: tuple[int, ...] = (5, 30, 60)) -> DataFrame:
    """Bars of ``widths`` minutes from the stored minute table, for the chart's zoom levels.

    An open, high or low that is missing or 0 counts as the minute's close; minutes without a
    close don't count.
    """
    minute = minute_bar_load_job(spark, root).where(F.col("close_price").isNotNull())
    price = {
        c: F.coalesce(F.when(F.col(c) != 0, F.col(c)), F.col("close_price")).alias(c)
        for c in ("open_price", "high_price", "low_price")
    }
    filled = minute.select("stock_symbol", "bar_time", *price.values(), "close_price", "volumes")
    starts = F.array(*(F.struct(F.lit(w).alias("minutes"), tumble_start(F.col("bar_time"), 60 * w).alias("bar_start")) for w in widths))
    return (
        filled.withColumn("bar", F.explode(starts))
        .groupBy("stock_symbol", F.col("bar.minutes").alias("minutes"), F.col("bar.bar_start").alias("bar_start"))
        .agg(
            F.min_by("open_price", "bar_time").alias("open_price"), F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"), F.max_by("close_price", "bar_time").alias("close_price"),
            F.sum("volumes").cast("bigint").alias("volumes"), F.count("*").alias("bars"),
        )
    )


def order_details(spark: SparkSession, root: str) -> DataFrame:
    """Look up every order id that order events name among the stored orders."""
    use_utc(spark)
    return details_of(read_table(spark, root, "placed_orders"), read_table(spark, root, "order_events"))


def order_fill_report(spark: SparkSession, root: str) -> DataFrame:
    """Shares bought and sold, traded value and mean prices per user and trading day."""
    trades = matched_trades(spark, root)
    sides = F.explode(F.array(*(
        F.struct(F.col(f"{side}_user_id").alias("user_id"), F.lit(side).alias("side")) for side in ("buy", "sell")))).alias("s")
    fills = trades.select(sides, local_date(F.col("trade_ts")).alias("trading_date"), "price", "quantity")
    value = F.col("price") * F.col("quantity")

    def of(side: str, x: Column) -> Column:
        return F.sum(F.when(F.col("s.side") == side, x))

    return fills.groupBy(F.col("s.user_id").alias("user_id"), "trading_date").agg(
        F.count("*").alias("fills"),
        F.coalesce(of("buy", F.col("quantity")), F.lit(0)).cast("bigint").alias("bought_quantity"),
        F.coalesce(of("sell", F.col("quantity")), F.lit(0)).cast("bigint").alias("sold_quantity"),
        F.sum(value).alias("traded_value"),
        (of("buy", value) / F.nullif(of("buy", F.col("quantity")), F.lit(0))).alias("avg_buy_price"),
        (of("sell", value) / F.nullif(of("sell", F.col("quantity")), F.lit(0))).alias("avg_sell_price"),
    )


# Daily and minute bars, numbered per symbol and grain.
BAR_HISTORY_SQL = f"""
WITH m AS ({MINUTE_BAR_LOAD_JOB_SQL}), b AS (
  SELECT stock_symbol, 'daily' AS grain, timezone('UTC', CAST(date AS TIMESTAMP)) AS bar_time, open_price, high_price, low_price,
         close_price, volumes FROM stored_bars
  UNION ALL
  SELECT stock_symbol, 'minute', bar_time, open_price, high_price, low_price, close_price, volumes FROM m
)
SELECT stock_symbol, grain, row_number() OVER (PARTITION BY stock_symbol, grain ORDER BY bar_time) AS bar_no, bar_time,
       open_price, high_price, low_price, close_price, volumes FROM b
"""

# Five-, thirty- and sixty-minute bars.
INTRADAY_BARS_SQL = f"""
WITH m AS ({MINUTE_BAR_LOAD_JOB_SQL}), w AS (
  SELECT m.*, w.minutes, to_timestamp(floor(epoch_us(bar_time) / (CAST(60000000 AS BIGINT) * w.minutes)) * 60 * w.minutes) AS bar_start
  FROM m, (VALUES (5), (30), (60)) w(minutes) WHERE close_price IS NOT NULL
)
SELECT stock_symbol, minutes, bar_start, first(coalesce(nullif(open_price, 0), close_price) ORDER BY bar_time) AS open_price,
       max(coalesce(nullif(high_price, 0), close_price)) AS high_price,
       min(coalesce(nullif(low_price, 0), close_price)) AS low_price,
       last(close_price ORDER BY bar_time) AS close_price, CAST(sum(volumes) AS BIGINT) AS volumes, count(*) AS bars
FROM w GROUP BY ALL
"""

# Stored orders by the ids that events name.
ORDER_DETAILS_SQL = f"""
SELECT e.requested_id, CASE WHEN NOT regexp_full_match(e.requested_id, '[0-9a-fA-F]{{8}}(-[0-9a-fA-F]{{4}}){{3}}-[0-9a-fA-F]{{12}}') THEN 'invalid_id'
                            WHEN o.order_id IS NULL THEN 'not_found' ELSE 'found' END AS outcome,
       o.user_id, o.stock_symbol, o.order_type, o.price, o.quantity, o.filled_quantity, o.filled_price_avg, o.status,
       o.created_timestamp, o.last_updated_timestamp
FROM (SELECT DISTINCT order_id AS requested_id FROM order_events WHERE order_id IS NOT NULL) e
LEFT JOIN placed_orders o ON o.order_id = e.requested_id
"""
