"""How right the forecasts and trading signals would have been."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.functions.joins import join_null_safe
from tickframe.functions.time import local_date
from tickframe.operators import bars as B
from tickframe.operators import forecast as FC
from tickframe.operators.sequence import own_rows
from tickframe.plans.indicator_jobs import voted_frame
from tickframe.plans.trade_analytics import load_trades
from tickframe.session import new_folder, use_utc
from tickframe.sources.sinks import write_table
from tickframe.sources.tables import read_table

RULES = ("sma", "rsi", "macd", "band")


def judged_votes(votes: DataFrame) -> DataFrame:
    """Per symbol, rule and side: votes, how many were right, and the mean price move after them.

    A vote is judged by the price of the symbol's last trade on the same market day; that trade's own
    votes are not judged. Trades without a time or a price above or below 0 are left out first.
    """
    priced = votes.where("trade_timestamp IS NOT NULL AND price <> 0").withColumn("day", local_date(F.col("trade_timestamp")))
    last = priced.groupBy("stock_symbol", "day").agg(F.max(F.struct("trade_timestamp", "seq", F.col("price").alias("final"))).alias("last"))
    judged = join_null_safe(priced, last, ["stock_symbol", "day"]).where("seq <> last.seq")
    sides = F.array(*(F.struct(F.lit(r).alias("rule"), F.col(f"{r}_vote").alias("side")) for r in RULES),
                    F.struct(F.lit("signal").alias("rule"), F.col("signal").alias("side")))
    move = ((F.col("last.final") - F.col("price")) / F.col("price") * 100).alias("move")
    cast = judged.select("stock_symbol", move, F.inline(sides)).where("side <> 'HOLD'")
    right = F.when(F.col("side") == "BUY", F.col("move") > 0).otherwise(F.col("move") < 0)
    return cast.groupBy("stock_symbol", "rule", "side").agg(
        F.count("*").alias("trades"), F.count_if(right).alias("hits"), F.avg("move").alias("mean_move_pct"))


def signal_backtest_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Judge every vote and signal by the price move to the end of its trading day; writes the results table."""
    votes = own_rows(voted_frame(load_trades(spark, root)))
    out = out or new_folder(spark, "signal_backtest")
    return spark.read.parquet(write_table(judged_votes(votes), f"{out}/results"))


def forecast_backtest(bars: DataFrame) -> DataFrame:
    """Every short- and long-term forecast from past month ends beside the closes that followed."""
    short = bars.select("stock_symbol", F.lit("short").alias("horizon"), F.lit(15).alias("steps"), "date",
                        F.col("close_price").cast("double").alias("close"))
    long = B.monthly_average(bars).select("stock_symbol", F.lit("long").alias("horizon"), F.lit(12).alias("steps"), "date", "close")
    return short.unionByName(long).groupBy("stock_symbol", "horizon").applyInPandas(FC.backtest_series, FC.BACKTEST_SCHEMA)


def forecast_backtest_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Replay the forecasts at past month ends.

    Writes the backtest table, the mean absolute error of each horizon and step beside that of
    repeating the origin's close, and the symbols left out for their short history.
    """
    use_utc(spark)
    out = out or new_folder(spark, "forecast_backtest")
    bars = read_table(spark, root, "stored_bars")
    table = spark.read.parquet(write_table(forecast_backtest(bars), f"{out}/backtest"))
    errors = [F.avg(F.abs(F.col(c) - F.col("actual"))).alias(name) for c, name in (("predicted", "mae"), ("origin_close", "naive_mae"))]
    write_table(table.groupBy("horizon", "step").agg(*errors), f"{out}/errors")
    wanted = bars.select("stock_symbol").distinct().withColumn("horizon", F.explode(F.array(F.lit("short"), F.lit("long"))))
    write_table(wanted.join(table, ["stock_symbol", "horizon"], "left_anti"), f"{out}/skipped")
    return table


# Votes and signals judged by the last price of their trading day, from the votes in view ``votes``.
JUDGED_VOTES_SQL = """
WITH p AS (
  SELECT *, CAST(trade_timestamp + INTERVAL 7 HOUR AS DATE) AS day FROM votes WHERE trade_timestamp IS NOT NULL AND price <> 0
), j AS (
  SELECT *, last_value(price) OVER w AS final, last_value(seq) OVER w AS last_seq FROM p
  WINDOW w AS (PARTITION BY stock_symbol, day ORDER BY trade_timestamp, seq ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
), v AS (
  SELECT stock_symbol, (final - price) / price * 100 AS move,
         unnest(['sma', 'rsi', 'macd', 'band', 'signal']) AS rule,
         unnest([sma_vote, rsi_vote, macd_vote, band_vote, signal]) AS side
  FROM j WHERE seq <> last_seq
)
SELECT stock_symbol, rule, side, count(*) AS trades,
       count(*) FILTER (WHERE CASE side WHEN 'BUY' THEN move > 0 ELSE move < 0 END) AS hits, avg(move) AS mean_move_pct
FROM v WHERE side <> 'HOLD' GROUP BY ALL
"""
