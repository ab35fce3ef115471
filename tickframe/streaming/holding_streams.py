"""Settling matched trades into each user's holdings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.streaming.state import BatchTables, run_batches
from tickframe.streaming.trade_streams import distinct_trades

TRADES = ("trade_id STRING, seq BIGINT, stock_symbol STRING, buy_user_id STRING, sell_user_id STRING, "
          "matched_price DOUBLE, matched_quantity INT, late BOOLEAN")
HOLDINGS = "user_id BIGINT, stock_id BIGINT, stock_symbol STRING, quantity BIGINT, mean_price DECIMAL(10,2)"
#: Prices are taken as decimals of this many places, from their shortest form.
PLACES = 6


def sides(trades: DataFrame, accounts: DataFrame, instruments: DataFrame) -> DataFrame:
    """The buying and the selling side of each trade, with the ``reason`` why it does not settle, if any."""
    both = F.array(*(F.struct(F.lit(side).alias("side"), F.col(f"{side}_user_id").alias("user")) for side in ("buy", "sell")))
    known_users = accounts.select("user_id").distinct()
    stocks = instruments.select("stock_id", F.col("stock_symbol").alias("listed"))
    reason = (
        F.when(F.col("matched_price").isNull() | F.col("matched_quantity").isNull(), "no_price_or_quantity")
        .when(F.col("user_id").isNull(), "unknown_user").when(F.col("stock_id").isNull(), "unknown_stock")
    )
    return (
        trades.select("trade_id", "seq", "stock_symbol", "matched_price", "matched_quantity", F.inline(both))
        .withColumn("id", F.col("user").try_cast("bigint"))
        .join(known_users, F.col("id") == F.col("user_id"), "left")
        .join(stocks, F.col("stock_symbol") == F.col("listed"), "left").drop("id", "listed").withColumn("reason", reason)
    )


def mean_to_cents(total: Column, shares: Column) -> Column:
    """``total / shares`` to cents, half away from zero, in whole numbers throughout; 0 without shares."""
    unit = F.lit(10 ** (PLACES - 2)).cast("decimal(10,0)")  # of the total, in a cent
    whole = (total * 10**PLACES).cast("decimal(38,0)")
    size = F.abs(whole)
    cents = F.call_function("div", 2 * size + shares * unit, 2 * shares * unit) * F.signum(whole).cast("bigint")
    return F.when(shares > 0, cents.cast("decimal(20,0)") / 100).otherwise(0).cast("decimal(10,2)")


def run_holdings(trades: DataFrame, accounts: DataFrame, instruments: DataFrame, folder: str, processing_time: str | None = None):
    """Keep each user's position in each stock: shares bought less shares sold, and the mean price paid.

    Sums of shares and money are exact and live in Spark's state store, so neither the order of
    trades nor the cut of batches matters. A changed position is written as the new row of its user
    and stock; sides that do not settle are set aside with a reason.
    """
    tables = BatchTables(trades.sparkSession, folder)
    found = sides(distinct_trades(trades, folder, processing_time, columns=TRADES), accounts, instruments)
    bought = F.col("side") == "buy"
    shares = F.col("matched_quantity").cast("bigint")
    settled = found.where(F.col("reason").isNull()).groupBy("user_id", "stock_id", "stock_symbol").agg(
        F.sum(F.when(bought, shares).otherwise(-shares)).alias("quantity"),
        F.coalesce(F.sum(F.when(bought, shares)), F.lit(0)).alias("bought"),
        F.sum(F.when(bought, F.col("matched_price").cast(f"decimal(20,{PLACES})") * shares.cast("decimal(10,0)"))).alias("paid"),
    )

    def keep(batch: DataFrame, batch_id: int) -> None:
        mean = mean_to_cents(F.coalesce("paid", F.lit(0)), F.col("bought"))
        tables.write(batch.select("user_id", "stock_id", "stock_symbol", "quantity", mean.alias("mean_price")), "holdings", batch_id)

    def set_aside(batch: DataFrame, batch_id: int) -> None:
        tables.write(batch, "unsettled", batch_id)

    failed = found.where(F.col("reason").isNotNull()).select("trade_id", "seq", "side", "user", "stock_symbol", "reason")
    run_batches(failed, set_aside, f"{folder}/unsettled_checkpoint", processing_time)
    return run_batches(settled, keep, f"{folder}/results_checkpoint", processing_time, "update")


def final_holdings(tables: BatchTables) -> DataFrame:
    return tables.latest("holdings", HOLDINGS, ["user_id", "stock_id"]).select(*(c.split()[0] for c in HOLDINGS.split(", ")))
