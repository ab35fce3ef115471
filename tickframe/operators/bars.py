"""Daily, weekly, monthly and live-session bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.numeric import div_half_even
from tickframe.functions.text import clean_upper
from tickframe.functions.time import chart_week, local_date

PRICES = ("open", "high", "low", "close")
STORED = {"open": "open_price", "high": "high_price", "low": "low_price", "close": "close_price"}


def _cents(c: Column) -> Column:
    """A decimal(10,2) price as an exact whole number of cents."""
    return (c * 100).cast("bigint")


def monthly_average(bars: DataFrame, divisor: str = "calendar") -> DataFrame:
    """Per symbol and month: each OHLCV sum divided by the month's days, to 2 decimals.

    ``divisor="calendar"`` divides by the calendar days of the month (28 to 31), the stored
    monthly table's rule; ``"observed"`` by the number of bars the symbol has in the month.
    Sums are exact (cents and whole shares) and the quotient is rounded half to even exactly.
    Dated the 1st of the month.
    """
    month = F.trunc("date", "month")
    sums = [F.sum(_cents(F.col(STORED[p]))).alias(f"_{p}") for p in PRICES]
    g = bars.groupBy("stock_symbol", month.alias("date")).agg(
        *sums, F.sum("volumes").cast("bigint").alias("_volume"), F.count(F.lit(1)).alias("_rows")
    )
    days = F.dayofmonth(F.last_day("date")).cast("bigint") if divisor == "calendar" else F.col("_rows")
    if divisor not in ("calendar", "observed"):
        raise ValueError("divisor is 'calendar' or 'observed'")
    out = [(div_half_even(F.col(f"_{p}"), days) / F.lit(100.0)).alias(p) for p in PRICES]
    vol = (div_half_even(F.col("_volume") * 100, days) / F.lit(100.0)).alias("volume")
    return g.select("stock_symbol", "date", *out, vol)


def resample(bars: DataFrame, period: str) -> DataFrame:
    """Weekly or monthly bars from daily bars, dated by each period's last bar.

    First open, largest high, smallest low, last close and summed volume. Weeks use the chart's
    numbering (``chart_week``): they start on Sunday and restart at New Year. A day is one row
    per (symbol, date), so ``min_by``/``max_by`` on the date are exact and aggregate in a hash
    table with map-side partial aggregation.
    """
    if period == "week":
        keys = [F.year("date").alias("_y"), chart_week(F.col("date")).alias("_p")]
    elif period == "month":
        keys = [F.year("date").alias("_y"), F.month("date").alias("_p")]
    else:
        raise ValueError("period is 'week' or 'month'")
    return bars.groupBy("stock_symbol", *keys).agg(
        F.max("date").alias("date"),
        F.min_by("open_price", "date").alias("open"),
        F.max("high_price").alias("high"),
        F.min("low_price").alias("low"),
        F.max_by("close_price", "date").alias("close"),
        F.sum("volumes").cast("bigint").alias("volume"),
    ).drop("_y", "_p")


def trading_hours(minute_bars: DataFrame, ts: str = "bar_time", offset_hours: int = 7,
                  start_minute: int = 9 * 60, end_minute: int = 15 * 60) -> DataFrame:
    """Rows whose time, in the market's fixed-offset zone, is Monday to Friday within
    [start, end). Rows pass unchanged; a null time is not kept."""
    minute = (F.pmod(F.unix_micros(ts) + F.lit(offset_hours * 3_600_000_000), F.lit(86_400_000_000))
              / F.lit(60_000_000)).cast("int")
    weekday = F.dayofweek(local_date(F.col(ts), offset_hours))  # 1 = Sunday ... 7 = Saturday
    keep = F.col(ts).isNotNull() & weekday.between(2, 6) & (minute >= start_minute) & (minute < end_minute)
    return minute_bars.where(keep)


def refetch_order() -> list[Column]:
    """Which of two fetches of one minute bar wins: the later fetch, then the larger close;
    exact ties fall to the larger volume, open, high and low, with a missing value lowest."""
    low = F.lit(float("-inf"))
    return [F.col("fetched_at").alias("_k0"), F.coalesce(F.col("close"), low).alias("_k1"),
            F.coalesce(F.col("volume"), low).alias("_k2"), F.coalesce(F.col("open"), low).alias("_k3"),
            F.coalesce(F.col("high"), low).alias("_k4"), F.coalesce(F.col("low"), low).alias("_k5")]


def latest_minute_bars(minute_bars: DataFrame, symbol: Column | None = None) -> DataFrame:
    """One bar per (symbol, minute): the latest fetch wins, ties to the larger close.

    ``symbol`` defaults to the ticker cell stripped and upper-cased. Rows without a time or a
    close are skipped. An aggregation (not a window), so refetches collapse map-side.
    """
    sym = clean_upper(F.col("ticker")) if symbol is None else symbol
    latest = F.max(F.struct(*refetch_order(), "fetched_at", "close", "open", "high", "low", "volume", "source_file", "ticker"))
    return (
        minute_bars.where(F.col("bar_time").isNotNull() & F.col("close").isNotNull())
        .withColumn("stock_symbol", sym)
        .groupBy("stock_symbol", "bar_time")
        .agg(latest.alias("_b"))
        .select("stock_symbol", "bar_time", "_b.*")
        .drop("_k0", "_k1", "_k2", "_k3", "_k4", "_k5")
    )


def _filled(bars: DataFrame) -> DataFrame:
    """An open, high or low that is null or 0 becomes the bar's close; a null volume 0."""
    fix = lambda c: F.when(F.col(c).isNull() | (F.col(c) == 0), F.col("close")).otherwise(F.col(c))
    return bars.select(
        "stock_symbol", "bar_time", local_date(F.col("bar_time")).alias("date"),
        fix("open").alias("open"), fix("high").alias("high"), fix("low").alias("low"), "close",
        F.coalesce(F.col("volume"), F.lit(0.0)).alias("volume"),
    )


def session_candles(bars: DataFrame) -> DataFrame:
    """Each market day's candle per symbol from its (deduplicated) minute bars."""
    return _filled(bars).groupBy("stock_symbol", "date").agg(
        F.min_by("open", "bar_time").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "bar_time").alias("close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("bars"),
    )


def running_session_candles(bars: DataFrame) -> DataFrame:
    """The day's candle as it stood after each minute bar (one row per bar).

    Windows partition by (symbol, market day), so a group is at most one day of minutes.
    """
    w = Window.partitionBy("stock_symbol", "date").orderBy("bar_time").rowsBetween(Window.unboundedPreceding, 0)
    return _filled(bars).select(
        "stock_symbol", "date",
        F.first("open").over(w).alias("open"),
        F.max("high").over(w).alias("high"),
        F.min("low").over(w).alias("low"),
        F.col("close"),
        F.sum("volume").over(w).alias("volume"),
        F.count(F.lit(1)).over(w).alias("bars"),
        "bar_time",
    )


def latest_price(bars: DataFrame) -> DataFrame:
    """Each symbol's latest stored bar date and its close."""
    return bars.groupBy("stock_symbol").agg(
        F.max("date").alias("date"), F.max_by("close_price", "date").alias("close_price")
    )


def with_live_candles(history: DataFrame, live: DataFrame) -> DataFrame:
    """Stored daily bars (as doubles) followed by live session candles; nothing removed."""
    stored = history.select(
        "stock_symbol", "date",
        *[F.col(STORED[p]).cast("double").alias(p) for p in PRICES],
        F.col("volumes").cast("double").alias("volume"),
        F.lit("stored").alias("source"),
    )
    fresh = live.select("stock_symbol", "date", *PRICES, F.col("volume").cast("double"), F.lit("live").alias("source"))
    return stored.unionByName(fresh)


def chart_weeks(daily: DataFrame) -> DataFrame:
    """Weekly chart bars over daily rows that may repeat a date (stored before live)."""
    rank = F.when(F.col("source") == "stored", 0).otherwise(1)
    point = lambda c: F.struct(F.col("date"), rank.alias("r"), F.col(c).alias("v"))
    return daily.groupBy("stock_symbol", F.year("date").alias("_y"), chart_week(F.col("date")).alias("_w")).agg(
        F.max("date").alias("date"),
        F.min(point("open")).getField("v").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max(point("close")).getField("v").alias("close"),
        F.sum("volume").alias("volume"),
    ).drop("_y", "_w")


def sector_daily_summary(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Per sector and trading day: listed symbols traded, total volume, traded value
    (close times volume) and how many symbols closed above, below or level with their
    previous bar. The previous close comes from a window over each symbol's daily bars, one
    row per trading day."""
    w = Window.partitionBy("stock_symbol").orderBy("date")
    tagged = (
        bars.join(instruments.select("stock_symbol", F.col("major").alias("sector")), "stock_symbol")
        .withColumn("_prev", F.lag("close_price").over(w))
    )
    return tagged.groupBy("sector", "date").agg(
        F.count(F.lit(1)).alias("symbols"),
        F.sum("volumes").cast("bigint").alias("volume"),
        F.sum(F.col("close_price") * F.col("volumes")).cast("decimal(38,2)").alias("traded_value"),
        F.count_if(F.col("close_price") > F.col("_prev")).alias("advancers"),
        F.count_if(F.col("close_price") < F.col("_prev")).alias("decliners"),
        F.count_if(F.col("close_price") == F.col("_prev")).alias("unchanged"),
    )


def bar_history(bars: DataFrame, symbols: DataFrame, ts: str = "date") -> DataFrame:
    """The bars of the symbols listed in ``symbols`` (a ``stock_symbol`` column), oldest
    first within each symbol, with a per-symbol ``position`` from 1. A semi-join, so the
    list can be as long as the instrument table."""
    picked = bars.join(symbols.select("stock_symbol").distinct(), "stock_symbol", "left_semi")
    w = Window.partitionBy("stock_symbol").orderBy(ts)
    return picked.withColumn("position", F.row_number().over(w).cast("bigint"))
