"""Bar roll-ups, resampling and live session candles over stored daily and minute bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickframe.operators import bars as B
from tickframe.session import new_folder, use_utc
from tickframe.sources.files import write_bars_csv
from tickframe.sources.tables import read_table


def _stored(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "stored_bars")


def _minutes(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return B.latest_minute_bars(read_table(spark, root, "minute_bars"))


def monthly_average_bars(spark: SparkSession, root: str) -> DataFrame:
    """Monthly table: OHLCV sums per symbol and month over the month's calendar days."""
    return B.monthly_average(_stored(spark, root), divisor="calendar")


def monthly_average_observed_days(spark: SparkSession, root: str) -> DataFrame:
    """Monthly OHLCV averages over the days the symbol actually traded."""
    return B.monthly_average(_stored(spark, root), divisor="observed")


def monthly_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Monthly table of the listed symbols, each tagged with its sector."""
    sectors = read_table(spark, root, "instruments").select("stock_symbol", "major")
    monthly = B.monthly_average(_stored(spark, root), divisor="calendar")
    return monthly.join(sectors, "stock_symbol").withColumnRenamed("major", "sector")


def monthly_rollup_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Roll daily bars up to the monthly table and write one CSV per symbol in its sector
    folder (under ``out``, or a new folder in the shared checkpoint root)."""
    rolled = monthly_rollup(spark, root)
    write_bars_csv(rolled, out or new_folder(spark, "monthly_bars_csv"))
    return rolled


def weekly_bars(spark: SparkSession, root: str) -> DataFrame:
    """Weekly bars on the chart's week numbering, dated by each week's last bar."""
    return B.resample(_stored(spark, root), "week")


def monthly_bars(spark: SparkSession, root: str) -> DataFrame:
    """Calendar-month bars, dated by each month's last bar."""
    return B.resample(_stored(spark, root), "month")


def trading_hours_bars(spark: SparkSession, root: str) -> DataFrame:
    """Minute bars inside trading hours (09:00-15:00 market time, weekdays)."""
    use_utc(spark)
    return B.trading_hours(read_table(spark, root, "minute_bars"))


def session_candles(spark: SparkSession, root: str) -> DataFrame:
    """Each market day's candle per symbol from its minute bars."""
    return B.session_candles(_minutes(spark, root))


def running_session_candles(spark: SparkSession, root: str) -> DataFrame:
    """The live daily candle after each minute bar."""
    return B.running_session_candles(_minutes(spark, root))


def latest_prices(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's latest stored close."""
    return B.latest_price(_stored(spark, root))


def daily_with_live_candle(spark: SparkSession, root: str) -> DataFrame:
    """Stored daily history plus the live session candles, duplicates kept."""
    return B.with_live_candles(_stored(spark, root), B.session_candles(_minutes(spark, root)))


def chart_bars_with_live(spark: SparkSession, root: str) -> DataFrame:
    """Weekly chart bars over daily history plus the live session candles."""
    return B.chart_weeks(daily_with_live_candle(spark, root))


def _monthly_sql(divisor: str) -> str:
    cols = []
    for p, src in B.STORED.items():
        cols.append(f"""(q_{p} + CASE WHEN 2 * (s_{p} - q_{p} * d) > d OR (2 * (s_{p} - q_{p} * d) = d AND q_{p} % 2 = 1)
                    THEN 1 ELSE 0 END) / 100.0 AS {p}""")
    cols.append("""(q_volume + CASE WHEN 2 * (s_volume - q_volume * d) > d OR (2 * (s_volume - q_volume * d) = d AND q_volume % 2 = 1)
                    THEN 1 ELSE 0 END) / 100.0 AS volume""")
    sums = ",\n         ".join(
        [f"CAST(sum(CAST({src} * 100 AS BIGINT)) AS BIGINT) AS s_{p}" for p, src in B.STORED.items()]
        + ["CAST(sum(volumes) * 100 AS BIGINT) AS s_volume"]
    )
    quot = ", ".join(f"s_{p} // d AS q_{p}" for p in list(B.STORED) + ["volume"])
    return f"""
WITH g AS (
  SELECT stock_symbol, CAST(date_trunc('month', date) AS DATE) AS date, {divisor} AS d,
         {sums}
  FROM stored_bars GROUP BY 1, 2
), q AS (SELECT *, {quot} FROM g)
SELECT stock_symbol, date, {", ".join(cols)} FROM q
"""


# Monthly table over calendar days, rounded half to even in exact integers.
MONTHLY_AVERAGE_BARS_SQL = _monthly_sql("CAST(day(last_day(min(date))) AS BIGINT)")
# Monthly averages over the days traded.
MONTHLY_AVERAGE_OBSERVED_DAYS_SQL = _monthly_sql("CAST(count(*) AS BIGINT)")

_WEEK = "ceil((dayofyear(date) + dayofweek(make_date(year(date), 1, 1))) / 7)"

# Weekly bars on the chart's week numbering.
WEEKLY_BARS_SQL = f"""
SELECT stock_symbol, max(date) AS date, arg_min(open_price, date) AS open, max(high_price) AS high,
       min(low_price) AS low, arg_max(close_price, date) AS close, CAST(sum(volumes) AS BIGINT) AS volume
FROM stored_bars GROUP BY stock_symbol, year(date), {_WEEK}
"""

# Calendar-month bars dated by the last bar.
MONTHLY_BARS_SQL = WEEKLY_BARS_SQL.replace(_WEEK, "month(date)")

# Minute bars inside trading hours, Monday to Friday 09:00-15:00 at UTC+7.
TRADING_HOURS_BARS_SQL = """
SELECT * FROM minute_bars
WHERE bar_time IS NOT NULL
  AND isodow(CAST(to_timestamp(epoch(bar_time) + 7 * 3600) AT TIME ZONE 'UTC' AS DATE)) BETWEEN 1 AND 5
  AND ((epoch_us(bar_time) // 60000000 + 420) % 1440) BETWEEN 540 AND 899
"""

# The winning fetch of a minute bar: later fetch, larger close, then volume, open, high, low.
_MINUTES = """
WITH m AS (
  SELECT upper(regexp_replace(ticker, '^\\s+|\\s+$', '', 'g')) AS stock_symbol, bar_time, open, high, low, close, volume
  FROM minute_bars WHERE bar_time IS NOT NULL AND close IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY upper(regexp_replace(ticker, '^\\s+|\\s+$', '', 'g')), bar_time
    ORDER BY fetched_at DESC, close DESC, coalesce(volume, '-inf'::DOUBLE) DESC, coalesce(open, '-inf'::DOUBLE) DESC,
             coalesce(high, '-inf'::DOUBLE) DESC, coalesce(low, '-inf'::DOUBLE) DESC) = 1
), f AS (
  SELECT stock_symbol, bar_time,
         CAST(to_timestamp(epoch(bar_time) + 7 * 3600) AT TIME ZONE 'UTC' AS DATE) AS date,
         CASE WHEN open IS NULL OR open = 0 THEN close ELSE open END AS open,
         CASE WHEN high IS NULL OR high = 0 THEN close ELSE high END AS high,
         CASE WHEN low IS NULL OR low = 0 THEN close ELSE low END AS low,
         close, coalesce(volume, 0) AS volume
  FROM m
)"""

# Daily candles from minute bars, as a cross-check of session_candles.
SESSION_CANDLES_SQL = _MINUTES + """
SELECT stock_symbol, date, arg_min(open, bar_time) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, bar_time) AS close, sum(volume) AS volume, count(*) AS bars
FROM f GROUP BY 1, 2
"""

# Latest stored close per symbol.
LATEST_PRICES_SQL = """
SELECT stock_symbol, max(date) AS date, arg_max(close_price, date) AS close_price
FROM stored_bars GROUP BY 1
"""


def sector_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per sector and day: volume, traded value, advancers and decliners."""
    return B.sector_daily_summary(_stored(spark, root), read_table(spark, root, "instruments"))


# Sector breadth per day, as a cross-check of sector_daily_summary.
SECTOR_DAILY_SUMMARY_SQL = """
WITH t AS (
  SELECT b.*, i.major AS sector,
         lag(close_price) OVER (PARTITION BY b.stock_symbol ORDER BY date) AS prev
  FROM stored_bars b JOIN instruments i ON i.stock_symbol = b.stock_symbol
)
SELECT sector, date, count(*) AS symbols, CAST(sum(volumes) AS BIGINT) AS volume,
       CAST(sum(close_price * volumes) AS DECIMAL(38,2)) AS traded_value,
       count(*) FILTER (WHERE close_price > prev) AS advancers,
       count(*) FILTER (WHERE close_price < prev) AS decliners,
       count(*) FILTER (WHERE close_price = prev) AS unchanged
FROM t GROUP BY 1, 2
"""

# The monthly table of listed symbols with their sector.
MONTHLY_ROLLUP_JOB_SQL = ("WITH monthly AS (" + MONTHLY_AVERAGE_BARS_SQL + """)
SELECT m.*, i.major AS sector FROM monthly m JOIN instruments i ON i.stock_symbol = m.stock_symbol
""")

_SESSIONS = """,
s AS (
  SELECT stock_symbol, date, arg_min(open, bar_time) AS open, max(high) AS high, min(low) AS low,
         arg_max(close, bar_time) AS close, sum(volume) AS volume, count(*) AS bars
  FROM f GROUP BY 1, 2
), d AS (
  SELECT stock_symbol, date, CAST(open_price AS DOUBLE) AS open, CAST(high_price AS DOUBLE) AS high,
         CAST(low_price AS DOUBLE) AS low, CAST(close_price AS DOUBLE) AS close, CAST(volumes AS DOUBLE) AS volume,
         'stored' AS source
  FROM stored_bars
  UNION ALL
  SELECT stock_symbol, date, open, high, low, close, volume, 'live' FROM s
)"""

# Stored daily bars followed by the live session candles.
DAILY_WITH_LIVE_CANDLE_SQL = _MINUTES + _SESSIONS + "\nSELECT * FROM d\n"

# Weekly chart bars over stored and live daily rows, stored before live on the same date.
CHART_BARS_WITH_LIVE_SQL = _MINUTES + _SESSIONS + f"""
SELECT stock_symbol, max(date) AS date,
       first(open ORDER BY date, source = 'live') AS open, max(high) AS high, min(low) AS low,
       last(close ORDER BY date, source = 'live') AS close, sum(volume) AS volume
FROM d GROUP BY stock_symbol, year(date), {_WEEK}
"""

# The day's candle after each minute bar.
RUNNING_SESSION_CANDLES_SQL = _MINUTES + """
SELECT stock_symbol, date,
       first(open) OVER w AS open, max(high) OVER w AS high, min(low) OVER w AS low, close,
       sum(volume) OVER w AS volume, count(*) OVER w AS bars, bar_time
FROM f
WINDOW w AS (PARTITION BY stock_symbol, date ORDER BY bar_time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
