"""Per-trade technical indicators, votes, signals and price alerts over the trade tape."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickframe.operators import indicators as ind
from tickframe.operators.alerts import price_alerts as price_alert_rows
from tickframe.operators.sequence import SeriesLayout, own_rows
from tickframe.plans.trade_analytics import DISTINCT_TRADES_SQL, load_trades

KEY = ["stock_symbol", "seq", "trade_timestamp", "price"]
FEED_COLUMNS = KEY[:4] + [
    "quantity", "sma", "ema", "vwap", "rsi", "macd", "macd_signal", "macd_hist",
    "upper_band", "lower_band", "signal",
]


def voted_frame(trades: DataFrame, layout: SeriesLayout = ind.DEFAULT_LAYOUT) -> DataFrame:
    """The indicators that vote, their votes and the signal for every trade (still chunked)."""
    s = ind.trade_series(trades, layout)
    s = ind.with_sma(s, layout)
    s = ind.with_bollinger(s, layout)
    s = ind.with_rsi(s, layout)
    s = ind.with_ema_family(s, layout)
    return ind.with_signal(ind.with_votes(s, layout))


def indicator_frame(trades: DataFrame, layout: SeriesLayout = ind.DEFAULT_LAYOUT) -> DataFrame:
    """All indicators, votes and the signal for every trade (still chunked)."""
    return ind.with_vwap(voted_frame(trades, layout), layout)


def indicator_rows(trades: DataFrame, layout: SeriesLayout = ind.DEFAULT_LAYOUT) -> DataFrame:
    """One 14-field row per trade: price, quantity, every indicator and the signal."""
    return own_rows(indicator_frame(trades, layout)).select(*FEED_COLUMNS)


def sma_series(spark: SparkSession, root: str) -> DataFrame:
    """Simple moving average over each symbol's last 10 trades."""
    s = ind.with_sma(ind.trade_series(load_trades(spark, root)))
    return own_rows(s).select(*KEY, "sma")


def ema_series(spark: SparkSession, root: str) -> DataFrame:
    """Exponential moving average of trade prices per symbol, period 10."""
    s = ind.with_ema_family(ind.trade_series(load_trades(spark, root)))
    return own_rows(s).select(*KEY, "ema")


def vwap_series(spark: SparkSession, root: str) -> DataFrame:
    """Running volume-weighted average price per symbol since its first trade."""
    s = ind.with_vwap(ind.trade_series(load_trades(spark, root)))
    return own_rows(s).select(*KEY, "vwap")


def rsi_series(spark: SparkSession, root: str) -> DataFrame:
    """Relative strength index per trade, period 14, simple-mean form."""
    s = ind.with_rsi(ind.trade_series(load_trades(spark, root)))
    return own_rows(s).select(*KEY, "rsi")


def macd_series(spark: SparkSession, root: str) -> DataFrame:
    """MACD line, signal and histogram per trade with periods 12, 26 and 9."""
    s = ind.with_ema_family(ind.trade_series(load_trades(spark, root)))
    return own_rows(s).select(*KEY, "macd", "macd_signal", "macd_hist")


def bollinger_bands(spark: SparkSession, root: str) -> DataFrame:
    """20-trade mean plus and minus two sample standard deviations."""
    s = ind.with_bollinger(ind.trade_series(load_trades(spark, root)))
    return own_rows(s).select(*KEY, "mid_band", "upper_band", "lower_band")


def indicator_votes(spark: SparkSession, root: str) -> DataFrame:
    """The four per-trade votes: SMA, RSI, MACD and bands."""
    return own_rows(voted_frame(load_trades(spark, root))).select(*KEY, "sma_vote", "rsi_vote", "macd_vote", "band_vote")


def trading_signals(spark: SparkSession, root: str) -> DataFrame:
    """BUY if any vote is BUY, else SELL if any is SELL, else HOLD."""
    return own_rows(voted_frame(load_trades(spark, root))).select(*KEY, "signal")


def indicator_feed(spark: SparkSession, root: str) -> DataFrame:
    """One indicator row per trade, HOLD rows included."""
    return indicator_rows(load_trades(spark, root))


def price_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Trades whose price moved more than 1 % from the symbol's previous trade by arrival."""
    return price_alert_rows(load_trades(spark, root), threshold_pct=1.0)


_W = "PARTITION BY stock_symbol ORDER BY trade_timestamp, seq"

# 10-trade simple moving average, as a cross-check of sma_series.
SMA_SERIES_SQL = DISTINCT_TRADES_SQL + f"""
SELECT stock_symbol, seq, trade_timestamp, matched_price AS price,
       avg(matched_price) OVER ({_W} ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS sma
FROM trades
"""

# Running VWAP, as a cross-check of vwap_series.
VWAP_SERIES_SQL = DISTINCT_TRADES_SQL + f"""
SELECT stock_symbol, seq, trade_timestamp, matched_price AS price,
       CASE WHEN sum(matched_quantity) OVER ({_W} ROWS UNBOUNDED PRECEDING) <> 0
            THEN sum(matched_price * matched_quantity) OVER ({_W} ROWS UNBOUNDED PRECEDING)
                 / sum(matched_quantity) OVER ({_W} ROWS UNBOUNDED PRECEDING) END AS vwap
FROM trades
"""

# Simple-mean RSI over 15 rows, as a cross-check of rsi_series.
RSI_SERIES_SQL = DISTINCT_TRADES_SQL + f""",
changes AS (
  SELECT *, coalesce(matched_price - lag(matched_price) OVER ({_W}), 0) AS chg FROM trades
), means AS (
  SELECT *, avg(greatest(chg, 0)) OVER ({_W} ROWS BETWEEN 14 PRECEDING AND CURRENT ROW) AS g,
            avg(greatest(-chg, 0)) OVER ({_W} ROWS BETWEEN 14 PRECEDING AND CURRENT ROW) AS l
  FROM changes
)
SELECT stock_symbol, seq, trade_timestamp, matched_price AS price,
       100 - 100 / (1 + g / CASE WHEN l = 0 THEN 1e-9 ELSE l END) AS rsi
FROM means
"""

# 20-trade Bollinger bands, as a cross-check of bollinger_bands.
BOLLINGER_BANDS_SQL = DISTINCT_TRADES_SQL + f""",
b AS (
  SELECT *, avg(matched_price) OVER ({_W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS mid,
            stddev_samp(matched_price) OVER ({_W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS sd
  FROM trades
)
SELECT stock_symbol, seq, trade_timestamp, matched_price AS price, mid AS mid_band,
       mid + 2 * sd AS upper_band, mid - 2 * sd AS lower_band
FROM b
"""

# Price moves above 1 % between consecutive trades by arrival, as a cross-check of price_alerts.
PRICE_ALERTS_SQL = DISTINCT_TRADES_SQL + """,
p AS (
  SELECT stock_symbol, seq, trade_timestamp, matched_price AS current_price,
         lag(matched_price) OVER (PARTITION BY stock_symbol ORDER BY seq) AS prev_price
  FROM trades
)
SELECT stock_symbol, seq, trade_timestamp, prev_price, current_price,
       (current_price - prev_price) / prev_price * 100 AS change_pct
FROM p
WHERE prev_price IS NOT NULL AND prev_price <> 0
  AND abs((current_price - prev_price) / prev_price * 100) > 1.0
"""

_NUMBERED = DISTINCT_TRADES_SQL + """,
n AS (
  SELECT stock_symbol, seq, trade_timestamp, matched_price AS price,
         row_number() OVER (PARTITION BY stock_symbol ORDER BY trade_timestamp NULLS LAST, seq) AS rn
  FROM trades
)"""

# Exponential average with period 10 as a recursion over each symbol's trades. A step at the
# average's own value leaves it exactly unchanged, as the exact arithmetic would.
EMA_SERIES_SQL = _NUMBERED.replace("WITH trades AS", "WITH RECURSIVE trades AS") + """,
e AS (
  SELECT stock_symbol, rn, seq, trade_timestamp, price, price AS ema FROM n WHERE rn = 1
  UNION ALL
  SELECT n.stock_symbol, n.rn, n.seq, n.trade_timestamp, n.price,
         CASE WHEN n.price = e.ema THEN e.ema ELSE 2.0 / 11 * n.price + (1 - 2.0 / 11) * e.ema END
  FROM e JOIN n ON n.stock_symbol IS NOT DISTINCT FROM e.stock_symbol AND n.rn = e.rn + 1
)
SELECT stock_symbol, seq, trade_timestamp, price, ema FROM e
"""

# MACD 12/26/9 as a recursion over each symbol's trades.
MACD_SERIES_SQL = _NUMBERED.replace("WITH trades AS", "WITH RECURSIVE trades AS") + """,
e AS (
  SELECT stock_symbol, rn, seq, trade_timestamp, price, price AS e12, price AS e26, CAST(0 AS DOUBLE) AS sig FROM n WHERE rn = 1
  UNION ALL
  SELECT n.stock_symbol, n.rn, n.seq, n.trade_timestamp, n.price,
         CASE WHEN n.price = e.e12 THEN e.e12 ELSE 2.0 / 13 * n.price + (1 - 2.0 / 13) * e.e12 END,
         CASE WHEN n.price = e.e26 THEN e.e26 ELSE 2.0 / 27 * n.price + (1 - 2.0 / 27) * e.e26 END,
         e.sig
  FROM e JOIN n ON n.stock_symbol IS NOT DISTINCT FROM e.stock_symbol AND n.rn = e.rn + 1
), l AS (
  SELECT *, e12 - e26 AS macd FROM e
), g AS (
  SELECT stock_symbol, rn, macd, macd AS sig FROM l WHERE rn = 1
  UNION ALL
  SELECT l.stock_symbol, l.rn, l.macd, CASE WHEN l.macd = g.sig THEN g.sig ELSE 0.2 * l.macd + 0.8 * g.sig END
  FROM g JOIN l ON l.stock_symbol IS NOT DISTINCT FROM g.stock_symbol AND l.rn = g.rn + 1
)
SELECT l.stock_symbol, l.seq, l.trade_timestamp, l.price, l.macd, g.sig AS macd_signal, l.macd - g.sig AS macd_hist
FROM l JOIN g ON l.stock_symbol IS NOT DISTINCT FROM g.stock_symbol AND l.rn = g.rn
"""

# What the votes compare, in whole cents: sums over 10, 15 and 20 trades.
_CENTS_SQL = DISTINCT_TRADES_SQL + f""",
p AS (SELECT *, CAST(round(matched_price * 100) AS HUGEINT) AS cents FROM trades),
d AS (SELECT *, coalesce(cents - lag(cents) OVER ({_W}), 0) AS chg FROM p)
SELECT seq, matched_quantity AS quantity, cents,
       sum(cents) OVER ({_W} ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS sum10,
       count(cents) OVER ({_W} ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS n10,
       sum(greatest(chg, 0)) OVER ({_W} ROWS BETWEEN 14 PRECEDING AND CURRENT ROW) AS gains,
       sum(greatest(-chg, 0)) OVER ({_W} ROWS BETWEEN 14 PRECEDING AND CURRENT ROW) AS losses,
       sum(cents) OVER ({_W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS sum20,
       sum(cents * cents) OVER ({_W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS squares20,
       count(cents) OVER ({_W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS n20
FROM d
"""

_VOTES = f"""
WITH s AS ({SMA_SERIES_SQL}), c AS ({_CENTS_SQL}), e AS ({EMA_SERIES_SQL}), v AS ({VWAP_SERIES_SQL}),
     r AS ({RSI_SERIES_SQL}), m AS ({MACD_SERIES_SQL}), b AS ({BOLLINGER_BANDS_SQL}),
f AS (
  SELECT s.stock_symbol, s.seq, s.trade_timestamp, s.price, c.quantity, s.sma, e.ema, v.vwap, r.rsi,
         m.macd, m.macd_signal, m.macd_hist, b.upper_band, b.lower_band,
         CASE WHEN cents * n10 > sum10 THEN 'BUY' WHEN cents * n10 < sum10 THEN 'SELL' ELSE 'HOLD' END AS sma_vote,
         CASE WHEN 7 * gains < 3 * losses OR gains + losses = 0 THEN 'BUY' WHEN 3 * gains > 7 * losses THEN 'SELL'
              ELSE 'HOLD' END AS rsi_vote,
         CASE WHEN m.macd > m.macd_signal THEN 'BUY' WHEN m.macd < m.macd_signal THEN 'SELL' ELSE 'HOLD' END AS macd_vote,
         CASE WHEN (sum20 - n20 * cents) * (sum20 - n20 * cents) * (n20 - 1) <= 4 * n20 * (n20 * squares20 - sum20 * sum20) THEN 'HOLD'
              WHEN n20 * cents < sum20 THEN 'BUY' WHEN n20 * cents > sum20 THEN 'SELL' ELSE 'HOLD' END AS band_vote
  FROM s JOIN c USING (seq) JOIN e USING (seq) JOIN v USING (seq) JOIN r USING (seq) JOIN m USING (seq) JOIN b USING (seq)
), g AS (
  SELECT *, CASE WHEN 'BUY' IN (sma_vote, rsi_vote, macd_vote, band_vote) THEN 'BUY'
                 WHEN 'SELL' IN (sma_vote, rsi_vote, macd_vote, band_vote) THEN 'SELL' ELSE 'HOLD' END AS signal
  FROM f
)"""

# The four votes per trade.
INDICATOR_VOTES_SQL = _VOTES + "\nSELECT stock_symbol, seq, trade_timestamp, price, sma_vote, rsi_vote, macd_vote, band_vote FROM g\n"
# The signal per trade.
TRADING_SIGNALS_SQL = _VOTES + "\nSELECT stock_symbol, seq, trade_timestamp, price, signal FROM g\n"
# The 14-field indicator row per trade.
INDICATOR_FEED_SQL = _VOTES + """
SELECT stock_symbol, seq, trade_timestamp, price, quantity, sma, ema, vwap, rsi, macd, macd_signal, macd_hist,
       upper_band, lower_band, signal FROM g
"""
