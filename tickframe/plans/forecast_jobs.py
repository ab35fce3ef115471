"""Forecasting jobs: inputs, per-symbol model training and short, medium and long forecasts."""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators import bars as B
from tickframe.operators import forecast as FC
from tickframe.session import new_folder, use_utc
from tickframe.sources.sinks import commit_version, current_version, publish_json, write_table
from tickframe.sources.tables import read_table

# Horizons: (name, model grain, steps, calendar unit of a step).
HORIZONS = (("short", "daily", 15, "day"), ("medium", "monthly", 5, "month"), ("long", "monthly", 12, "month"))
# Models are retrained every three days, at 17:00 UTC.
RETRAIN_CRON_UTC = "0 17 */3 * *"


def _stored(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "stored_bars")


def _minutes(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return B.latest_minute_bars(read_table(spark, root, "minute_bars"))


def _monthly(spark: SparkSession, root: str) -> DataFrame:
    return B.monthly_average(_stored(spark, root), divisor="calendar")


GRAINS = ("minute", "daily", "monthly")


def model_series(spark: SparkSession, root: str, grains: tuple[str, ...] = GRAINS) -> DataFrame:
    """Close series per symbol at the given grains, ordered by ``t``; only their tables are read."""
    series = {"minute": _minute_series, "daily": _daily_series, "monthly": _monthly_series}
    return functools.reduce(DataFrame.unionByName, (series[grain](spark, root) for grain in grains))


def _minute_series(spark: SparkSession, root: str) -> DataFrame:
    return _minutes(spark, root).select("stock_symbol", F.lit("minute").alias("grain"),
                                          F.unix_micros("bar_time").alias("t"), F.col("close").cast("double"))


def _daily_series(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, root).select("stock_symbol", F.lit("daily").alias("grain"),
                                        F.unix_date("date").cast("bigint").alias("t"),
                                        F.col("close_price").cast("double").alias("close"))


def _monthly_series(spark: SparkSession, root: str) -> DataFrame:
    return _monthly(spark, root).select("stock_symbol", F.lit("monthly").alias("grain"),
                                           F.unix_date("date").cast("bigint").alias("t"), "close")


def last_closes(spark: SparkSession, root: str) -> DataFrame:
    """The latest 60 daily closes per symbol, oldest first, as forecasting input."""
    return FC.last_closes(_stored(spark, root)).drop("dates")


def lookback_windows(spark: SparkSession, root: str) -> DataFrame:
    """Sliding 60-close windows over each symbol's latest 105 minute bars."""
    return FC.lookback_windows(_minutes(spark, root))


def scale_closes(spark: SparkSession, root: str) -> DataFrame:
    """Per-symbol min-max scaled daily closes."""
    return FC.scale_closes(_stored(spark, root))


def fit_forecast_models(spark: SparkSession, root: str, grains: tuple[str, ...] = GRAINS) -> DataFrame:
    """One next-close model per symbol and grain."""
    return FC.fit_models(model_series(spark, root, grains))


def _model(models: DataFrame, grain: str) -> DataFrame:
    return models.where(F.col("grain") == grain).select("stock_symbol", "scale_min", "scale_max", "params")


def _short(spark: SparkSession, root: str, models: DataFrame) -> DataFrame:
    windows = FC.last_closes(_stored(spark, root)).where(F.col("status") == "ok").join(_model(models, "daily"), "stock_symbol")
    out = FC.recursive_forecast(windows, 15)
    return out.select("stock_symbol", "step", F.date_add("last_date", F.col("step")).alias("date"), "predicted")


def _monthly_windows(spark: SparkSession, root: str) -> DataFrame:
    lc = FC.latest_closes(_monthly(spark, root), t="date", close="close").where(F.col("bars") >= FC.LOOKBACK)
    return lc.select("stock_symbol", F.col("last_t").alias("last_date"), F.transform("points", lambda p: p["c"]).alias("closes"))


def _months(spark: SparkSession, root: str, models: DataFrame, steps: int) -> DataFrame:
    windows = _monthly_windows(spark, root).join(_model(models, "monthly"), "stock_symbol")
    out = FC.recursive_forecast(windows, steps)
    return out.select("stock_symbol", "step", F.add_months("last_date", F.col("step")).alias("date"), "predicted")


def forecast_short_term(spark: SparkSession, root: str) -> DataFrame:
    """Recursive 15-day close forecast from each symbol's latest 60 daily closes."""
    return _short(spark, root, fit_forecast_models(spark, root, ("daily",)))


def forecast_medium_term(spark: SparkSession, root: str) -> DataFrame:
    """Recursive 5-month close forecast from each symbol's latest 60 monthly closes."""
    return _months(spark, root, fit_forecast_models(spark, root, ("monthly",)), 5)


def forecast_long_term(spark: SparkSession, root: str) -> DataFrame:
    """Recursive 12-month close forecast from each symbol's latest 60 monthly closes."""
    return _months(spark, root, fit_forecast_models(spark, root, ("monthly",)), 12)


def forecast_timeline(spark: SparkSession, root: str) -> DataFrame:
    """The last 60 actual daily closes followed by the 15-day forecast, each dated."""
    # Both parts below need the forecast: stored, it is made once.
    forecast = spark.read.parquet(write_table(forecast_short_term(spark, root), new_folder(spark, "forecast")))
    actual = (
        FC.last_closes(_stored(spark, root)).where(F.col("status") == "ok")
        .join(forecast.select("stock_symbol").distinct(), "stock_symbol", "left_semi")
        .select("stock_symbol", F.explode(F.arrays_zip("dates", "closes")).alias("p"))
        .select("stock_symbol", F.col("p.dates").alias("date"), F.lit("actual").alias("kind"), F.col("p.closes").alias("value"))
    )
    ahead = forecast.select("stock_symbol", "date", F.lit("forecast").alias("kind"), F.col("predicted").alias("value"))
    return actual.unionByName(ahead)


def live_predictions(spark: SparkSession, root: str, models: DataFrame) -> DataFrame:
    windows = FC.lookback_windows(_minutes(spark, root)).join(_model(models, "minute"), "stock_symbol")
    lo, hi = F.col("scale_min"), F.col("scale_max")
    pred = FC.predict_scaled(F.transform("closes", lambda c: FC.scaled(c, lo, hi)), F.col("params"))
    return windows.select("stock_symbol", "window_no", "target_time", FC.unscaled(pred, lo, hi).alias("predicted"),
                          F.col("target").alias("actual"))


def store_models(spark: SparkSession, models: DataFrame, table: str) -> DataFrame:
    """Store a retrain as the new version of the model table at ``table``, replacing the models
    readers see; earlier versions stay on disk until the caller removes them."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return spark.read.parquet(commit_version(spark, table, models, stamp))


def stored_models(spark: SparkSession, table: str) -> DataFrame | None:
    """The current version of the model table at ``table``, or None before the first retrain."""
    current = current_version(spark, table)
    return spark.read.parquet(current) if current else None


def live_prediction_job(spark: SparkSession, root: str, models_table: str | None = None, out: str | None = None) -> DataFrame:
    """Predict each next minute close from the preceding 60 with the stored minute models and
    publish it with the close that followed, keyed by symbol. Without a stored model table yet,
    the models are trained and stored first."""
    out = out or new_folder(spark, "live_prediction")
    models_table = models_table or f"{out}/models"
    models = stored_models(spark, models_table)
    if models is None:
        models = store_models(spark, fit_forecast_models(spark, root), models_table)
    preds = spark.read.parquet(write_table(live_predictions(spark, root, models), f"{out}/predictions"))
    publish_json(preds, "stock_symbol", f"{out}/published")
    return preds


def forecast_job(spark: SparkSession, root: str, out: str | None = None, models_table: str | None = None) -> DataFrame:
    """Retrain every model and store them as the new version of the model table, forecast all
    horizons for every symbol at once, write the forecasts table and report the symbols each
    horizon skipped for short history."""
    out = out or new_folder(spark, "forecast")
    models = store_models(spark, fit_forecast_models(spark, root), models_table or f"{out}/models")
    parts = {"short": _short(spark, root, models), "medium": _months(spark, root, models, 5),
             "long": _months(spark, root, models, 12)}
    forecasts = None
    for name, df in parts.items():
        df = df.select("stock_symbol", F.lit(name).alias("horizon"), "step", "date", "predicted")
        forecasts = df if forecasts is None else forecasts.unionByName(df)
    written = spark.read.parquet(write_table(forecasts, f"{out}/forecasts"))
    symbols = _stored(spark, root).select("stock_symbol").distinct()
    skipped = None
    for name in parts:
        miss = symbols.join(written.where(F.col("horizon") == name), "stock_symbol", "left_anti").select(
            "stock_symbol", F.lit(name).alias("horizon"), F.lit("short_history").alias("reason"))
        skipped = miss if skipped is None else skipped.unionByName(miss)
    write_table(skipped, f"{out}/skipped")
    return written


# The latest 60 daily closes per symbol.
LAST_CLOSES_SQL = """
WITH r AS (
  SELECT stock_symbol, date, CAST(close_price AS DOUBLE) AS c,
         row_number() OVER (PARTITION BY stock_symbol ORDER BY date DESC) AS k,
         count(*) OVER (PARTITION BY stock_symbol) AS n
  FROM stored_bars
)
SELECT stock_symbol, CASE WHEN max(n) >= 60 THEN 'ok' ELSE 'insufficient_history' END AS status,
       max(date) AS last_date,
       CASE WHEN max(n) >= 60 THEN list(c ORDER BY date) FILTER (WHERE k <= 60) END AS closes
FROM r GROUP BY 1
"""

# Min-max scaled daily closes.
SCALE_CLOSES_SQL = """
SELECT stock_symbol, date, CAST(close_price AS DOUBLE) AS close,
       CASE WHEN mx > mn THEN (CAST(close_price AS DOUBLE) - mn) / (mx - mn) ELSE 0 END AS scaled,
       mn AS scale_min, mx AS scale_max
FROM (SELECT *, CAST(min(close_price) OVER (PARTITION BY stock_symbol) AS DOUBLE) AS mn,
                CAST(max(close_price) OVER (PARTITION BY stock_symbol) AS DOUBLE) AS mx FROM stored_bars)
"""

# Sliding 60-close windows over each symbol's latest 105 minute bars.
LOOKBACK_WINDOWS_SQL = """
WITH m AS (
  SELECT upper(regexp_replace(ticker, '^\\s+|\\s+$', '', 'g')) AS stock_symbol, bar_time, close
  FROM minute_bars WHERE bar_time IS NOT NULL AND close IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY upper(regexp_replace(ticker, '^\\s+|\\s+$', '', 'g')), bar_time
    ORDER BY fetched_at DESC, close DESC, coalesce(volume, '-inf'::DOUBLE) DESC, coalesce(open, '-inf'::DOUBLE) DESC,
             coalesce(high, '-inf'::DOUBLE) DESC, coalesce(low, '-inf'::DOUBLE) DESC) = 1
), r AS (
  SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY stock_symbol ORDER BY bar_time DESC) <= 105
), w AS (
  SELECT stock_symbol, CAST(row_number() OVER o AS INTEGER) AS window_no,
         list(close) OVER (o ROWS BETWEEN CURRENT ROW AND 59 FOLLOWING) AS closes,
         lead(close, 60) OVER o AS target, lead(bar_time, 60) OVER o AS target_time
  FROM r WINDOW o AS (PARTITION BY stock_symbol ORDER BY bar_time)
)
SELECT * FROM w WHERE target IS NOT NULL
"""


def fit_forecast_models_job(spark: SparkSession, root: str, models_table: str | None = None) -> DataFrame:
    """Train every (symbol, grain) model and store them as the new version of the model table
    (a new folder in the shared root unless ``models_table`` names one); returns the stored rows."""
    table = models_table or new_folder(spark, "models")
    return store_models(spark, fit_forecast_models(spark, root), table)
