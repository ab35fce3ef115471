"""Forecasting inputs, per-symbol models and recursive forecasts.

Models are linear in the 60 scaled input closes: ``next = params[0] + sum(params[1:] * x)``.
Fitting runs once per (symbol, grain) series in a grouped pandas pass, since a series is one
row per bar of its grain and is bounded by its time span; it needs only sums of products of price
changes, never the samples themselves. Applying a model is pure Spark:
the window recursion is an ``aggregate`` over ``sequence(1, steps)``, a dot product is
``zip_with`` + ``aggregate``, and dates come from ``date_add``/``add_months``.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LOOKBACK = 60
MIN_SERIES = 70
TRAIN_SHARE = 0.8
# Ridge strengths tried, as multiples of the inputs' mean square, from hardly any pull towards the
# last close to nothing but that.
RIDGE_GRID = 10.0 ** np.arange(-4, 7)
# Consecutive parts of the training samples, each predicted from the others to choose a strength.
FOLDS = 5

MODEL_SCHEMA = (
    "stock_symbol STRING, grain STRING, n_train BIGINT, scale_min DOUBLE, scale_max DOUBLE, "
    "params ARRAY<DOUBLE>, holdout_mae DOUBLE, naive_mae DOUBLE"
)


def latest_closes(series: DataFrame, n: int = LOOKBACK, key: str = "stock_symbol", t: str = "date",
                  close: str = "close") -> DataFrame:
    """Per key: bar count, last time, and the latest ``n`` (time, close) points, oldest first.

    The rank filter is planned as a window group limit, which keeps at most ``n`` rows per key
    in each partition before the shuffle, so a long series never travels whole.
    """
    w = Window.partitionBy(key).orderBy(F.col(t).desc())
    top = series.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n)
    pts = top.groupBy(key).agg(F.sort_array(F.collect_list(F.struct(F.col(t).alias("t"), F.col(close).cast("double").alias("c")))).alias("points"))
    stats = series.groupBy(key).agg(F.count(F.lit(1)).alias("bars"), F.max(t).alias("last_t"))
    return stats.join(pts, key)


def last_closes(bars: DataFrame, n: int = LOOKBACK) -> DataFrame:
    """The latest ``n`` daily closes per symbol, oldest first; short histories flagged."""
    lc = latest_closes(bars, n, t="date", close="close_price")
    ok = F.col("bars") >= n
    return lc.select(
        "stock_symbol",
        F.when(ok, F.lit("ok")).otherwise(F.lit("insufficient_history")).alias("status"),
        F.col("last_t").alias("last_date"),
        F.when(ok, F.transform("points", lambda p: p["c"])).alias("closes"),
        F.when(ok, F.transform("points", lambda p: p["t"])).alias("dates"),
    )


def lookback_windows(bars: DataFrame, length: int = LOOKBACK, tail: int = 105) -> DataFrame:
    """Sliding ``length``-close windows over each symbol's latest ``tail`` bars, each with the
    close that followed; the newest bar is never an input."""
    w_desc = Window.partitionBy("stock_symbol").orderBy(F.col("bar_time").desc())
    recent = bars.withColumn("_r", F.row_number().over(w_desc)).where(F.col("_r") <= tail)
    w = Window.partitionBy("stock_symbol").orderBy("bar_time")
    frame = w.rowsBetween(0, length - 1)
    return (
        recent.withColumn("window_no", F.row_number().over(w).cast("int"))
        .withColumn("closes", F.collect_list(F.col("close").cast("double")).over(frame))
        .withColumn("target", F.lead(F.col("close").cast("double"), length).over(w))
        .withColumn("target_time", F.lead("bar_time", length).over(w))
        .where(F.col("target").isNotNull() & (F.size("closes") == length))
        .select("stock_symbol", "window_no", "closes", "target", "target_time")
    )


def scale_closes(bars: DataFrame) -> DataFrame:
    """Per-symbol min-max scaling of daily closes (0 when a symbol's closes are all equal)."""
    rng = bars.groupBy("stock_symbol").agg(
        F.min("close_price").cast("double").alias("scale_min"), F.max("close_price").cast("double").alias("scale_max")
    )
    return bars.join(rng, "stock_symbol").select(
        "stock_symbol", "date", F.col("close_price").cast("double").alias("close"),
        scaled(F.col("close_price").cast("double"), F.col("scale_min"), F.col("scale_max")).alias("scaled"),
        "scale_min", "scale_max",
    )


def scaled(x: Column, lo: Column, hi: Column) -> Column:
    return F.when(hi > lo, (x - lo) / (hi - lo)).otherwise(F.lit(0.0))


def unscaled(x: Column, lo: Column, hi: Column) -> Column:
    return lo + x * (hi - lo)


def change_products(closes: np.ndarray, start: int, stop: int) -> np.ndarray:
    """Sums of products of the changes in samples ``start`` to ``stop``: all that a linear fit needs.

    A sample is ``LOOKBACK`` consecutive changes, the last of which is the one to predict. Samples
    are views of the series and taken in slices, so memory stays small however long it is.
    """
    changes = np.diff(closes)
    total = np.zeros((LOOKBACK, LOOKBACK))
    for at in range(start, stop, 1 << 14):
        part = np.lib.stride_tricks.sliding_window_view(changes[at : min(at + (1 << 14), stop) + LOOKBACK - 1], LOOKBACK)
        total += part.T @ part
    return total


def fit_changes(folds: list[np.ndarray], counts: list[int]) -> np.ndarray:
    """Ridge coefficients that predict the next change from the 59 before it.

    ``folds`` are the sums of ``change_products`` over consecutive parts of the training samples and
    ``counts`` their sizes. Each part is predicted from the others at every strength, and the
    strongest one whose error is within one standard error of the least is taken. So few or noisy
    samples keep the forecast at the last close.
    """
    parts = [(fold, n) for fold, n in zip(folds, counts, strict=True) if n]
    total = sum(fold for fold, _ in parts) if parts else np.zeros((LOOKBACK, LOOKBACK))
    scale = np.trace(total[:-1, :-1]) / (LOOKBACK - 1)
    if len(parts) < 2 or not scale:
        return np.zeros(LOOKBACK - 1)

    def coefficients(sums: np.ndarray, strengths: np.ndarray) -> np.ndarray:
        values, vectors = np.linalg.eigh(sums[:-1, :-1])
        along = vectors.T @ sums[:-1, -1]
        return vectors @ (along[:, None] / (np.maximum(values, 0)[:, None] + strengths * scale))

    errors = []
    for fold, n in parts:
        found = coefficients(total - fold, RIDGE_GRID)
        inputs, shared, target = fold[:-1, :-1], fold[:-1, -1], fold[-1, -1]
        errors.append((target - 2 * shared @ found + np.einsum("ik,ij,jk->k", found, inputs, found)) / n)
    mean = np.mean(errors, axis=0)
    best = int(np.argmin(mean))
    # Errors of the parts differ for their own reasons too; what counts is how the gain over no fit varies.
    spread = np.std([e[best] - e[-1] for e in errors], ddof=1) / math.sqrt(len(parts))
    strongest = np.flatnonzero(mean <= mean[best] + spread)[-1]
    # With few samples even a good fit may be luck: count as many more that say nothing as there are inputs.
    trust = sum(counts) / (sum(counts) + LOOKBACK - 1)
    return trust * coefficients(total, RIDGE_GRID[strongest : strongest + 1])[:, 0]


def fitted_changes(closes: np.ndarray, n_train: int) -> np.ndarray:
    """``fit_changes`` on the first ``n_train`` samples of a series."""
    cuts = np.linspace(0, n_train, FOLDS + 1).astype(int)
    return fit_changes([change_products(closes, a, b) for a, b in itertools.pairwise(cuts)], np.diff(cuts).tolist())


def predicted_changes(closes: np.ndarray, coefficients: np.ndarray, steps: int) -> np.ndarray:
    """The next ``steps`` closes after ``closes``, each predicted from those before it."""
    changes = np.diff(closes[-LOOKBACK:]).tolist()
    for _ in range(steps):
        changes.append(float(np.dot(changes[1 - LOOKBACK :], coefficients)))
    return closes[-1] + np.cumsum(changes[LOOKBACK - 1 :])


def fit_series(pdf: pd.DataFrame) -> pd.DataFrame:
    """Fit one (symbol, grain) series on its first 80 % of 61-close samples, and report held-out
    errors of the model and of repeating the last close, in price units."""
    pdf = pdf.sort_values("t", kind="stable")
    c = pdf["close"].to_numpy(dtype="float64")
    if len(c) < MIN_SERIES:
        return pd.DataFrame(columns=[f.split()[0] for f in MODEL_SCHEMA.split(", ")])
    samples = len(c) - LOOKBACK
    n_train = int(math.floor(TRAIN_SHARE * samples))
    coefficients = fitted_changes(c, n_train)
    actual = np.diff(c)[n_train + LOOKBACK - 1 :]
    # A convolution turns the coefficients over: the last change has the last one.
    pred = np.convolve(np.diff(c)[n_train:-1], coefficients[::-1], mode="valid")
    # As weights over the 60 closes: the last one, plus the changes between them.
    weights = np.concatenate([[0.0], coefficients]) - np.concatenate([coefficients, [0.0]])
    weights[-1] += 1.0
    return pd.DataFrame({
        "stock_symbol": [pdf["stock_symbol"].iloc[0]], "grain": [pdf["grain"].iloc[0]], "n_train": [n_train],
        "scale_min": [float(c.min())], "scale_max": [float(c.max())], "params": [[0.0] + weights.tolist()],
        "holdout_mae": [float(np.mean(np.abs(pred - actual)))], "naive_mae": [float(np.mean(np.abs(actual)))],
    })


BACKTEST_SCHEMA = (
    "stock_symbol STRING, horizon STRING, origin_date DATE, step INT, target_date DATE, origin_close DOUBLE, "
    "predicted DOUBLE, actual DOUBLE"
)


def backtest_series(pdf: pd.DataFrame) -> pd.DataFrame:
    """Forecasts of one series (``stock_symbol, horizon, steps, date, close``) from each past month end.

    An origin is a month's last bar with ``MIN_SERIES`` closes up to it and one after it. Its model
    knows the closes up to the origin only: the sums over each month's samples are made once, and
    those of the months so far, in up to ``FOLDS`` parts, give the fit.
    """
    pdf = pdf.sort_values("date", ignore_index=True)
    closes, dates = pdf["close"].to_numpy(dtype="float64"), pd.to_datetime(pdf["date"])
    ends = np.flatnonzero((dates.dt.to_period("M") != dates.shift(-1).dt.to_period("M")).to_numpy())
    ends = ends[ends < len(closes) - 1]
    steps, found, running, cuts = int(pdf["steps"].iloc[0]) if len(pdf) else 0, [], [np.zeros((LOOKBACK, LOOKBACK))], [0]
    for end in ends:
        samples = max(0, end + 1 - LOOKBACK)
        if samples > cuts[-1]:
            running.append(running[-1] + change_products(closes, cuts[-1], samples))
            cuts.append(samples)
        if end + 1 < MIN_SERIES:
            continue
        chosen = np.unique(np.searchsorted(cuts, np.linspace(0, samples, FOLDS + 1)))
        parts = [running[b] - running[a] for a, b in itertools.pairwise(chosen)]
        coefficients = fit_changes(parts, np.diff(np.array(cuts)[chosen]).tolist())
        ahead = slice(end + 1, end + 1 + steps)
        actual = closes[ahead]
        found.append(pd.DataFrame({
            "stock_symbol": pdf["stock_symbol"].iloc[0], "horizon": pdf["horizon"].iloc[0], "origin_date": pdf["date"].iloc[end],
            "step": np.arange(1, len(actual) + 1), "target_date": pdf["date"].iloc[ahead].to_numpy(), "origin_close": closes[end],
            "predicted": predicted_changes(closes[: end + 1], coefficients, steps)[: len(actual)], "actual": actual,
        }))
    return pd.concat(found) if found else pd.DataFrame(columns=[f.split()[0] for f in BACKTEST_SCHEMA.split(", ")])


def fit_models(series: DataFrame) -> DataFrame:
    """One model row per (symbol, grain) of ``series`` (stock_symbol, grain, t, close)."""
    return series.groupBy("stock_symbol", "grain").applyInPandas(fit_series, MODEL_SCHEMA)


def dot(xs: Column, ws: Column) -> Column:
    return F.aggregate(F.zip_with(xs, ws, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)


def predict_scaled(window: Column, params: Column) -> Column:
    """The model's next scaled close for a scaled window of 60 closes."""
    return F.element_at(params, 1) + dot(window, F.slice(params, 2, LOOKBACK))


def recursive_forecast(windows: DataFrame, steps: int) -> DataFrame:
    """Roll each window forward ``steps`` times: predict, append, drop the oldest close.

    ``windows`` needs ``closes`` (60 doubles), ``scale_min``, ``scale_max`` and ``params``.
    Adds ``step`` (1..steps) and ``predicted`` (unscaled), one row per step.
    """
    lo, hi = F.col("scale_min"), F.col("scale_max")
    start = F.transform("closes", lambda c: scaled(c, lo, hi))
    grown = F.aggregate(
        F.sequence(F.lit(1), F.lit(steps)), start,
        lambda acc, _: F.concat(acc, F.array(predict_scaled(F.slice(acc, -LOOKBACK, LOOKBACK), F.col("params")))),
    )
    preds = F.slice(grown, LOOKBACK + 1, steps)
    return windows.select("*", F.posexplode(preds).alias("_pos", "_p")).select(
        "*", (F.col("_pos") + 1).cast("int").alias("step"), unscaled(F.col("_p"), lo, hi).alias("predicted")
    ).drop("_pos", "_p")
