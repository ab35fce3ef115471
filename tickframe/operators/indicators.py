"""Technical indicators, votes and trading signals per trade, on balanced series chunks.

Every function here takes the output of ``trade_series`` (rows carrying ``_rn``, ``_chunk``
and ``_halo``) and adds columns. Row frames are Spark window frames over
``(symbol, chunk)``; exponential averages are a true recurrence, which runs through each chunk
from the averages that the chunks before it end with. ``own_rows`` removes the halo at the end.
Frames count rows, not time, and are shorter at the start of a series.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.joins import join_null_safe
from tickframe.operators.sequence import SeriesLayout, own, series, series_window, trailing

BUY, SELL, HOLD = "BUY", "SELL", "HOLD"


DEFAULT_LAYOUT = SeriesLayout(key="stock_symbol", order=("trade_timestamp", "seq"), halo_rows=20)


def _enough(layout: SeriesLayout, rows: int) -> None:
    if layout.halo_rows < rows:
        raise ValueError(f"chunks see {layout.halo_rows} earlier rows but need {rows}")


def trade_series(trades: DataFrame, layout: SeriesLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Distinct trades as a chunked per-symbol series of (price, quantity)."""
    base = trades.select(
        "stock_symbol", "seq", "trade_timestamp",
        F.col("matched_price").alias("price"),
        F.col("matched_quantity").alias("quantity"),
    )
    return series(base, layout)


def with_sma(s: DataFrame, layout: SeriesLayout = DEFAULT_LAYOUT, period: int = 10, out: str = "sma") -> DataFrame:
    """Mean price over the current trade and the ``period - 1`` before it."""
    _enough(layout, period - 1)
    return s.withColumn(out, F.avg("price").over(trailing(layout, period)))


def with_bollinger(
    s: DataFrame, layout: SeriesLayout = DEFAULT_LAYOUT, period: int = 20, k: float = 2.0
) -> DataFrame:
    """Mid band = mean of ``period`` rows; bands = mid +- k sample standard deviations."""
    _enough(layout, period - 1)
    w = trailing(layout, period)
    return (
        s.withColumn("mid_band", F.avg("price").over(w))
        .withColumn("_sd", F.stddev_samp("price").over(w))
        .withColumn("upper_band", F.col("mid_band") + F.lit(k) * F.col("_sd"))
        .withColumn("lower_band", F.col("mid_band") - F.lit(k) * F.col("_sd"))
        .drop("_sd")
    )


def with_rsi(s: DataFrame, layout: SeriesLayout = DEFAULT_LAYOUT, period: int = 14) -> DataFrame:
    """Simple-mean RSI over ``period + 1`` rows of price changes.

    The first change of a series counts as 0, and a zero mean loss is replaced by 1e-9, so a
    flat start gives an RSI of 0.
    """
    _enough(layout, period)
    w = trailing(layout, period + 1)
    change = F.coalesce(F.col("price") - F.lag("price").over(series_window(layout)), F.lit(0.0))
    loss = F.avg("_loss").over(w)
    return (
        s.withColumn("_change", change)
        .withColumn("_gain", F.greatest(F.col("_change"), F.lit(0.0)))
        .withColumn("_loss", F.greatest(-F.col("_change"), F.lit(0.0)))
        .withColumn("_avg_gain", F.avg("_gain").over(w))
        .withColumn("_avg_loss", loss)
        .withColumn(
            "rsi",
            F.lit(100.0) - F.lit(100.0) / (
                F.lit(1.0) + F.col("_avg_gain")
                / F.when(F.col("_avg_loss") == 0, F.lit(1e-9)).otherwise(F.col("_avg_loss"))
            ),
        )
        .drop("_change", "_gain", "_loss", "_avg_gain", "_avg_loss")
    )


def with_vwap(s: DataFrame, layout: SeriesLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Running sum(price * quantity) / sum(quantity) since the symbol's first trade.

    Each chunk adds the totals of the chunks before it, taken from a per-chunk sum table, to
    its own running sums (kept as ``_cum_pq`` and ``_cum_q``). Null while the quantity sum is 0.
    """
    key = layout.key
    pq = F.col("price") * F.col("quantity")
    totals = (
        s.where(~F.col("_halo"))
        .groupBy(key, "_chunk")
        .agg(F.sum(pq).alias("_c_pq"), F.sum("quantity").cast("bigint").alias("_c_q"))
    )
    before = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        key, "_chunk",
        F.coalesce(F.sum("_c_pq").over(before), F.lit(0.0)).alias("_off_pq"),
        F.coalesce(F.sum("_c_q").over(before), F.lit(0)).alias("_off_q"),
    )
    running = series_window(layout).rowsBetween(Window.unboundedPreceding, 0)
    q_sum = F.col("_off_q") + F.coalesce(F.sum(own(F.col("quantity").cast("bigint"))).over(running), F.lit(0))
    pq_sum = F.col("_off_pq") + F.coalesce(F.sum(own(pq)).over(running), F.lit(0.0))
    return (
        join_null_safe(s, offsets, [key, "_chunk"], "left")
        .withColumn("_cum_pq", pq_sum)
        .withColumn("_cum_q", q_sum)
        .withColumn("vwap", F.when(F.col("_cum_q") != 0, F.col("_cum_pq") / F.col("_cum_q")))
        .drop("_off_pq", "_off_q")
    )


@dataclass(frozen=True)
class Averages:
    """Exponential averages of a price series, continued from where an earlier part of it ended.

    ema_p = a * price + (1 - a) * previous, a = 2 / (p + 1), seeded with the first price; the MACD
    line is ema_fast - ema_slow and its signal the same average over the line, seeded with the first
    line value. At a missing price an average stays as it is. The state after a row is
    ``(ema, fast, slow, signal)``.
    """

    ema: int = 10
    fast: int = 12
    slow: int = 26
    signal: int = 9

    def run(self, price: pd.Series, state: np.ndarray | None) -> np.ndarray:
        """The states after each of ``price``, going on from ``state`` or starting afresh."""
        start = np.full(4, np.nan) if state is None else state

        def average(values: pd.Series, period: int, before: float) -> np.ndarray:
            values = np.concatenate([[before], values])
            return pd.Series(values).ewm(alpha=2.0 / (period + 1), adjust=False, ignore_na=True).mean().to_numpy()[1:]

        ema, fast, slow = (average(price, p, start[i]) for i, p in enumerate((self.ema, self.fast, self.slow)))
        return np.column_stack([ema, fast, slow, average(fast - slow, self.signal, start[3])])

    def effect(self, price: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """How ``price`` ends a series: on its own, after a state of zeros, and what it leaves of other states.

        As a row changes the state linearly, after any state it ends as after zeros, plus what is
        left of that state.
        """
        left = [self.run(price * 0, unit)[-1] for unit in np.eye(4)]
        return self.run(price, None)[-1], self.run(price, np.zeros(4))[-1], np.column_stack(left)


def _seeds(s: DataFrame, layout: SeriesLayout, averages: Averages) -> DataFrame:
    """``key, _chunk, _seed`` for every chunk but a key's first: the averages just before it."""
    key = layout.key
    last = s.groupBy(key).agg(F.max("_chunk").alias("_last"))
    early = join_null_safe(s.where(~F.col("_halo")).select(key, "_chunk", "_rn", "price"), last, key).where("_chunk < _last")

    def end(pdf: pd.DataFrame) -> pd.DataFrame:
        alone, added, left = averages.effect(pdf.sort_values("_rn")["price"].astype("float64"))
        first = pdf[[key, "_chunk"]].iloc[:1]
        return first.assign(alone=[alone.tolist()], added=[added.tolist()], left=[left.ravel().tolist()])

    def composed(pdf: pd.DataFrame) -> pd.DataFrame:
        state, seeds = np.full(4, np.nan), []
        pdf = pdf.sort_values("_chunk")
        for alone, added, left in zip(pdf["alone"], pdf["added"], pdf["left"], strict=True):
            state = np.array(alone) if np.isnan(state).all() else np.reshape(left, (4, 4)) @ state + added
            seeds.append(state.tolist())
        return pd.DataFrame({key: pdf[key], "_chunk": pdf["_chunk"] + 1, "_seed": seeds})

    name = f"{key} {s.schema[key].dataType.simpleString()}, _chunk bigint"
    ends = early.groupBy(key, "_chunk").applyInPandas(end, f"{name}, alone array<double>, added array<double>, left array<double>")
    return ends.groupBy(key).applyInPandas(composed, f"{name}, _seed array<double>")


def with_ema_family(s: DataFrame, layout: SeriesLayout = DEFAULT_LAYOUT, averages: Averages = Averages()) -> DataFrame:
    """Exponential averages ``ema``, ``macd``, ``macd_signal`` and ``macd_hist`` (see ``Averages``).

    Only prices go to Python, in order and chunk after chunk; each chunk starts from the composed
    effect of those before it, so the result is that of one pass over the series.
    """
    seed = F.lit(None).cast("array<double>")
    if not s.where(F.col("_chunk") > 0).isEmpty():
        s, seed = join_null_safe(s, _seeds(s, layout, averages), [layout.key, "_chunk"], "left"), F.col("_seed")
    # The window puts the rows of each chunk together and in order, and the sort keeps them so.
    first = F.coalesce(F.lag(F.col("_halo")).over(series_window(layout)), F.lit(True)) & ~F.col("_halo")
    ordered = s.withColumn("_first", first).withColumn("_seed", F.when(F.col("_first"), seed)).sortWithinPartitions(
        layout.key, "_chunk", "_rn")

    @F.pandas_udf("ema double, macd double, macd_signal double, macd_hist double")
    def run(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        state = None
        for price, starts, seeds in batches:
            price = price.astype("float64")
            cuts = np.flatnonzero(starts.to_numpy(dtype=bool)).tolist()
            parts = []
            for begin, stop in itertools.pairwise([0, *cuts, len(price)]):
                if begin in cuts:
                    state = seeds.iloc[begin]
                if begin < stop:
                    parts.append(averages.run(price.iloc[begin:stop], state))
                    state = parts[-1][-1]
            ema, fast, slow, signal = np.concatenate(parts).T if parts else np.zeros((4, 0))
            yield pd.DataFrame({"ema": ema, "macd": fast - slow, "macd_signal": signal, "macd_hist": fast - slow - signal})

    found = ordered.withColumn("_averages", run(own(F.col("price")), "_first", "_seed"))
    # Pandas has no null among numbers: before the first price there is no average.
    names = ("ema", "macd", "macd_signal", "macd_hist")
    return found.select("*", *(F.nanvl(f"_averages.{n}", F.lit(None)).alias(n) for n in names)).drop("_averages", "_first", "_seed")


def _vote(buy, sell):
    return F.when(buy, F.lit(BUY)).when(sell, F.lit(SELL)).otherwise(F.lit(HOLD))


def with_votes(
    s: DataFrame, layout: SeriesLayout = DEFAULT_LAYOUT, sma_period: int = 10, rsi_period: int = 14, band_period: int = 20
) -> DataFrame:
    """Four level votes: SMA, RSI, MACD and bands, each BUY, SELL or HOLD (HOLD on null).

    Needs ``with_ema_family`` first. The other three compare whole cents in exact arithmetic, so a
    price or index exactly at its threshold never votes through floating-point noise:

    * SMA: price * rows against the frame's price sum.
    * RSI below 30 or above 70: gains are less than 3/7 or more than 7/3 of the losses. A frame
      without any change has an RSI of 0.
    * Bands: with n rows, price sum S and square sum Q, the price is over two sample standard
      deviations from the mean when (S - n * price)^2 * (n - 1) > 4 * n * (n * Q - S^2).
    """
    _enough(layout, max(sma_period, rsi_period + 1, band_period) - 1)
    exact = "decimal(38,0)"
    near, moves, wide = trailing(layout, sma_period), trailing(layout, rsi_period + 1), trailing(layout, band_period)
    s = s.withColumn("_cents", F.round(F.col("price") * 100).cast("bigint"))
    change = F.coalesce(F.col("_cents") - F.lag("_cents").over(series_window(layout)), F.lit(0))
    s = s.withColumn("_change", change).withColumns({
        "_over": F.col("_cents") * F.count("_cents").over(near) - F.sum("_cents").over(near),
        "_gains": F.sum(F.greatest(F.col("_change"), F.lit(0))).over(moves),
        "_losses": F.sum(F.greatest(-F.col("_change"), F.lit(0))).over(moves),
        "_n": F.count("_cents").over(wide), "_sum": F.sum("_cents").over(wide),
        "_squares": F.sum(F.col("_cents").cast("decimal(18,0)") * F.col("_cents").cast("decimal(18,0)")).over(wide),
    })
    below = F.col("_sum") - F.col("_n") * F.col("_cents")
    spread = F.col("_n") * F.col("_squares") - F.col("_sum").cast("decimal(18,0)") * F.col("_sum").cast("decimal(18,0)")
    outside = (below.cast("decimal(18,0)") * below.cast("decimal(18,0)")).cast(exact) * (F.col("_n") - 1) > (spread.cast(exact) * (4 * F.col("_n")))
    gains, losses = F.col("_gains"), F.col("_losses")
    return (
        s.withColumn("sma_vote", _vote(F.col("_over") > 0, F.col("_over") < 0))
        .withColumn("rsi_vote", _vote((7 * gains < 3 * losses) | (gains + losses == 0), 3 * gains > 7 * losses))
        .withColumn("macd_vote", _vote(F.col("macd") > F.col("macd_signal"), F.col("macd") < F.col("macd_signal")))
        .withColumn("band_vote", _vote(outside & (below > 0), outside & (below < 0)))
        .drop("_cents", "_change", "_over", "_gains", "_losses", "_n", "_sum", "_squares")
    )


def with_signal(s: DataFrame, use_macd: bool = True) -> DataFrame:
    """BUY if any vote is BUY, else SELL if any is SELL, else HOLD (not a majority vote)."""
    votes = ["sma_vote", "rsi_vote", "band_vote"] + (["macd_vote"] if use_macd else [])
    arr = F.array(*[F.col(v) for v in votes])
    return s.withColumn(
        "signal",
        F.when(F.array_contains(arr, BUY), F.lit(BUY)).when(F.array_contains(arr, SELL), F.lit(SELL)).otherwise(F.lit(HOLD)),
    )


#: Rows before a trade that its frames reach back to.
FRAME_ROWS = 19


def continued(lead: pd.DataFrame, rows: pd.DataFrame, state: np.ndarray | None, averages: Averages = Averages()) -> pd.DataFrame:
    """All indicators, the signal and the averages' ``state`` for one symbol's next ``rows``.

    ``rows`` and the ``lead`` before them have ``price``, ``quantity``, ``_cum_pq`` and ``_cum_q``;
    the last two, VWAP's running sums, are made anew for ``rows``. The rules are those of the
    functions above, for the few rows that a stream adds at a time.
    """
    n, both = len(lead), pd.concat([lead, rows], ignore_index=True)
    price = both["price"].astype("float64").to_numpy()
    known = ~np.isnan(price)
    cents = np.where(known, np.round(np.nan_to_num(price) * 100), 0).astype("int64")

    def frames(values: np.ndarray, size: int) -> np.ndarray:
        padding = np.zeros(size - 1, values.dtype) if values.dtype != float else np.full(size - 1, np.nan)
        return np.lib.stride_tricks.sliding_window_view(np.concatenate([padding, values]), size)[n:]

    def sums(values: np.ndarray, size: int) -> np.ndarray:
        return frames(values, size).sum(axis=1).astype(object)  # whole numbers of any size from here on

    def mean(values: np.ndarray, count: np.ndarray) -> np.ndarray:
        return np.divide(np.nansum(values, axis=1), count, out=np.full(len(count), np.nan), where=count > 0)

    count10, count20 = (frames(known.astype("int64"), size).sum(axis=1) for size in (10, 20))
    mid = mean(frames(price, 20), count20)
    squares = np.nansum((frames(price, 20) - mid[:, None]) ** 2, axis=1)
    spread = 2 * np.sqrt(np.divide(squares, count20 - 1, out=np.full(len(mid), np.nan), where=count20 > 1))
    # A change to or from a missing price, and a series' first, count as none.
    moved = np.concatenate([[False], known[1:] & known[:-1]])
    change = np.where(moved, np.diff(price, prepend=np.nan), 0.0)
    whole = np.where(moved, np.diff(cents, prepend=0), 0)
    rows_seen = np.minimum(np.arange(n, len(both)) + 1, 15)
    gain, loss = (np.nansum(frames(np.maximum(sign * change, 0), 15), axis=1) / rows_seen for sign in (1, -1))
    states = averages.run(both["price"].iloc[n:].astype("float64"), state)
    line = states[:, 1] - states[:, 2]

    traded = (both["price"] * both["quantity"]).fillna(0).to_numpy(dtype=float)[n:]
    before = lead[["_cum_pq", "_cum_q"]].iloc[-1] if n else (0.0, 0)
    cum_pq = before[0] + np.cumsum(traded)
    cum_q = int(before[1]) + np.cumsum(both["quantity"].fillna(0).to_numpy(dtype="int64")[n:])

    own_cents, own_known = cents[n:].astype(object), known[n:]
    over = own_cents * count10 - sums(cents, 10)
    gains, losses = (sums(np.maximum(sign * whole, 0), 15) for sign in (1, -1))
    total, n20 = sums(cents, 20), count20.astype(object)
    below = total - n20 * own_cents
    outside = below * below * (n20 - 1) > 4 * n20 * (n20 * sums(cents * cents, 20) - total * total)
    buys = (own_known & (over > 0)) | (7 * gains < 3 * losses) | (gains + losses == 0) | (line > states[:, 3]) | (own_known & outside & (below > 0))
    sells = (own_known & (over < 0)) | (3 * gains > 7 * losses) | (line < states[:, 3]) | (own_known & outside & (below < 0))
    return rows.assign(
        sma=mean(frames(price, 10), count10), ema=states[:, 0],
        vwap=np.divide(cum_pq, cum_q, out=np.full(len(rows), np.nan), where=cum_q != 0),
        rsi=100 - 100 / (1 + gain / np.where(loss == 0, 1e-9, loss)),
        macd=line, macd_signal=states[:, 3], macd_hist=line - states[:, 3], upper_band=mid + spread, lower_band=mid - spread,
        signal=np.where(buys.astype(bool), BUY, np.where(sells.astype(bool), SELL, HOLD)),
        _cum_pq=cum_pq, _cum_q=cum_q, _state=states.tolist(),
    )
