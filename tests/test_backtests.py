"""Backtests of forecasts and votes, and the forecast models' error law."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from oracle import assert_matches, duck
from tickframe.operators import forecast as FC
from tickframe.operators import indicators as ind
from tickframe.operators.sequence import own_rows
from tickframe.plans import backtest_jobs as K
from tickframe.plans import forecast_jobs as FJ
from tickframe.plans.indicator_jobs import voted_frame
from tickframe.plans.trade_analytics import load_trades


def series(closes):
    dates = pd.bdate_range("2024-01-01", periods=len(closes)).date
    return pd.DataFrame({"stock_symbol": "AAA", "horizon": "short", "steps": 15, "date": dates, "close": closes})


def test_forecasts_know_nothing_of_later_closes():
    rng = np.random.default_rng(3)
    closes = 50 + np.cumsum(rng.normal(0, 0.3, 260))
    found = FC.backtest_series(series(closes))
    origin = sorted(set(found["origin_date"]))[3]
    changed = closes.copy()
    after = series(closes)["date"].to_numpy() > origin
    changed[after] = rng.uniform(1, 99, after.sum())
    again = FC.backtest_series(series(changed))
    known = [f[f["origin_date"] <= origin][["origin_date", "step", "origin_close", "predicted"]] for f in (found, again)]
    pd.testing.assert_frame_equal(*known)
    assert (found["actual"] == [dict(zip(series(closes)["date"], closes))[d] for d in found["target_date"]]).all()


def test_sums_of_products_give_the_least_squares_fit():
    closes = np.cumsum(np.random.default_rng(4).normal(0, 1, 400))
    sums = FC.change_products(closes, 0, 200) + FC.change_products(closes, 200, 340)
    samples = np.lib.stride_tricks.sliding_window_view(np.diff(closes), 60)
    assert len(samples) == 340 and np.allclose(sums, samples.T @ samples)


def test_models_keep_close_to_the_last_close_at_worst(spark, data_root):
    models = FJ.fit_forecast_models(spark, f"{data_root}/sf0.1")
    assert models.count() > 30 and models.where("holdout_mae > 1.05 * naive_mae").isEmpty()


def test_short_forecasts_are_hardly_worse_than_the_last_close(spark, data_root):
    table = K.forecast_backtest_job(spark, f"{data_root}/sf0.01")
    short = table.where("horizon = 'short'").agg(F.avg(F.abs(F.expr("predicted - actual"))), F.avg(F.abs(F.expr("origin_close - actual")))).first()
    assert short[0] <= 1.1 * short[1]


def test_votes_are_judged_as_sql_says(spark, data_root):
    votes = own_rows(voted_frame(load_trades(spark, f"{data_root}/odd")))
    names = ["stock_symbol", "seq", "trade_timestamp", "price", *(f"{r}_vote" for r in K.RULES), "signal"]
    con = duck(f"{data_root}/odd")
    frame = votes.select(*names).toPandas()
    con.register("votes", frame)
    assert_matches(K.signal_backtest_job(spark, f"{data_root}/odd"), con, K.JUDGED_VOTES_SQL)


def test_prices_on_a_threshold_hold(spark):
    # 19 trades at 10.10 or 10.30 and a last one at their exact mean, 10.20.
    prices = [10.1, 10.3] * 9 + [10.2]
    rows = [(i, f"T{i}", "AAA", p, 1, None) for i, p in enumerate(prices)]
    tape = spark.createDataFrame(rows, "seq bigint, trade_id string, stock_symbol string, matched_price double, matched_quantity int, trade_timestamp timestamp")
    last = own_rows(ind.with_votes(ind.with_ema_family(ind.trade_series(tape)), sma_period=19)).orderBy(F.desc("seq")).first()
    assert (last.sma_vote, last.band_vote) == ("HOLD", "HOLD")
