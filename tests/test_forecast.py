"""Forecast recursion with fixed weights, and model fitting on made-up series."""

import numpy as np
import pandas as pd

from tickframe.operators import forecast as FC


def test_recursive_forecast_applies_model_to_its_own_predictions(spark):
    rng = np.random.default_rng(1)
    closes = [float(v) for v in 10 + rng.random(60)]
    params = [0.01] + [float(v) for v in rng.normal(0, 0.05, 59)] + [0.9]
    df = spark.createDataFrame([("AAA", closes, 9.0, 12.0, params)],
                               "stock_symbol string, closes array<double>, scale_min double, scale_max double, params array<double>")
    got = [r["predicted"] for r in FC.recursive_forecast(df, 5).orderBy("step").collect()]
    window = [(c - 9.0) / 3.0 for c in closes]
    want = []
    for _ in range(5):
        nxt = params[0] + float(np.dot(params[1:], window[-60:]))
        window.append(nxt)
        want.append(9.0 + nxt * 3.0)
    assert np.allclose(got, want, rtol=1e-12)


def test_fit_beats_naive_on_a_trending_series(spark):
    # Made-up series whose changes follow their own previous change: a fitted change model wins.
    rng = np.random.default_rng(2)
    d, x = 0.0, [50.0]
    for _ in range(700):
        d = 0.8 * d + rng.normal(0, 0.1)
        x.append(x[-1] + d)
    pdf = pd.DataFrame({"stock_symbol": "AAA", "grain": "daily", "t": range(len(x)), "close": x})
    model = FC.fit_models(spark.createDataFrame(pdf)).first()
    assert model["holdout_mae"] < 0.8 * model["naive_mae"]
    assert model["n_train"] == int(0.8 * (len(x) - 60))


def test_short_series_get_no_model(spark):
    pdf = pd.DataFrame({"stock_symbol": "AAA", "grain": "daily", "t": range(69), "close": np.arange(69.0)})
    assert FC.fit_models(spark.createDataFrame(pdf)).count() == 0


def test_retrain_replaces_the_models_live_predictions_read(spark, data_root, tmp_path):
    from tickframe.plans import forecast_jobs as FJ

    root = f"{data_root}/sf0.01"
    table = str(tmp_path / "models")
    first = FJ.forecast_job(spark, root, out=str(tmp_path / "run1"), models_table=table)
    FJ.forecast_job(spark, root, out=str(tmp_path / "run2"), models_table=table)
    current = FJ.stored_models(spark, table)
    assert current.count() == current.select("stock_symbol", "grain").distinct().count()
    preds = FJ.live_prediction_job(spark, root, models_table=table, out=str(tmp_path / "live"))
    assert preds.count() > 0 and first.count() > 0
    assert len(spark.read.parquet(f"{table}/_versions").collect()) == 2
