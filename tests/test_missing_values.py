"""Trades without a symbol or a price, copies of a trade that differ, and texts that only look right."""

import datetime as dt
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tickframe.functions.numeric import lenient_double
from tickframe.functions.time import parse_local_time
from tickframe.operators.forecast import fit_series
from tickframe.plans import indicator_jobs as IJ
from tickframe.plans import trade_analytics as T
from tickframe.sources.tables import read_stream, schema_of
from tickframe.streaming import trade_streams as TS
from tickframe.streaming.state import BatchTables


@pytest.fixture(scope="module")
def odd_tape(tmp_path_factory, spark):
    """A made-up tape of 240 trades in three part files of one folder: a third has no symbol, some
    have no price, and some are delivered twice with another quantity."""
    r, start, rows = random.Random(5), dt.datetime(2025, 6, 2, 2, 0), []
    for seq in range(240):
        copy = seq > 20 and seq % 13 == 0
        rows.append({
            "seq": seq, "received_at": start + dt.timedelta(seconds=2 * seq), "trade_id": f"T{seq - 7 if copy else seq}",
            "stock_symbol": r.choice([None, "AAA", "BBB"]), "buy_order_id": "b", "sell_order_id": "s", "buy_user_id": "1",
            "sell_user_id": "2", "matched_price": None if seq % 17 == 3 else round(r.uniform(9, 11), 2),
            "matched_quantity": r.randint(1, 400), "trade_timestamp": start + dt.timedelta(seconds=2 * seq)})
    root = tmp_path_factory.mktemp("odd-tape")
    for part in range(3):
        frame = spark.createDataFrame(rows[80 * part : 80 * part + 80], schema_of("trade_tape"))
        frame.coalesce(1).write.mode("append").parquet(f"{root}/trade_tape.parquet")
    return str(root)


def rows_of(df):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("files_per_batch", [None, 1])
def test_streams_equal_batches_on_odd_trades(spark, odd_tape, tmp_path, files_per_batch):
    def stream():
        return read_stream(spark, odd_tape, "trade_tape", files_per_batch)

    TS.run_volume_alert_stream(stream(), f"{tmp_path}/volume")
    got = TS.final_volume_alerts(BatchTables(spark, f"{tmp_path}/volume"))
    want = T.minute_volume_alerts(spark, odd_tape)
    assert rows_of(got.select(*want.columns)) == rows_of(want) != []
    TS.run_indicator_stream(stream(), f"{tmp_path}/indicators")
    got = TS.final_indicator_rows(BatchTables(spark, f"{tmp_path}/indicators"))
    want = IJ.indicator_feed(spark, odd_tape)
    assert rows_of(got.select(*want.columns)) == rows_of(want)
    TS.run_candle_stream(stream(), f"{tmp_path}/candles")
    got = TS.final_candles(BatchTables(spark, f"{tmp_path}/candles"))
    want = T.trade_candles(spark, odd_tape)
    assert rows_of(got.select(*want.columns)) == rows_of(want)



def test_averages_skip_missing_prices_and_keep_missing_symbols(spark, odd_tape):
    feed = [r for r in IJ.indicator_feed(spark, odd_tape).orderBy("trade_timestamp", "seq").collect()]
    ema, value, volume = {}, {}, {}
    for r in feed:
        key = r.stock_symbol
        volume[key] = volume.get(key, 0) + r.quantity
        if r.price is not None:
            ema[key] = r.price if key not in ema else 2 / 11 * r.price + 9 / 11 * ema[key]
            value[key] = value.get(key, 0) + r.price * r.quantity
            assert r.ema == pytest.approx(ema[key])
        if key in value:
            assert r.vwap == pytest.approx(value[key] / volume[key])


def test_absent_stream_table_is_an_error(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_stream(spark, str(tmp_path), "trade_tape")


def test_only_plain_numbers_and_whole_texts_are_read(spark):
    cells = ["12", " 1.5 ", "1e3", "12d", "12.5f", "0x1p3", "NaN", "-", ""]
    got = spark.createDataFrame([(c,) for c in cells], "c string").select(lenient_double(F.col("c"))).collect()
    assert [r[0] for r in got] == [12.0, 1.5, 1000.0, None, None, None, None, None, None]
    times = spark.createDataFrame([("2025-06-02 09:00:00",), ("2025-06-02 09:00:00\n",)], "t string")
    assert [r[0] is None for r in times.select(parse_local_time(F.col("t"))).collect()] == [False, True]


def test_model_learns_from_forty_closes_back():
    r = random.Random(1)
    closes = [100 + r.random() for _ in range(60)]
    while len(closes) < 900:
        closes.append(closes[-40] + r.uniform(-0.01, 0.01))
    fitted = fit_series(pd.DataFrame({"stock_symbol": "AAA", "grain": "daily", "t": range(900), "close": closes})).iloc[0]
    assert fitted.holdout_mae < 0.2 * fitted.naive_mae
