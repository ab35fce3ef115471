"""Indicators on chunked series equal a one-pass computation per symbol."""

import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import functions as F

from helpers import close, rows_by
from tickframe.operators import indicators as ind
from tickframe.operators.alerts import price_alerts
from tickframe.operators.sequence import SeriesLayout, own_rows
from tickframe.operators.trades import distinct_trades

# Tiny chunks so that almost every frame crosses a chunk boundary, and averages run through many chunks.
TINY = SeriesLayout(key="stock_symbol", order=("trade_timestamp", "seq"), chunk_rows=7, halo_rows=20, partitions=5)
T0 = dt.datetime(2025, 6, 2, 2, 0, tzinfo=dt.timezone.utc)


def make_tape(spark, n=400, seed=7):
    rnd = random.Random(seed)
    rows, seq = [], 0
    for i in range(n):
        # One hot symbol with most of the trades, ties in time, a few zero and flat prices.
        sym = "HOT" if rnd.random() < 0.7 else rnd.choice(["AAA", "BBB"])
        ts = T0 + dt.timedelta(seconds=i // 3)
        price = rnd.choice([0.0, 10.0, 10.0]) if rnd.random() < 0.05 else round(rnd.uniform(9, 11), 2)
        seq += rnd.randint(1, 5)
        rows.append((seq, ts, f"T{i}", sym, price, rnd.randint(0, 500), ts))
        if rnd.random() < 0.05:  # redelivered copy, later seq
            seq += 1
            rows.append((seq, ts, f"T{i}", sym, price, rows[-1][5], ts))
    rows.append((seq + 1, T0, None, None, None, None, None))  # undecodable message
    return spark.createDataFrame(
        rows,
        "seq bigint, received_at timestamp, trade_id string, stock_symbol string, "
        "matched_price double, matched_quantity int, trade_timestamp timestamp",
    )


def expected(tape_rows):
    """Indicators by plain sequential loops per symbol."""
    first = {}
    for r in sorted(tape_rows, key=lambda r: r["seq"]):
        if r["trade_id"] is not None and r["trade_id"] not in first:
            first[r["trade_id"]] = r
    by_sym = {}
    for r in first.values():
        by_sym.setdefault(r["stock_symbol"], []).append(r)
    out = {}
    for rows in by_sym.values():
        rows.sort(key=lambda r: (r["trade_timestamp"], r["seq"]))
        prices = [r["matched_price"] for r in rows]
        e10 = e12 = e26 = sig = None
        spq = sq = 0.0
        for i, r in enumerate(rows):
            p = prices[i]
            e10 = p if e10 is None else 2 / 11 * p + (1 - 2 / 11) * e10
            e12 = p if e12 is None else 2 / 13 * p + (1 - 2 / 13) * e12
            e26 = p if e26 is None else 2 / 27 * p + (1 - 2 / 27) * e26
            m = e12 - e26
            sig = m if sig is None else 0.2 * m + 0.8 * sig
            spq += p * r["matched_quantity"]
            sq += r["matched_quantity"]
            w10, w20 = prices[max(0, i - 9): i + 1], prices[max(0, i - 19): i + 1]
            ch = [0.0] + [prices[j] - prices[j - 1] for j in range(1, len(prices))]
            w15 = ch[max(0, i - 14): i + 1]
            g = sum(max(c, 0) for c in w15) / len(w15)
            lo = sum(max(-c, 0) for c in w15) / len(w15)
            sd = statistics.stdev(w20) if len(w20) > 1 else None
            out[r["seq"]] = dict(
                sma=sum(w10) / len(w10), ema=e10, macd=m, macd_signal=sig, macd_hist=m - sig,
                vwap=spq / sq if sq else None, rsi=100 - 100 / (1 + g / (lo if lo else 1e-9)),
                upper_band=None if sd is None else statistics.fmean(w20) + 2 * sd,
                lower_band=None if sd is None else statistics.fmean(w20) - 2 * sd,
            )
    return out


@pytest.fixture(scope="module")
def tape(spark):
    return make_tape(spark)


def test_chunked_indicators_match_one_pass(spark, tape):
    want = expected([r.asDict() for r in tape.collect()])
    s = ind.trade_series(distinct_trades(tape), TINY)
    s = ind.with_sma(s, TINY)
    s = ind.with_bollinger(s, TINY)
    s = ind.with_rsi(s, TINY)
    s = ind.with_vwap(s, TINY)
    s = ind.with_ema_family(s, TINY)
    got = rows_by(own_rows(s), "seq")
    assert set(got) == set(want)
    for seq, w in want.items():
        for col, v in w.items():
            assert close(got[seq][col], v, 1e-7), (seq, col, got[seq][col], v)


def test_numbering_is_dense_per_symbol(spark, tape):
    from tickframe.operators.sequence import number_rows

    n = number_rows(distinct_trades(tape).select("stock_symbol", "seq", "trade_timestamp"), TINY)
    per = n.groupBy("stock_symbol").agg(F.count("*").alias("c"), F.max("_rn").alias("m"), F.countDistinct("_rn").alias("d"))
    for r in per.collect():
        assert r["m"] == r["c"] - 1 and r["d"] == r["c"]


def test_price_alert_example(spark):
    rows = [(i + 1, T0, f"T{i}", "AAA", p, 10, T0 + dt.timedelta(seconds=i)) for i, p in enumerate([100.0, 101.0, 103.0, 0.0, 5.0])]
    tape = spark.createDataFrame(
        rows, "seq bigint, received_at timestamp, trade_id string, stock_symbol string, "
        "matched_price double, matched_quantity int, trade_timestamp timestamp")
    got = price_alerts(distinct_trades(tape), layout=SeriesLayout(order=("seq",), chunk_rows=2, halo_rows=1, partitions=3))
    assert sorted(r["current_price"] for r in got.collect()) == [0.0, 103.0]


def test_signal_is_any_vote(spark):
    df = spark.createDataFrame(
        [("BUY", "SELL", "HOLD", "HOLD"), ("HOLD", "SELL", "HOLD", "HOLD"), ("HOLD",) * 4],
        "sma_vote string, rsi_vote string, macd_vote string, band_vote string")
    assert [r["signal"] for r in ind.with_signal(df).collect()] == ["BUY", "SELL", "HOLD"]


def test_running_max_before_matches_a_loop(spark):
    from tickframe.operators.sequence import running_max_before

    rnd = random.Random(4)
    rows = [(i, rnd.choice(["A", "B", None]), rnd.choice([None, rnd.randint(0, 1000)])) for i in range(300)]
    df = spark.createDataFrame(rows, "seq bigint, k string, v bigint")
    layout = SeriesLayout(key="k", order=("seq",), chunk_rows=9, halo_rows=0, partitions=4)
    got = {r["seq"]: r["_max_before"] for r in running_max_before(df, "v", layout).collect()}
    best = {}
    for seq, k, v in rows:
        assert got[seq] == best.get(k), seq
        if v is not None:
            best[k] = v if best.get(k) is None else max(best[k], v)
