"""Streaming jobs equal their batch counterparts, across micro-batches and a restart."""

import datetime as dt
import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from oracle import _norm
from tickframe.operators.candles import candles
from tickframe.operators.logins import login_outcomes
from tickframe.operators.trades import distinct_trades
from tickframe.plans.indicator_jobs import indicator_rows
from tickframe.operators.alerts import price_alerts
from tickframe.operators.candles import volume_alerts
from tickframe.sources.tables import read_stream, schema_of
from tickframe.streaming import order_streams as OS
from tickframe.streaming import trade_streams as TS
from tickframe.streaming.state import BatchTables

T0 = dt.datetime(2025, 6, 2, 2, 0, tzinfo=dt.timezone.utc)


_CLOCK = [1_700_000_000]


def write_file(spark, rows, name, path):
    """Rows as one Parquet file with UTC timestamps, as the stored tables have them. Files get
    increasing modification times, which is the order a file stream reads them in."""
    pq.write_table(spark.createDataFrame(rows, schema_of(name)).toArrow(), str(path))
    _CLOCK[0] += 10
    os.utime(path, (_CLOCK[0], _CLOCK[0]))


def copy_file(src, dst):
    dst.write_bytes(src.read_bytes())
    st = src.stat()
    os.utime(dst, (st.st_atime, st.st_mtime))


def made_up_tape(n=240, seed=11):
    """Trades for the test: copies, late arrivals, ties, a zero price and an undecodable row."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        seq = 100 + i
        late = rnd.random() < 0.08
        ts = T0 + dt.timedelta(seconds=2 * i - (rnd.randint(15, 300) if late else 0))
        sym = rnd.choice(["AAA", "AAA", "BBB"])
        price = 0.0 if i == 50 else round(rnd.uniform(9, 11), 2)
        rows.append((seq, T0 + dt.timedelta(seconds=2 * i + 1), f"T{i}", sym, "b", "s", "1", "2", price, rnd.randint(1, 400), ts))
        if rnd.random() < 0.05 and rows:
            rows.append((seq + 10_000, T0 + dt.timedelta(seconds=2 * (n + i)), f"T{i}", sym, "b", "s", "1", "2", price, rows[-1][9], ts))
    rows.append((99_999, T0, None, None, None, None, None, None, None, None, None))
    return sorted(rows, key=lambda r: r[0])


@pytest.fixture()
def tape_dir(spark, tmp_path):
    """Made-up tape split into files read one per micro-batch; returns (folder, rows)."""
    rows = made_up_tape()
    src = tmp_path / "src"
    src.mkdir()
    size = (len(rows) + 5) // 6
    for k in range(6):
        write_file(spark, rows[k * size:(k + 1) * size], "trade_tape", src / f"trade_tape_{k:03d}.parquet")
    return src, rows


def stream_of(spark, folder):
    return read_stream(spark, str(folder), "trade_tape", files_per_batch=1)


def same(a, b):
    x, y = _norm(a.toPandas()), _norm(b.toPandas()[list(a.columns)])
    assert len(x) == len(y)
    for c in x.columns:
        for u, v in zip(x[c], y[c]):
            if isinstance(u, float) or isinstance(v, float):
                assert u == pytest.approx(v, rel=1e-9, abs=1e-9, nan_ok=True), c
            else:
                assert str(u) == str(v), c


def test_volume_and_price_alert_streams_equal_batch(spark, tape_dir, tmp_path):
    folder, rows = tape_dir
    tape = spark.createDataFrame(rows, schema_of("trade_tape"))
    TS.run_volume_alert_stream(stream_of(spark, folder), str(tmp_path / "vol"), threshold=300)
    same(TS.final_volume_alerts(BatchTables(spark, str(tmp_path / "vol"))),
         volume_alerts(distinct_trades(tape), threshold=300))
    TS.run_price_alert_stream(stream_of(spark, folder), str(tmp_path / "px"))
    same(TS.final_price_alerts(BatchTables(spark, str(tmp_path / "px"))), price_alerts(distinct_trades(tape)))


def test_indicator_stream_survives_restart(spark, tape_dir, tmp_path):
    folder, rows = tape_dir
    tape = spark.createDataFrame(rows, schema_of("trade_tape"))
    first = tmp_path / "first"
    first.mkdir()
    files = sorted(folder.iterdir())
    for f in files[:3]:
        copy_file(f, first / f.name)
    out = str(tmp_path / "ind")
    TS.run_indicator_stream(stream_of(spark, first), out)
    for f in files[3:]:  # the rest arrives after a restart from the same checkpoint
        copy_file(f, first / f.name)
    TS.run_indicator_stream(stream_of(spark, first), out)
    same(TS.final_indicator_rows(BatchTables(spark, out)), indicator_rows(distinct_trades(tape)))


def expected_candles(rows, lateness=10):
    firsts = {}
    for r in sorted(rows, key=lambda r: r[0]):
        if r[2] is not None and r[2] not in firsts:
            firsts[r[2]] = r
    kept, w = [], None
    for r in sorted(firsts.values(), key=lambda r: r[0]):
        ts = r[10]
        start = ts.replace(second=0, microsecond=0)
        if w is None or start + dt.timedelta(seconds=60) > w - dt.timedelta(seconds=lateness):
            kept.append(r)
        w = ts if w is None else max(w, ts)
    return kept


def test_candle_stream_drops_exactly_the_late_trades(spark, tape_dir, tmp_path):
    folder, rows = tape_dir
    out = str(tmp_path / "candles")
    TS.run_candle_stream(stream_of(spark, folder), out)
    kept = spark.createDataFrame(expected_candles(rows), schema_of("trade_tape"))
    same(TS.final_candles(BatchTables(spark, out)), candles(kept))
    dropped = BatchTables(spark, out).read("dropped", "dropped BIGINT").agg(F.sum("dropped")).first()[0]
    assert dropped == len({r[2] for r in rows if r[2]}) - len(expected_candles(rows))


def test_login_stream_equals_batch(spark, tmp_path):
    # Made-up accounts and attempts for the test.
    accounts = spark.createDataFrame([(1, "An", "an@example.invalid"), (2, "Binh", "binh@example.invalid")],
                                     "user_id bigint, user_name string, user_email string")
    rnd = random.Random(5)
    rows = [(i, rnd.choice(["an@example.invalid", "binh@example.invalid", "x@example.invalid"]),
             T0 + dt.timedelta(seconds=7 * i), rnd.random() < 0.3) for i in range(120)]
    src = tmp_path / "logins"
    src.mkdir()
    for k in range(4):
        write_file(spark, rows[k * 30:(k + 1) * 30], "login_attempts", src / f"login_attempts_{k}.parquet")
    out = str(tmp_path / "lock")
    OS.run_login_lockouts(read_stream(spark, str(src), "login_attempts", 1), accounts, out)
    got = BatchTables(spark, out).read("outcomes", OS.OUTCOME_SCHEMA).drop("batch_id")
    want = login_outcomes(spark.createDataFrame(rows, schema_of("login_attempts")), accounts)
    same(got, want)
    kept = spark.read.format("statestore").load(f"{out}/checkpoint").select("key.user_email").collect()
    assert "x@example.invalid" not in {r.user_email for r in kept}


def test_late_trades_are_replayed_from_checkpoints(spark, tape_dir, tmp_path):
    folder, rows = tape_dir
    tape = spark.createDataFrame(rows, schema_of("trade_tape"))
    out = str(tmp_path / "ind_short")
    TS.run_indicator_stream(stream_of(spark, folder), out, part_rows=7)
    same(TS.final_indicator_rows(BatchTables(spark, out)), indicator_rows(distinct_trades(tape)))


def test_batch_scope_restarts_indicators_each_batch(spark, tape_dir, tmp_path):
    folder, rows = tape_dir
    out = str(tmp_path / "ind_batch")
    TS.run_indicator_stream(stream_of(spark, folder), out, scope="batch")
    got = TS.final_indicator_rows(BatchTables(spark, out))
    first_file = sorted(folder.iterdir())[0]
    alone = spark.read.schema(schema_of("trade_tape")).parquet(str(first_file))
    want = indicator_rows(distinct_trades(alone))
    same(got.join(want.select("seq"), "seq", "left_semi"), want)


def test_pushes_and_holdings_survive_restart(spark, tape_dir, tmp_path):
    from tickframe.streaming import holding_streams as HS

    folder, rows = tape_dir
    # Made-up accounts: user 2, who sells, is unknown.
    accounts = spark.createDataFrame([(1, "An")], "user_id bigint, user_name string")
    stocks = spark.createDataFrame([(7, "AAA")], "stock_id bigint, stock_symbol string")
    first = tmp_path / "first"
    first.mkdir()
    files = sorted(folder.iterdir())
    push, hold = str(tmp_path / "push"), str(tmp_path / "hold")
    for part in (files[:3], files[3:]):
        for f in part:
            copy_file(f, first / f.name)
        TS.run_trade_push(stream_of(spark, first), push)
        HS.run_holdings(stream_of(spark, first), accounts, stocks, hold)
    sent = TS.final_pushes(BatchTables(spark, push), T0 + dt.timedelta(days=1)).collect()
    assert len({r.push_start for r in sent}) == len(sent) == BatchTables(spark, push).read("pushes", TS.PUSHES).count() + 1
    assert sorted(s for r in sent for s in r.seqs) == [r[0] for r in rows if r[2]]
    assert all(r.push_start <= rows_by_seq[s][1].replace(tzinfo=None) < r.push_end for rows_by_seq in [{r[0]: r for r in rows}]
               for r in sent for s in r.seqs)
    trades = {r[2]: r for r in reversed(rows) if r[2] and r[3] == "AAA"}.values()
    shares = sum(r[9] for r in trades)
    held = HS.final_holdings(BatchTables(spark, hold)).collect()
    assert [(r.user_id, r.stock_id, r.quantity) for r in held] == [(1, 7, shares)]
    assert float(held[0].mean_price) == pytest.approx(sum(r[8] * r[9] for r in trades) / shares, abs=0.005001)
    reasons = BatchTables(spark, hold).read("unsettled", "trade_id STRING, side STRING, reason STRING").groupBy("reason").count().collect()
    assert {r.reason for r in reasons} == {"unknown_user", "unknown_stock"}


def test_order_persistence_stream_equals_snapshot_across_restart(spark, data_root, tmp_path):
    from tickframe.operators import orders as O
    from tickframe.sources.tables import read_table

    root = f"{data_root}/odd"
    orders = read_table(spark, root, "placed_orders")
    events = read_table(spark, root, "order_events").orderBy("event_seq").collect()
    src = tmp_path / "events"
    src.mkdir()
    size = (len(events) + 3) // 4
    for k in range(4):
        write_file(spark, [tuple(r) for r in events[k * size:(k + 1) * size]], "order_events",
                   src / f"order_events_{k}.parquet")
    first = tmp_path / "first"
    first.mkdir()
    files = sorted(src.iterdir())
    for f in files[:2]:
        copy_file(f, first / f.name)
    out = str(tmp_path / "persist")
    OS.run_order_persistence(read_stream(spark, str(first), "order_events", 1), orders, out)
    for f in files[2:]:
        copy_file(f, first / f.name)
    OS.run_order_persistence(read_stream(spark, str(first), "order_events", 1), orders, out)
    tables = BatchTables(spark, out)
    want = O.order_state(orders, O.history_log(O.counting_events(read_table(spark, root, "order_events"), orders)))
    same(OS.final_orders(tables, orders), want)
    log = tables.read("history", "event_seq BIGINT").select("event_seq")
    assert log.count() == log.distinct().count()


def test_matching_runs_continuously(spark, data_root, tmp_path):
    import time

    from tickframe.streaming import command_streams as CS

    before = {query.id for query in spark.streams.active}
    CS.run_order_matching(read_stream(spark, f"{data_root}/sf0.001", "command_log"), str(tmp_path), processing_time="1 second")
    started = [query for query in spark.streams.active if query.id not in before]
    try:
        until = time.time() + 120
        while time.time() < until and not CS.final_trades(BatchTables(spark, str(tmp_path))).count():
            assert all(query.isActive for query in started)
            time.sleep(1)
        assert len(started) == 2 and CS.final_trades(BatchTables(spark, str(tmp_path))).count() > 0
    finally:
        for query in started:
            query.stop()
