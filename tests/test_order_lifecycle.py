"""Orders from entry to their last fill: two orders that trade, and batches against one run."""

import datetime as dt
from decimal import Decimal

from test_streams import same, write_file
from tickframe.plans.stream_jobs import order_lifecycle_job
from tickframe.sources.tables import read_stream
from tickframe.streaming import command_streams as CS
from tickframe.streaming import lifecycle_streams as LS
from tickframe.streaming.state import BatchTables

T0 = dt.datetime(2025, 6, 2, 2, 0, tzinfo=dt.timezone.utc)


def command(seq, order_id, side="BUY", price=10.0, quantity=100, action="NEW", user="1", symbol="AAA"):
    """A command that is made up for the test."""
    return (seq, T0 + dt.timedelta(seconds=seq), order_id, user, symbol, side, price, quantity, None, action)


def run(spark, folder, out, batches):
    """Run the job over ``batches``, one file each; returns its tables."""
    folder.mkdir()
    for i, rows in enumerate(batches):
        write_file(spark, rows, "command_log", folder / f"command_log_{i:03d}.parquet")
    accounts = spark.createDataFrame([(1,), (2,)], "user_id BIGINT")
    instruments = spark.createDataFrame([("AAA",), ("BBB",)], "stock_symbol STRING")
    LS.run_order_lifecycle(read_stream(spark, str(folder), "command_log", files_per_batch=1), accounts, instruments, str(out))
    return BatchTables(spark, str(out))


def test_two_orders_trade(spark, tmp_path):
    rows = [command(1, "a", price=145.67), command(2, "b", "SELL", 140.0, user="2")]
    tables = run(spark, tmp_path / "in", tmp_path / "out", [rows])
    found = {r.order_id: r for r in LS.final_lifecycle_orders(tables).collect()}
    assert {k: (r.status, r.filled_quantity, r.filled_price_avg) for k, r in found.items()} == {
        "a": ("FILLED", 100, Decimal("145.67")), "b": ("FILLED", 100, Decimal("145.67"))}
    events = spark.read.parquet(tables.path("event_messages"))
    assert {(r.order_id, r.event_details) for r in events.where("status_at_event = 'FILLED'").collect()} == {
        ("a", "Matched 100 shares with b"), ("b", "Matched 100 shares with a")}
    history = spark.read.parquet(tables.path("history"))
    assert {r.event_ts for r in history.join(events, "event_seq").where("event_ts = received_at").collect()} == {
        r.event_ts for r in history.collect()}


def test_batches_change_nothing(spark, tmp_path):
    rows = [
        command(1, "a", "SELL", 10.01, 1), command(2, "b", "SELL", 10.02, 1), command(3, "c", "BUY", 11.0, 5),
        command(4, "c", "BUY", 12.0, 9), command(5, None), command(6, "d", user="77"), command(7, "e", symbol="ZZZ"),
        command(8, "f", price=0.0), command(9, "c", "BUY", None, 7, "UPDATE"), command(10, "g", "SELL", 9.0, 3),
        command(11, "h", "SELL", 9.5, 2, symbol="BBB"), command(12, "h", None, None, None, "CANCEL", symbol="BBB"),
        command(13, "a", "SELL", 10.01, 1), command(14, "i", "SELL", 11.0, 3),
    ]
    whole = run(spark, tmp_path / "one", tmp_path / "out1", [rows])
    cut = run(spark, tmp_path / "many", tmp_path / "out2", [rows[i:i + 3] for i in range(0, len(rows), 3)])
    one, many = LS.final_lifecycle_orders(whole), LS.final_lifecycle_orders(cut)
    same(one, many)
    found = {r.order_id: (r.status, r.filled_quantity, r.filled_price_avg) for r in many.collect()}
    # 1 at 10.01, 1 at 10.02 and 6 at 11.00 cost 86.03; the mean of 10.75375 is 10.75.
    assert found["c"] == ("PARTIALLY_FILLED", 8, Decimal("10.75"))
    assert found["h"] == ("CANCELLED", 0, Decimal("0.00"))
    assert set(found) == {"a", "b", "c", "g", "h", "i"}
    refused = {r.seq: r.reject_reason for r in spark.read.parquet(cut.path("rejected")).collect()}
    assert refused == {5: "no_order_id", 6: "unknown_user", 7: "unknown_symbol", 8: "bad_price"}


def test_order_ids_are_remembered_in_few_groups(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(CS, "BUCKETS", 2)
    rows = [command(i + 1, f"o{i % 12}", price=10.0 + i) for i in range(24)]
    tables = run(spark, tmp_path / "in", tmp_path / "out", [rows[:9], rows[9:]])
    assert spark.read.format("statestore").load(f"{tmp_path}/out/checkpoint").count() == 2
    assert {(r.order_id, r.price) for r in LS.final_lifecycle_orders(tables).collect()} == {(f"o{i}", 10 + i) for i in range(12)}


def test_bought_equals_sold(spark, data_root):
    orders = order_lifecycle_job(spark, f"{data_root}/sf0.001").collect()
    totals = {}
    for r in orders:
        sides = totals.setdefault(r.stock_symbol, {"BUY": 0, "SELL": 0})
        sides[r.order_type] += r.filled_quantity
    assert any(s["BUY"] for s in totals.values())
    assert all(s["BUY"] == s["SELL"] for s in totals.values())
