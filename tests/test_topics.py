"""Decoding topic messages into table rows."""

import datetime as dt
import json

from tickframe.sources.topics import OFFSET_BITS, parse_messages

T0 = dt.datetime(2025, 6, 2, 2, 0, tzinfo=dt.timezone.utc)


def test_trade_messages_decode_and_bad_json_gives_null_fields(spark):
    # Made-up trade messages for the test, one of them not valid JSON.
    good = json.dumps({"trade_id": "T1", "stock_symbol": "AAA", "buy_order_id": "b", "sell_order_id": "s",
                       "buy_user_id": "1", "sell_user_id": "2", "matched_price": 10.5, "matched_quantity": 100,
                       "trade_timestamp": "2025-06-02T02:00:01.250000Z"})
    msgs = spark.createDataFrame(
        [(good, 0, 7, T0), ("{not json", 1, 3, T0)],
        "value string, partition int, offset bigint, timestamp timestamp")
    rows = {r["seq"]: r for r in parse_messages(msgs, "trade_tape").collect()}
    ok = rows[7]
    assert ok["trade_id"] == "T1" and ok["matched_price"] == 10.5 and ok["matched_quantity"] == 100
    assert ok["trade_timestamp"].astimezone(dt.timezone.utc) == T0 + dt.timedelta(seconds=1.25)
    bad = rows[(1 << OFFSET_BITS) + 3]
    assert bad["received_at"] is not None
    assert all(bad[c] is None for c in ("trade_id", "stock_symbol", "matched_price", "trade_timestamp"))


def test_event_messages_use_event_seq(spark):
    # Made-up order event message for the test.
    value = json.dumps({"order_id": "o", "status_at_event": "PENDING", "filled_quantity_at_event": 0,
                        "filled_price_avg_at_event": 0.0, "event_timestamp": "2025-06-02 02:00:00",
                        "event_details": "Order received"})
    msgs = spark.createDataFrame([(value, 2, 5, T0)], "value string, partition int, offset bigint, timestamp timestamp")
    row = parse_messages(msgs, "order_events").first()
    assert row["event_seq"] == (2 << OFFSET_BITS) + 5 and row["status_at_event"] == "PENDING"
