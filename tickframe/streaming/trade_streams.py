"""Streaming jobs over the trade topic: candles, volume and price alerts, indicators, relay.

Each job is two streams. The first keeps a trade's first delivery (smallest ``seq``) and drops
undecodable messages and copies; it writes what is new to the ``trades`` folder. The second reads
that folder and keeps the job's own state: totals, candles, last prices or whole series. All of this
is keyed state in Spark's state store, of which a batch reads the keys that it touches. Handlers of
batches only write results, each under its batch's number, so that a batch that runs again repeats
nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickframe.functions.time import shift_seconds, tumble_start
from tickframe.operators.sequence import SeriesLayout, own_rows, running_max_before
from tickframe.plans.indicator_jobs import FEED_COLUMNS, indicator_frame
from tickframe.sources.sinks import as_messages, publish_json
from tickframe.streaming.indicator_state import NO_TIME, OUTPUT, PART_ROWS, IndicatorSeries
from tickframe.streaming.state import BatchTables, run_batches, use_key_value_store, write_once, written_stream

TRADES = ("trade_id STRING, seq BIGINT, received_at TIMESTAMP, stock_symbol STRING, matched_price DOUBLE, "
          "matched_quantity INT, trade_timestamp TIMESTAMP, late BOOLEAN")
CANDLES = ("stock_symbol STRING, window_start TIMESTAMP, window_end TIMESTAMP, open DOUBLE, high DOUBLE, "
           "low DOUBLE, close DOUBLE, volume BIGINT")
ALERTS = "stock_symbol STRING, seq BIGINT, trade_timestamp TIMESTAMP, prev_price DOUBLE, current_price DOUBLE, change_pct DOUBLE"
VOLUMES = "stock_symbol STRING, window_start TIMESTAMP, window_end TIMESTAMP, total_volume BIGINT"
WINDOW = ["stock_symbol", "window_start"]


def publish_batch(tables: BatchTables, df: DataFrame, key: str, topic: str, batch_id: int,
                  kafka_servers: str | None = None) -> None:
    """Publish a batch's rows as JSON keyed by ``key``; a re-run batch rewrites the same file.

    With ``kafka_servers`` they also go to that broker's topic, where a re-run batch repeats them.
    """
    tables.write(as_messages(df, key), f"published/{topic}", batch_id)
    if kafka_servers:
        publish_json(df, key, topic, kafka_servers)


def distinct_trades(trades: DataFrame, folder: str, processing_time: str | None = None,
                    mark: Callable[[DataFrame, int], DataFrame] | None = None, columns: str = TRADES) -> DataFrame:
    """The first delivery of every trade, as a stream of its own.

    The state holds each trade's first delivery and the times of the first and last batch that
    brought it: a trade is new when these are the same. ``mark`` may set ``late`` on a batch's new
    trades before they are written. ``columns`` are those of the new stream.
    """
    use_key_value_store(trades.sparkSession)
    kept = [c.split()[0] for c in columns.split(", ") if c.split()[0] not in ("trade_id", "late")]
    timed = trades.where(F.col("trade_id").isNotNull()).withColumn("batch_time", F.current_timestamp())
    firsts = timed.groupBy("trade_id").agg(
        F.min(F.struct(*kept)).alias("first"), F.min("batch_time").alias("since"), F.max("batch_time").alias("until"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = batch.where("since = until").select("trade_id", "first.*", F.lit(False).alias("late"))
        write_once(mark(new, batch_id) if mark else new, f"{folder}/trades", batch_id)

    run_batches(firsts, handle, f"{folder}/checkpoint", processing_time, "update")
    return written_stream(trades.sparkSession, f"{folder}/trades", columns)


def _run(found: DataFrame, handle: Callable[[DataFrame, int], None], folder: str, processing_time: str | None,
         mode: str = "update"):
    return run_batches(found, handle, f"{folder}/results_checkpoint", processing_time, mode)


def late_marker(tables: BatchTables, width_seconds: int, lateness_seconds: int) -> Callable[[DataFrame, int], DataFrame]:
    """Mark trades as late whose window ends at or before ``W - lateness``, W being the latest trade
    time among trades that arrived before them, and count them per batch."""

    def mark(new: DataFrame, batch_id: int) -> DataFrame:
        latest = tables.read("watermark", "w TIMESTAMP").where(F.col("batch_id") == batch_id - 1).agg(F.max("w")).first()[0]
        latest = F.lit(latest).cast("timestamp")
        arrival = SeriesLayout(key="_stream", order=("seq",), halo_rows=0)
        before = running_max_before(new.withColumn("_stream", F.lit(0)), "trade_timestamp", arrival).drop("_stream")
        end = shift_seconds(tumble_start(F.col("trade_timestamp"), width_seconds), width_seconds)
        limit = shift_seconds(F.greatest("_max_before", latest), -lateness_seconds)
        marked = tables.write(before.withColumn("late", F.coalesce(end <= limit, F.lit(False))).drop("_max_before"), "marked", batch_id)
        tables.write(marked.agg(F.count_if("late").alias("dropped")), "dropped", batch_id)
        tables.write(marked.agg(F.greatest(F.max("trade_timestamp"), latest).alias("w")), "watermark", batch_id)
        return marked

    return mark


def run_candle_stream(trades: DataFrame, folder: str, width_seconds: int = 60, lateness_seconds: int = 10,
                      processing_time: str | None = None):
    """Live candles over a trade stream; candles are upserted by (symbol, window) and each
    change is published keyed by symbol. Late trades are dropped."""
    tables = BatchTables(trades.sparkSession, folder)
    new = distinct_trades(trades, folder, processing_time, late_marker(tables, width_seconds, lateness_seconds))
    priced = F.when(F.col("matched_price").isNotNull(), F.struct("trade_timestamp", "matched_price"))
    found = (
        new.where("trade_timestamp IS NOT NULL AND NOT late")
        .groupBy("stock_symbol", tumble_start(F.col("trade_timestamp"), width_seconds).alias("window_start"))
        .agg(F.min(priced).alias("first"), F.max(priced).alias("last"), F.max("matched_price").alias("high"),
             F.min("matched_price").alias("low"), F.sum("matched_quantity").alias("volume"))
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        end = shift_seconds(F.col("window_start"), width_seconds).alias("window_end")
        changed = batch.select(*WINDOW, end, F.col("first.matched_price").alias("open"), "high", "low",
                               F.col("last.matched_price").alias("close"), "volume")
        publish_batch(tables, tables.write(changed, "candles", batch_id), "stock_symbol", "candles", batch_id)

    return _run(found, handle, folder, processing_time)


def final_candles(tables: BatchTables) -> DataFrame:
    return tables.latest("candles", CANDLES, WINDOW).select(*(c.split()[0] for c in CANDLES.split(", ")))


def run_volume_alert_stream(trades: DataFrame, folder: str, threshold: int = 1000, processing_time: str | None = None):
    """Per symbol and minute volume totals; every total above ``threshold`` that changes is
    upserted into the alert log and published. Late trades still count: the alerts have no
    lateness limit."""
    tables = BatchTables(trades.sparkSession, folder)
    found = (
        distinct_trades(trades, folder, processing_time).where("trade_timestamp IS NOT NULL")
        .groupBy("stock_symbol", tumble_start(F.col("trade_timestamp"), 60).alias("window_start"))
        .agg(F.sum("matched_quantity").alias("total_volume"))
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        above = batch.where(F.col("total_volume") > threshold).select(
            *WINDOW, shift_seconds(F.col("window_start"), 60).alias("window_end"), "total_volume")
        publish_batch(tables, tables.write(above, "alerts", batch_id), "stock_symbol", "volume_alerts", batch_id)

    return _run(found, handle, folder, processing_time)


def final_volume_alerts(tables: BatchTables) -> DataFrame:
    return tables.latest("alerts", VOLUMES, WINDOW)


def _price_moves(threshold_pct: float):
    def run(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(pdfs)).sort_values("seq", ignore_index=True)
        before = state.get[0] if state.exists else None
        price = pdf["matched_price"].astype("float64")
        previous = price.shift(1)
        previous.iloc[0] = before
        pct = (price - previous) / previous.where(previous != 0) * 100.0
        last = price.iloc[-1]
        state.update((None if pd.isna(last) else float(last),))
        found = pd.DataFrame({"stock_symbol": key[0], "seq": pdf["seq"], "trade_timestamp": pdf["trade_timestamp"],
                              "prev_price": previous, "current_price": price, "change_pct": pct})
        yield found[pct.abs() > threshold_pct]

    return run


def run_price_alert_stream(trades: DataFrame, folder: str, threshold_pct: float = 1.0, processing_time: str | None = None):
    """Price-move alerts, with each symbol's last price kept across batches and restarts.

    The first trade never alerts, and a previous price of 0 or none gives no alert.
    """
    tables = BatchTables(trades.sparkSession, folder)
    found = distinct_trades(trades, folder, processing_time).groupBy("stock_symbol").applyInPandasWithState(
        _price_moves(threshold_pct), ALERTS, "price DOUBLE", "append", GroupStateTimeout.NoTimeout)

    def handle(batch: DataFrame, batch_id: int) -> None:
        publish_batch(tables, tables.write(batch, "alerts", batch_id), "stock_symbol", "price_alerts", batch_id)

    return _run(found, handle, folder, processing_time, "append")


def final_price_alerts(tables: BatchTables) -> DataFrame:
    return tables.read("alerts", ALERTS).drop("batch_id")


def run_indicator_stream(trades: DataFrame, folder: str, processing_time: str | None = None, scope: str = "continuous",
                         part_rows: int = PART_ROWS):
    """Indicators and the signal for every trade with state carried across batches.

    A late trade takes its place in its symbol's series, and the rows after it are computed again
    from the nearest checkpoint before it; there is one every ``part_rows`` trades. Rows are upserted
    by ``seq`` into the indicator log and published. A batch's new trades of one symbol are taken by
    one task, so limit the files of a batch where much is read at once.

    ``scope="batch"`` instead computes each micro-batch's trades on their own, restarting every
    indicator per batch, as dashboards that only chart the latest batch do.
    """
    if scope not in ("continuous", "batch"):
        raise ValueError("scope is 'continuous' or 'batch'")
    tables = BatchTables(trades.sparkSession, folder)

    def handle(batch: DataFrame, batch_id: int) -> None:
        publish_batch(tables, tables.write(batch, "rows", batch_id), "stock_symbol", "indicators", batch_id)

    if scope == "batch":

        def alone(new: DataFrame, batch_id: int) -> DataFrame:
            handle(own_rows(indicator_frame(new)).select(*FEED_COLUMNS), batch_id)
            return new

        return distinct_trades(trades, folder, processing_time, alone)
    found = distinct_trades(trades, folder, processing_time).select(
        "stock_symbol", "seq", F.coalesce(F.unix_micros("trade_timestamp"), F.lit(NO_TIME)).alias("t"),
        F.col("matched_price").alias("price"), F.col("matched_quantity").alias("quantity"),
    ).groupBy("stock_symbol").transformWithStateInPandas(IndicatorSeries(part_rows), OUTPUT, "Update", "None")
    return _run(found, handle, folder, processing_time)


def final_indicator_rows(tables: BatchTables) -> DataFrame:
    return tables.latest("rows", OUTPUT, ["seq"]).select(*FEED_COLUMNS)


def relay_batches(trades: DataFrame, seconds: int = 5) -> DataFrame:
    """Which push each trade goes out in: pushes gather trades by arrival time every
    ``seconds`` seconds, in arrival order within a push."""
    start = tumble_start(F.col("received_at"), seconds)
    return trades.select(
        start.alias("push_start"), shift_seconds(start, seconds).alias("push_end"), "seq", "trade_id",
        "stock_symbol", "buy_order_id", "sell_order_id", F.col("matched_price").alias("price"),
        F.col("matched_quantity").alias("quantity"), "trade_timestamp",
    )


PUSHES = "push_start TIMESTAMP, push_end TIMESTAMP, trades BIGINT, seqs ARRAY<BIGINT>, message STRING"


def run_trade_push(trades: DataFrame, folder: str, seconds: int = 5, processing_time: str | None = None):
    """Send clients one message for every ``seconds`` seconds in which trades arrived.

    A message is a JSON array of whole trades in ``seq`` order, copies included; undecodable rows are
    left out. Spark's state store gathers each interval's trades. As trades come in order of arrival,
    an interval is over when a trade of a later one is there: the newest interval is held until then,
    or until ``push_overdue`` finds its time over.
    """
    tables = BatchTables(trades.sparkSession, folder)
    start = tumble_start(F.col("received_at"), seconds).alias("push_start")
    found = trades.where(F.col("trade_id").isNotNull()).groupBy(start).agg(F.collect_list(F.struct(*trades.columns)).alias("rows"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = F.array_sort("rows")  # seq comes first
        changed = batch.select("push_start", shift_seconds(F.col("push_start"), seconds).alias("push_end"),
                               F.size("rows").cast("bigint").alias("trades"), rows.seq.alias("seqs"), F.to_json(rows).alias("message"))
        held = tables.read("held", PUSHES).where(F.col("batch_id") == batch_id - 1).drop("batch_id")
        changed = tables.write(changed, "changed", batch_id)
        # An interval that goes on in this batch comes whole from the state, in place of what was held.
        known = changed.unionByName(held.join(changed, "push_start", "left_anti"))
        newest = known.agg(F.max("push_start")).first()[0]
        sent = tables.write(known.where(F.col("push_start") < F.lit(newest)), "pushes", batch_id)
        tables.write(sent.select("message"), "published/trade_pushes", batch_id)
        tables.write(known.where(F.col("push_start") == F.lit(newest)), "held", batch_id)

    return run_batches(found, handle, f"{folder}/checkpoint", processing_time, "update")


def push_overdue(tables: BatchTables, now: dt.datetime) -> DataFrame:
    """The held message, if its interval was over at ``now``: no trade can arrive in it any more."""
    held = tables.read("held", PUSHES)
    last = held.agg(F.max("batch_id").alias("batch_id"))
    return held.join(last, "batch_id").where(F.col("push_end") <= F.lit(now))


def final_pushes(tables: BatchTables, now: dt.datetime) -> DataFrame:
    """All messages due by ``now``.

    Should a trade come with an earlier arrival time than those before it, its interval was sent
    again with it, and the later message counts.
    """
    sent = tables.read("pushes", PUSHES).unionByName(push_overdue(tables, now))
    return sent.groupBy("push_start").agg(F.max_by(F.struct("push_end", "trades", "seqs"), "batch_id").alias("m")).select(
        "push_start", "m.*")
