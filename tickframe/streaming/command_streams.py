"""The order matcher on the command stream, with order ids and resting books as checkpointed state.

Two streams do the work. The first knows, for each order id, which commands have come before, and
passes on the commands that count. The second applies them to the book of their symbol. Both keep
what they know in Spark's state store, of which a batch reads the groups of order ids and the symbols
that it touches.
A batch's new commands of one symbol are taken by one task, as matching is sequential, so limit the
files of a batch where much is read at once.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import astuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickframe.operators import matching as M
from tickframe.operators.commands import action_of, normalize_commands
from tickframe.streaming.state import BatchTables, run_batches, use_key_value_store, write_once, written_stream
from tickframe.streaming.trade_streams import publish_batch

COMMANDS = ("seq BIGINT, received_at TIMESTAMP, order_id STRING, user_id STRING, stock_symbol STRING, order_type STRING, "
            "price DOUBLE, quantity INT, created_timestamp STRING, action_type STRING")
RECALLED = f"{COMMANDS}, is_copy BOOLEAN, is_taken BOOLEAN"
ACCEPTED = ("seq BIGINT, received_at TIMESTAMP, order_id STRING, user_id STRING, symbol STRING, side STRING, price DOUBLE, "
            "quantity INT, action STRING")
TRADE_STATE = ("trade_id STRING, stock_symbol STRING, buy_order_id STRING, sell_order_id STRING, buy_user_id STRING, "
               "sell_user_id STRING, price DOUBLE, quantity BIGINT, trade_ts TIMESTAMP, seq BIGINT, fill_no INT")
#: Groups of order ids. A stream that goes on from a checkpoint needs the number that it began with.
BUCKETS = 4096
#: Outputs of the matcher that a task gathers before it hands them on.
OUTPUT_ROWS = 20_000


def names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def _recall(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    rows = pd.concat(list(pdfs)).sort_values("seq")
    known, taken = (np.frombuffer(bytes(x), np.int64) for x in (state.get if state.exists else (b"", b"")))
    order, content, enters = rows["order"], rows["content"], rows["enters"].astype(bool)
    is_copy = content.duplicated() | np.isin(content, known)
    is_taken = (enters.groupby(order).cumsum() > enters) | np.isin(order, taken)
    state.update((np.union1d(known, content).tobytes(), np.union1d(taken, order[enters]).tobytes()))
    yield rows[names(COMMANDS)].assign(is_copy=is_copy, is_taken=is_taken)


def recalled(commands: DataFrame, enters: Column) -> DataFrame:
    """A command stream with what came before each command.

    ``is_copy``: an equal one, but for its number and arrival time. ``is_taken``: one with the same
    order id for which ``enters`` holds. Commands without an id share one. Order ids are dealt into
    ``BUCKETS``, as handing each to Python on its own costs far more than its work. For each bucket the
    state holds 64-bit hashes of every different command and of the ids taken.
    """
    use_key_value_store(commands.sparkSession)
    # Nulls leave a hash as it is; their places are hashed too.
    content = F.xxhash64(*M.CONTENT, *(F.col(c).isNull() for c in M.CONTENT))
    order = F.xxhash64("order_id", F.col("order_id").isNull())
    # Another hash than that of the ids, so that few ids of a bucket could ever be taken for each other.
    bucket = F.pmod(F.hash("order_id"), F.lit(BUCKETS))
    marked = commands.select(
        *names(COMMANDS), bucket.alias("bucket"), order.alias("order"), content.alias("content"),
        F.coalesce(enters, F.lit(False)).alias("enters"))
    return marked.groupBy("bucket").applyInPandasWithState(
        _recall, RECALLED, "contents BINARY, taken BINARY", "append", GroupStateTimeout.NoTimeout)


def with_reasons(commands: DataFrame) -> DataFrame:
    """Recalled commands in their clean form, with the ``reason`` why the matcher ignores them, if any."""
    clean = normalize_commands(commands, keep=("is_copy", "is_taken"))
    return clean.withColumn("reason", M.ignore_reason(F.col("is_copy"), F.col("is_taken")))


def keep_accepted(tables: BatchTables, reasons: DataFrame, batch_id: int) -> None:
    """Set ignored commands aside, and pass the others on to the matcher."""
    tables.write(reasons.where("reason IS NOT NULL").select("seq", "order_id", "action", "reason"), "ignored", batch_id)
    write_once(reasons.where("reason IS NULL").select(*names(ACCEPTED)), tables.path("accepted"), batch_id)


def _book(symbol: str | None, saved: bytes | None) -> M.MatchingBook:
    book = M.MatchingBook(None if pd.isna(symbol) else symbol)
    for order in pickle.loads(bytes(saved)) if saved else []:
        book.rest(M.RestingOrder(*order))
    return book


def _match(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    book, out = _book(key[0], state.get[0] if state.exists else None), []
    for command in pd.concat(list(pdfs)).sort_values("seq").itertuples(index=False):
        book.apply(command, out)
        if len(out) >= OUTPUT_ROWS:
            yield M.output_frame(out)
            out = []
    if book.orders:
        state.update((pickle.dumps([astuple(order) for order in book.orders.values()]),))
    elif state.exists:
        state.remove()
    if out:
        yield M.output_frame(out)


def run_matcher(tables: BatchTables, then: Callable[[DataFrame, int], None], processing_time: str | None = None):
    """Match the accepted commands as they come; ``then`` gets the tagged output of each batch, as written."""
    accepted = written_stream(tables.spark, tables.path("accepted"), ACCEPTED)
    found = accepted.groupBy("symbol").applyInPandasWithState(
        _match, M.MATCH_OUTPUT, "orders BINARY", "append", GroupStateTimeout.NoTimeout)

    def handle(batch: DataFrame, batch_id: int) -> None:
        then(write_once(M.with_trade_ids(batch), tables.path("matched"), batch_id), batch_id)

    return run_batches(found, handle, tables.path("matcher_checkpoint"), processing_time)


def run_order_matching(commands: DataFrame, folder: str, processing_time: str | None = None,
                       kafka_servers: str | None = None):
    """Match a command stream; write trades, order events and ignored commands, and publish trades by symbol."""
    tables = BatchTables(commands.sparkSession, folder)

    def accept(batch: DataFrame, batch_id: int) -> None:
        keep_accepted(tables, with_reasons(tables.write(batch, "recalled", batch_id)), batch_id)

    def store(tagged: DataFrame, batch_id: int) -> None:
        trades = tables.write(M.trades_of(tagged), "trades", batch_id)
        tables.write(M.events_of(tagged), "order_events", batch_id)
        publish_batch(tables, trades, "stock_symbol", "trades", batch_id, kafka_servers)

    run_batches(recalled(commands, action_of(F.col("action_type")) == "NEW"), accept, f"{folder}/checkpoint", processing_time)
    return run_matcher(tables, store, processing_time)


def final_trades(tables: BatchTables) -> DataFrame:
    return tables.read("trades", TRADE_STATE).drop("batch_id")


def _resting(pdfs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in pdfs:
        for symbol, orders in pdf.itertuples(index=False):
            rows = _book(symbol, orders).resting_rows()
            if rows:
                yield M.output_frame(rows)


def resting_book(spark: SparkSession, folder: str) -> DataFrame:
    """The orders that rest now, with their priority, as the matcher's state has them."""
    state = spark.read.format("statestore").load(f"{folder}/matcher_checkpoint")
    return M.book_of(state.select("key.symbol", "value.groupState.orders").mapInPandas(_resting, M.MATCH_OUTPUT))
