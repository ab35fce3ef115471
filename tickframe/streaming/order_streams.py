"""Streaming jobs over order events and login attempts."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from tickframe.functions.time import parse_zoned_time
from tickframe.operators import orders as O
from tickframe.operators.logins import OUTCOME_SCHEMA, START, LockoutRule, with_known
from tickframe.streaming.state import BatchTables, run_batches, use_key_value_store, write_once, written_stream

HISTORY = ("event_seq BIGINT, order_id STRING, status STRING, filled_quantity INT, filled_price_avg DECIMAL(10,2), "
           "event_ts TIMESTAMP, event_details STRING")
ORDER_STATE = ("order_id STRING, user_id BIGINT, stock_symbol STRING, order_type STRING, price DECIMAL(10,2), "
               "quantity INT, filled_quantity INT, filled_price_avg DECIMAL(10,2), remaining_quantity INT, "
               "status STRING, created_timestamp TIMESTAMP, last_updated_timestamp TIMESTAMP")
ORDER_COLUMNS = [c.split()[0] for c in ORDER_STATE.split(", ")]


def run_order_persistence(events: DataFrame, orders: DataFrame, folder: str, processing_time: str | None = None):
    """Store a stream of order events: append each counting event to the history log once, set aside
    those that don't count with a reason, and keep the orders table current.

    Spark's state store holds the first delivery of each event, and what each order's history comes
    to. An order that changes is written as the new row of its id.
    """
    use_key_value_store(events.sparkSession)
    tables = BatchTables(events.sparkSession, folder)
    known = orders.select(F.col("order_id").alias("_known")).distinct()
    reason = (
        F.when(~F.coalesce(F.col("order_id").rlike(O.UUID_PATTERN), F.lit(False)), F.lit("no_uuid_order_id"))
        .when(F.col("event_ts").isNull(), F.lit("unreadable_time"))
        .when(F.col("_known").isNull(), F.lit("unknown_order"))
    )
    judged = events.withColumn("event_ts", parse_zoned_time(F.col("event_timestamp"))).join(
        known, F.col("order_id") == F.col("_known"), "left").withColumn("reason", reason)
    # An event is new when the first batch that brought it is also the last.
    firsts = judged.where(F.col("reason").isNull()).withColumn("batch_time", F.current_timestamp()).groupBy(
        *O.EVENT_CONTENT, "event_ts").agg(
        F.min("event_seq").alias("event_seq"), F.min("batch_time").alias("since"), F.max("batch_time").alias("until"))

    def set_aside(batch: DataFrame, batch_id: int) -> None:
        tables.write(batch, "rejected", batch_id)

    def log(batch: DataFrame, batch_id: int) -> None:
        write_once(O.history_log(batch.where("since = until")), tables.path("history"), batch_id)

    def keep(batch: DataFrame, batch_id: int) -> None:
        tables.write(O.with_changes(orders, batch, "inner").select(*ORDER_COLUMNS), "orders", batch_id)

    refused = judged.where(F.col("reason").isNotNull()).select("event_seq", "order_id", "reason")
    run_batches(refused, set_aside, f"{folder}/rejected_checkpoint", processing_time)
    run_batches(firsts, log, f"{folder}/checkpoint", processing_time, "update")
    history = written_stream(events.sparkSession, tables.path("history"), HISTORY)
    return run_batches(O.last_changes(history), keep, f"{folder}/orders_checkpoint", processing_time, "update")


def final_orders(tables: BatchTables, orders: DataFrame) -> DataFrame:
    current = tables.latest("orders", ORDER_STATE, ["order_id"])
    untouched = orders.join(current.select("order_id"), "order_id", "left_anti").withColumn(
        "remaining_quantity", F.col("quantity") - F.col("filled_quantity"))
    return untouched.select(*ORDER_COLUMNS).unionByName(current.select(*ORDER_COLUMNS))


LOCKOUT_STATE = "count INT, opened BIGINT, blocked BIGINT"


def _lockout_fold(rule: LockoutRule):
    def run(key, pdfs: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(pdfs)).sort_values(["login_time", "attempt_id"], kind="stable")
        current = tuple(state.get) if state.exists else START
        current = (int(current[0]), None if pd.isna(current[1]) else int(current[1]),
                   None if pd.isna(current[2]) else int(current[2]))
        out = []
        for row in pdf.itertuples(index=False):
            if not row.known:
                out.append((row.attempt_id, row.user_email, row.login_time, "not_found", 0))
                continue
            outcome, current = rule.step(current, int(row.t_us), bool(row.password_ok))
            out.append((row.attempt_id, row.user_email, row.login_time, outcome, current[0]))
        # A user without counted failures or a running block is as good as new, and so is an unknown one.
        count, _, blocked = current
        if count or (blocked is not None and int(pdf["t_us"].iloc[-1]) < blocked + rule.block_us):
            state.update(current)
        elif state.exists:
            state.remove()
        yield pd.DataFrame(out, columns=["attempt_id", "user_email", "login_time", "outcome", "failures"])
    return run


def run_login_lockouts(attempts: DataFrame, accounts: DataFrame, folder: str, rule: LockoutRule = LockoutRule(),
                       processing_time: str | None = None):
    """Label login attempts as they arrive, with each user's failure count, window and block in
    Spark's checkpointed state store; append every success to the login log. Only users with counted
    failures or a running block have state there."""
    tables = BatchTables(attempts.sparkSession, folder)
    labelled = (
        with_known(attempts, accounts)
        .select("attempt_id", "user_email", "login_time", F.unix_micros("login_time").alias("t_us"), "password_ok", "known")
        .groupBy("user_email")
        .applyInPandasWithState(_lockout_fold(rule), OUTCOME_SCHEMA, LOCKOUT_STATE, "append", GroupStateTimeout.NoTimeout)
    )
    names = accounts.select(F.col("user_email").alias("_email"), "user_name")

    def handle(batch: DataFrame, batch_id: int) -> None:
        written = tables.write(batch, "outcomes", batch_id)
        successes = written.where(F.col("outcome") == "success").join(names, F.col("user_email") == F.col("_email"))
        tables.write(successes.select("user_email", "user_name", "login_time", F.lit(True).alias("success")),
                     "login_log", batch_id)

    return run_batches(labelled, handle, f"{folder}/checkpoint", processing_time)
