"""Order requests carried end to end: placed, matched, and kept current with their fills.

One stream of commands does what order entry, the matcher and order storage do. Its valid requests
are placed and go to the matcher with the amendments and cancels that arrived; fills and events then
bring the orders that they touch up to date. What has to be remembered is in Spark's state store.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.functions.time import parse_zoned_time
from tickframe.operators import commands as C
from tickframe.operators import matching as M
from tickframe.operators.orders import history_log
from tickframe.streaming.command_streams import keep_accepted, recalled, run_matcher, with_reasons
from tickframe.streaming.state import BatchTables, run_batches, write_once, written_stream
from tickframe.streaming.trade_streams import publish_batch

PLACED = ("order_id STRING, user_id BIGINT, stock_symbol STRING, order_type STRING, price DECIMAL(10,2), "
          "quantity INT, created_timestamp TIMESTAMP")
PLACED_COLUMNS = [c.split()[0] for c in PLACED.split(", ")]
#: ``filled_value`` is the exact sum of price times quantity over all fills.
CURRENT = f"{PLACED}, filled_quantity BIGINT, filled_value DECIMAL(38,6), status STRING, last_updated_timestamp TIMESTAMP"


def new_commands(orders: DataFrame) -> DataFrame:
    """The NEW command of each placed order, in the layout of the command topic."""
    return orders.select(
        "seq", F.col("created_timestamp").alias("received_at"), "order_id", F.col("user_id").cast("string").alias("user_id"),
        "stock_symbol", "order_type", F.col("price").cast("double").alias("price"), "quantity",
        F.date_format("created_timestamp", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("created_timestamp"),
        F.lit("NEW").alias("action_type"),
    )


def current_orders(placed: DataFrame, tagged: DataFrame) -> DataFrame:
    """Placed orders (``PLACED`` columns and ``status``) as the matcher's output leaves them.

    Sums and maxima only, so that streams can keep them as state whatever the order of their rows.
    """
    value = F.col("price").cast("decimal(18,6)") * F.col("quantity").cast("decimal(12,0)")
    fills = F.array(*(F.struct(F.col(f"{side}_order_id").alias("order_id"), "quantity", value.alias("value"))
                      for side in ("buy", "sell")))
    event = F.struct("seq", "sub_no", "status", "ts").alias("event")
    rows = (
        placed.select("order_id", F.struct(*PLACED_COLUMNS[1:], "status").alias("placed"))
        .unionByName(tagged.where("kind = 'trade'").select(F.inline(fills)), allowMissingColumns=True)
        .unionByName(tagged.where("kind = 'event'").select("order_id", event), allowMissingColumns=True)
    )
    return rows.groupBy("order_id").agg(
        F.max("placed").alias("placed"), F.sum("quantity").alias("quantity"), F.sum("value").alias("value"), F.max("event").alias("event"))


def run_order_lifecycle(commands: DataFrame, accounts: DataFrame, instruments: DataFrame, folder: str,
                        processing_time: str | None = None, kafka_servers: str | None = None):
    """Place, match and store the orders of a command stream.

    Requests without an order id, against an order-entry rule, or for an unknown user or symbol
    are set aside in ``rejected``. Trades and events are written in the layouts of their
    topics, and the events also to the order history.
    """
    tables = BatchTables(commands.sparkSession, folder)

    def enter(batch: DataFrame, batch_id: int) -> None:
        known = tables.write(batch, "recalled", batch_id)
        requests = C.order_entry_check(C.new_order_requests(known)).withColumn(
            "reject_reason", F.when(F.col("order_id").isNull(), F.lit("no_order_id")).otherwise(F.col("reject_reason")))
        fresh = requests.where("reject_reason IS NULL AND NOT is_taken")
        placed = write_once(C.place_orders(fresh, accounts, instruments), tables.path("requests"), batch_id)
        reasons = [df.where("reject_reason IS NOT NULL").select("seq", "order_id", "reject_reason") for df in (requests, placed)]
        tables.write(reasons[0].unionByName(reasons[1]), "rejected", batch_id)
        entered = new_commands(placed.where("placed"))
        others = known.where(C.action_of(F.col("action_type")) != "NEW")
        first = {"is_copy": F.lit(False), "is_taken": F.lit(False)}
        keep_accepted(tables, with_reasons(entered.withColumns(first).unionByName(others)), batch_id)
        publish_batch(tables, entered, "stock_symbol", "commands", batch_id, kafka_servers)

    def store(tagged: DataFrame, batch_id: int) -> None:
        trades = tables.write(M.trade_messages(tagged), "trade_tape", batch_id)
        events = tables.write(M.event_messages(tagged), "event_messages", batch_id)
        tables.write(history_log(events.withColumn("event_ts", parse_zoned_time(F.col("event_timestamp")))), "history", batch_id)
        publish_batch(tables, trades, "stock_symbol", "trades", batch_id, kafka_servers)
        publish_batch(tables, events, "order_id", "order_events", batch_id, kafka_servers)

    def keep(batch: DataFrame, batch_id: int) -> None:
        current = batch.where("placed IS NOT NULL").select(
            "order_id", *(f"placed.{c}" for c in PLACED_COLUMNS[1:]),
            F.coalesce("quantity", F.lit(0)).alias("filled_quantity"),
            F.coalesce("value", F.lit(0)).cast("decimal(38,6)").alias("filled_value"),
            F.coalesce("event.status", "placed.status").alias("status"),
            F.coalesce("event.ts", "placed.created_timestamp").alias("last_updated_timestamp"),
        )
        tables.write(current, "orders", batch_id)

    checked = C.order_entry_check(commands)
    enters = (C.action_of(F.col("action_type")) == "NEW") & F.col("valid") & F.col("order_id").isNotNull()
    run_batches(recalled(checked, enters), enter, f"{folder}/checkpoint", processing_time)
    run_matcher(tables, store, processing_time)
    requests = written_stream(tables.spark, tables.path("requests"), f"{PLACED}, status STRING, placed BOOLEAN")
    placed, matched = requests.where("placed"), written_stream(tables.spark, tables.path("matched"), M.MATCH_OUTPUT)
    return run_batches(current_orders(placed, matched), keep, f"{folder}/orders_checkpoint", processing_time, "update")


def final_lifecycle_orders(tables: BatchTables) -> DataFrame:
    """Every placed order as it stands, with its mean fill price in cents, half away from zero."""
    # Whole cents by integer division: a quotient rounded twice could be a cent off.
    cents = F.expr("(200 * filled_value + filled_quantity) div (2 * filled_quantity)")
    mean = F.when(F.col("filled_quantity") > 0, cents * F.lit(Decimal("0.01"))).otherwise(F.lit(0))
    return tables.latest("orders", CURRENT, ["order_id"]).select(
        "order_id", "user_id", "stock_symbol", "order_type", "price", "quantity", "filled_quantity",
        mean.cast("decimal(10,2)").alias("filled_price_avg"), "status", "created_timestamp", "last_updated_timestamp",
    )
