"""Stored-order views: history screens, reference checks, cancels and order state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.functions.time import parse_zoned_time
from tickframe.operators.sequence import SeriesLayout, number_rows

OPEN_STATUSES = ("PENDING", "PARTIALLY_FILLED")
#: Columns in which two deliveries of one order event are equal.
EVENT_CONTENT = ("order_id", "status_at_event", "filled_quantity_at_event", "filled_price_avg_at_event",
                 "event_timestamp", "event_details")
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"


def user_orders(orders: DataFrame, partitions: int | None = None) -> DataFrame:
    """Every user's orders, newest first, ranked per user (ties by order id).

    The rank is a row position numbered by ``number_rows`` rather than a window per user, so
    one account placing a large share of all orders (a market maker) is still spread over
    many tasks.
    """
    layout = SeriesLayout(
        key="user_id",
        order=(F.col("created_timestamp").desc_nulls_last(), F.col("order_id").asc_nulls_last()),
        partitions=partitions,
    )
    cols = ["user_id", "order_id", "stock_symbol", "order_type", "price", "quantity", "filled_quantity",
            "status", "created_timestamp"]
    numbered = number_rows(orders.select(*cols), layout)
    return numbered.select(
        "user_id", (F.col("_rn") + 1).alias("rank"), *cols[1:],
    )


def missing_references(rows: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Rows whose ``column`` value is no ``parent_column`` value (exact match); nulls pass."""
    keys = parent.select(F.col(parent_column).alias("_ref")).distinct()
    return rows.where(F.col(column).isNotNull()).join(keys, F.col(column) == F.col("_ref"), "left_anti")


def reference_report(orders: DataFrame, accounts: DataFrame, instruments: DataFrame,
                     bars: DataFrame, events: DataFrame) -> DataFrame:
    """One row per failed reference check across orders, daily bars and order events."""
    def rows(df, source, key, reason):
        return df.select(F.lit(source).alias("source"), key.alias("row_key"), F.lit(reason).alias("reason"))

    return (
        rows(missing_references(orders, "user_id", accounts, "user_id"), "placed_orders", F.col("order_id"), "unknown_user")
        .unionByName(rows(missing_references(orders, "stock_symbol", instruments, "stock_symbol"),
                          "placed_orders", F.col("order_id"), "unknown_symbol"))
        .unionByName(rows(missing_references(bars, "stock_symbol", instruments, "stock_symbol"), "stored_bars",
                          F.concat_ws("|", F.col("stock_symbol"), F.date_format("date", "yyyy-MM-dd")), "unknown_symbol"))
        .unionByName(rows(missing_references(events, "order_id", orders, "order_id"), "order_events",
                          F.col("event_seq").cast("string"), "unknown_order"))
    )


def admit_cancels(cancels: DataFrame, orders: DataFrame) -> DataFrame:
    """Decide each cancel request against the stored orders.

    cancel_sent for a PENDING or PARTIALLY_FILLED order, not_cancellable for any other status,
    not_found when no stored order has the id; found rows carry the order's symbol, side, price
    and quantity.
    """
    stored = orders.select(
        F.col("order_id").alias("_oid"), "status",
        F.col("stock_symbol").alias("_sym"), F.col("order_type").alias("_side"),
        F.col("price").alias("_price"), F.col("quantity").alias("_qty"),
    )
    j = cancels.join(stored, cancels["order_id"] == F.col("_oid"), "left")
    outcome = (
        F.when(F.col("_oid").isNull(), F.lit("not_found"))
        .when(F.col("status").isin(*OPEN_STATUSES), F.lit("cancel_sent"))
        .otherwise(F.lit("not_cancellable"))
    )
    return j.select(
        "seq", "order_id", outcome.alias("outcome"),
        F.col("_sym").alias("stock_symbol"), F.col("_side").alias("order_type"),
        F.col("_price").alias("price"), F.col("_qty").alias("quantity"),
    )


def counting_events(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Order events that count: a UUID order id of a stored order, a readable ISO time, and
    the first of rows equal except in arrival number and time.

    Copies collapse with an aggregation keyed by the event's content, so a much-redelivered
    event is combined map-side.
    """
    valid = events.where(F.col("order_id").rlike(UUID_PATTERN)).withColumn(
        "event_ts", parse_zoned_time(F.col("event_timestamp"))
    ).where(F.col("event_ts").isNotNull())
    known = valid.join(orders.select(F.col("order_id").alias("_oid")), F.col("order_id") == F.col("_oid"), "left_semi")
    return known.groupBy(*EVENT_CONTENT).agg(
        F.min("event_seq").alias("event_seq"), F.first("event_ts").alias("event_ts")
    )


def history_log(counted: DataFrame) -> DataFrame:
    """The stored form of counting events: fills as decimals, parsed time, details whole."""
    return counted.select(
        "event_seq", "order_id", F.col("status_at_event").alias("status"),
        F.col("filled_quantity_at_event").alias("filled_quantity"),
        F.col("filled_price_avg_at_event").try_cast("decimal(10,2)").alias("filled_price_avg"),
        "event_ts", "event_details",
    )


def last_changes(log: DataFrame) -> DataFrame:
    """What an order's history comes to: ``changed_id`` and its last status, fills and time.

    Events that lack a status, a filled quantity or an average price are not applied. The last
    of the others sets the status and the last update; fills come from the last one that is not
    a cancellation (a cancel changes no fills). These are ``max_by`` aggregations, so an order with
    many events still aggregates map-side, and a stream can keep them as its state.
    """
    fill = F.when(F.col("status") != "CANCELLED", F.col("event_seq"))
    applied = log.dropna(subset=["status", "filled_quantity", "filled_price_avg"])
    return applied.groupBy(F.col("order_id").alias("changed_id")).agg(
        F.max_by("event_ts", "event_seq").alias("_ts"),
        F.max_by("status", "event_seq").alias("_status"),
        F.max_by("filled_quantity", fill).alias("_fq"),
        F.max_by("filled_price_avg", fill).alias("_fp"),
    )


def with_changes(orders: DataFrame, changes: DataFrame, how: str = "left") -> DataFrame:
    """Stored orders with ``last_changes`` applied; remaining = ordered quantity - filled.

    Orders without changes keep their stored values, or are left out with ``how="inner"``.
    """
    j = orders.join(changes, F.col("order_id") == F.col("changed_id"), how)
    filled_q = F.coalesce(F.col("_fq"), F.col("filled_quantity"))
    return j.select(
        "order_id", "user_id", "stock_symbol", "order_type", "price", "quantity",
        filled_q.alias("filled_quantity"),
        F.coalesce(F.col("_fp"), F.col("filled_price_avg")).alias("filled_price_avg"),
        (F.col("quantity") - filled_q).alias("remaining_quantity"),
        F.coalesce(F.col("_status"), F.col("status")).alias("status"),
        "created_timestamp",
        F.coalesce(F.col("_ts"), F.col("last_updated_timestamp")).alias("last_updated_timestamp"),
    )


def order_state(orders: DataFrame, log: DataFrame) -> DataFrame:
    """Every stored order after applying its history in event order."""
    return with_changes(orders, last_changes(log))


def order_details(orders: DataFrame, order_ids: DataFrame) -> DataFrame:
    """What is stored of each order asked for in ``order_ids`` (an ``order_id`` column).

    One row per distinct id: ``invalid_id`` when it is no UUID, ``found`` with the stored order,
    or ``not_found``.
    """
    asked = order_ids.select(F.col("order_id").alias("requested_id")).dropna().distinct()
    valid = F.col("requested_id").rlike(UUID_PATTERN)
    outcome = F.when(~valid, "invalid_id").when(F.col("order_id").isNotNull(), "found").otherwise("not_found")
    stored = ["user_id", "stock_symbol", "order_type", "price", "quantity", "filled_quantity", "filled_price_avg",
              "status", "created_timestamp", "last_updated_timestamp"]
    joined = asked.join(orders, valid & (F.col("requested_id") == F.col("order_id")), "left")
    return joined.select("requested_id", outcome.alias("outcome"), *stored)
