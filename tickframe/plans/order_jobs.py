"""Order entry, cancels, order history and order state over the stored orders and events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators import commands as C
from tickframe.operators import orders as O
from tickframe.operators.instruments import list_instruments, search_instruments
from tickframe.session import new_folder, use_utc
from tickframe.sources.sinks import publish_json, write_table
from tickframe.sources.tables import read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, name)


def instrument_list(spark: SparkSession, root: str) -> DataFrame:
    """All listed instruments, symbol and name, ranked by name."""
    return list_instruments(_t(spark, root, "instruments"))


SEARCH_TEXT = "CÁT"


def instrument_search(spark: SparkSession, root: str, q: str = SEARCH_TEXT) -> DataFrame:
    """Case-insensitive substring search over symbols and names, ranked by name."""
    return search_instruments(_t(spark, root, "instruments"), q)


def user_order_history(spark: SparkSession, root: str) -> DataFrame:
    """Every user's orders, newest first, with a per-user rank."""
    return O.user_orders(_t(spark, root, "placed_orders"))


def order_reference_check(spark: SparkSession, root: str) -> DataFrame:
    """Rows referencing a user, symbol or order that does not exist."""
    return O.reference_report(
        _t(spark, root, "placed_orders"), _t(spark, root, "accounts"), _t(spark, root, "instruments"),
        _t(spark, root, "stored_bars"), _t(spark, root, "order_events"),
    )


def normalize_commands(spark: SparkSession, root: str) -> DataFrame:
    """Raw order commands, normalized."""
    return C.normalize_commands(_t(spark, root, "command_log"))


def validate_order_requests(spark: SparkSession, root: str) -> DataFrame:
    """Each new-order request with the first order-entry rule it breaks."""
    checked = C.order_entry_check(C.new_order_requests(_t(spark, root, "command_log")))
    return checked.select("seq", "order_id", "valid", "reject_reason")


def order_placement(spark: SparkSession, root: str) -> DataFrame:
    """Valid requests placed as PENDING orders, or rejected for an unknown user or symbol."""
    checked = C.order_entry_check(C.new_order_requests(_t(spark, root, "command_log")))
    return C.place_orders(checked.where("valid"), _t(spark, root, "accounts"), _t(spark, root, "instruments"))


def order_placement_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Place valid requests: store the orders, publish one NEW command per placed order keyed
    by symbol, and keep the rejected requests with their reason."""
    out = out or new_folder(spark, "order_placement")
    placed = order_placement(spark, root)
    written = spark.read.parquet(write_table(placed, f"{out}/requests"))
    orders = written.where("placed").drop("placed", "reject_reason")
    write_table(orders, f"{out}/orders")
    new_commands = orders.select(
        "order_id", F.col("user_id").cast("string").alias("user_id"), "stock_symbol", "order_type",
        F.col("price").cast("double").alias("price"), "quantity",
        F.date_format("created_timestamp", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("created_timestamp"),
        F.lit("NEW").alias("action_type"),
    )
    publish_json(new_commands, "stock_symbol", f"{out}/commands")
    return written


def admit_cancels(spark: SparkSession, root: str) -> DataFrame:
    """Each cancel request decided against the stored orders."""
    cmds = _t(spark, root, "command_log")
    cancels = cmds.where(C.action_of(F.col("action_type")) == "CANCEL").select("seq", "order_id")
    return O.admit_cancels(cancels, _t(spark, root, "placed_orders"))


def admit_cancels_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Decide cancel requests and publish a CANCEL command, keyed by symbol, for each one sent."""
    out = out or new_folder(spark, "admit_cancels")
    decided = spark.read.parquet(write_table(admit_cancels(spark, root), f"{out}/decisions"))
    sent = decided.where(F.col("outcome") == "cancel_sent").select(
        "order_id", "stock_symbol", "order_type", F.col("price").cast("double").alias("price"), "quantity",
        F.lit("CANCEL").alias("action_type"),
    )
    publish_json(sent, "stock_symbol", f"{out}/commands")
    return decided


def order_history_log(spark: SparkSession, root: str) -> DataFrame:
    """The valid events of known orders, parsed and stored once each."""
    counted = O.counting_events(_t(spark, root, "order_events"), _t(spark, root, "placed_orders"))
    return O.history_log(counted)


def order_state_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Every stored order after applying its counting events."""
    orders = _t(spark, root, "placed_orders")
    log = O.history_log(O.counting_events(_t(spark, root, "order_events"), orders))
    return O.order_state(orders, log)


# Orders ranked per user, newest first.
USER_ORDER_HISTORY_SQL = """
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY created_timestamp DESC, order_id) AS rank,
       order_id, stock_symbol, order_type, price, quantity, filled_quantity, status, created_timestamp
FROM placed_orders
"""

# Instruments ranked by name in code-point order.
INSTRUMENT_LIST_SQL = """
SELECT row_number() OVER (ORDER BY stock_name COLLATE "C", stock_symbol COLLATE "C") AS rank, stock_symbol, stock_name
FROM instruments
"""

# Instruments matching the search text, ranked by name in code-point order.
INSTRUMENT_SEARCH_SQL = f"""
SELECT row_number() OVER (ORDER BY stock_name COLLATE "C", stock_symbol COLLATE "C") AS rank, stock_symbol, stock_name
FROM instruments
WHERE contains(lower(stock_symbol), lower('{SEARCH_TEXT}')) OR contains(lower(stock_name), lower('{SEARCH_TEXT}'))
"""

# Cancel requests against the stored orders.
ADMIT_CANCELS_SQL = """
SELECT c.seq, c.order_id,
       CASE WHEN o.order_id IS NULL THEN 'not_found'
            WHEN o.status IN ('PENDING', 'PARTIALLY_FILLED') THEN 'cancel_sent' ELSE 'not_cancellable' END AS outcome,
       o.stock_symbol, o.order_type, o.price, o.quantity
FROM command_log c LEFT JOIN placed_orders o ON o.order_id = c.order_id
WHERE upper(regexp_replace(c.action_type, '^\\s+|\\s+$', '', 'g')) = 'CANCEL'
"""

# Failed reference checks across orders, daily bars and events.
ORDER_REFERENCE_CHECK_SQL = """
SELECT 'placed_orders' AS source, order_id AS row_key, 'unknown_user' AS reason FROM placed_orders
WHERE user_id NOT IN (SELECT user_id FROM accounts)
UNION ALL
SELECT 'placed_orders', order_id, 'unknown_symbol' FROM placed_orders
WHERE stock_symbol NOT IN (SELECT stock_symbol FROM instruments)
UNION ALL
SELECT 'stored_bars', stock_symbol || '|' || strftime(date, '%Y-%m-%d'), 'unknown_symbol' FROM stored_bars
WHERE stock_symbol NOT IN (SELECT stock_symbol FROM instruments)
UNION ALL
SELECT 'order_events', CAST(event_seq AS VARCHAR), 'unknown_order' FROM order_events
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM placed_orders)
"""

# New-order requests with the first rule they break.
VALIDATE_ORDER_REQUESTS_SQL = """
WITH r AS (
  SELECT seq, order_id,
    CASE WHEN NOT coalesce(regexp_full_match(user_id, '-?[0-9]+'), false) THEN 'bad_user'
         WHEN order_type IS NULL OR order_type NOT IN ('BUY', 'SELL') THEN 'bad_side'
         WHEN stock_symbol IS NULL OR length(stock_symbol) NOT BETWEEN 1 AND 10 THEN 'bad_symbol'
         WHEN price IS NULL OR price <= 0 OR price >= 100000000
              OR abs(price - round_even(price * 100, 0) / 100) > 1e-9 THEN 'bad_price'
         WHEN quantity IS NULL OR quantity < 0 THEN 'bad_quantity' END AS reject_reason
  FROM command_log
  WHERE coalesce(upper(regexp_replace(action_type, '^\\s+|\\s+$', '', 'g')), '') IN ('NEW', '')
)
SELECT seq, order_id, reject_reason IS NULL AS valid, reject_reason FROM r
"""

_COUNTING_EVENTS = """
WITH counted AS (
  SELECT * FROM order_events
  WHERE regexp_full_match(order_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
    AND regexp_full_match(event_timestamp,
          '\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,9})?(Z|[+-]\\d{2}(:?\\d{2})?)?')
    AND TRY_CAST(event_timestamp AS TIMESTAMPTZ) IS NOT NULL
    AND order_id IN (SELECT order_id FROM placed_orders)
  QUALIFY row_number() OVER (
    PARTITION BY order_id, status_at_event, filled_quantity_at_event, filled_price_avg_at_event,
                 event_timestamp, event_details ORDER BY event_seq) = 1
), log AS (
  SELECT event_seq, order_id, status_at_event AS status, filled_quantity_at_event AS filled_quantity,
         CAST(CAST(filled_price_avg_at_event AS VARCHAR) AS DECIMAL(10,2)) AS filled_price_avg,
         CAST(event_timestamp AS TIMESTAMPTZ) AS event_ts, event_details
  FROM counted
)"""

# The stored history of counting order events.
ORDER_HISTORY_LOG_SQL = _COUNTING_EVENTS + "\nSELECT * FROM log\n"

# Stored orders after applying their counting events; a missing value leaves a field unchanged.
ORDER_STATE_SNAPSHOT_SQL = _COUNTING_EVENTS + """,
applied AS (
  SELECT * FROM log WHERE status IS NOT NULL AND filled_quantity IS NOT NULL AND filled_price_avg IS NOT NULL
), last_event AS (
  SELECT * FROM applied QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_seq DESC) = 1
), last_fill AS (
  SELECT * FROM applied WHERE status <> 'CANCELLED'
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_seq DESC) = 1
)
SELECT o.order_id, o.user_id, o.stock_symbol, o.order_type, o.price, o.quantity,
       coalesce(f.filled_quantity, o.filled_quantity) AS filled_quantity,
       coalesce(f.filled_price_avg, o.filled_price_avg) AS filled_price_avg,
       o.quantity - coalesce(f.filled_quantity, o.filled_quantity) AS remaining_quantity,
       coalesce(l.status, o.status) AS status, o.created_timestamp,
       coalesce(l.event_ts, o.last_updated_timestamp) AS last_updated_timestamp
FROM placed_orders o
LEFT JOIN last_event l ON l.order_id = o.order_id
LEFT JOIN last_fill f ON f.order_id = o.order_id
"""

_NORMALIZED = """
WITH n AS (
  SELECT seq, received_at, order_id, user_id,
         upper(regexp_replace(stock_symbol, '^\\s+|\\s+$', '', 'g')) AS symbol,
         upper(regexp_replace(order_type, '^\\s+|\\s+$', '', 'g')) AS side, price, quantity,
         coalesce(CASE WHEN regexp_full_match(created_timestamp, '\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?')
                       THEN TRY_CAST(created_timestamp AS TIMESTAMPTZ) END, received_at) AS created_ts,
         coalesce(nullif(upper(regexp_replace(action_type, '^\\s+|\\s+$', '', 'g')), ''), 'NEW') AS action,
         order_id || '' AS _o, created_timestamp, action_type, stock_symbol, order_type
  FROM command_log
)"""

# Normalized order commands.
NORMALIZE_COMMANDS_SQL = _NORMALIZED + """
SELECT seq, received_at, order_id, user_id, symbol, side, price, quantity, created_ts, action,
       action IN ('NEW', 'CANCEL', 'UPDATE') AS valid_action
FROM n
"""

# Commands the matcher ignores, with the first reason.
REJECTED_COMMANDS_SQL = _NORMALIZED + """,
r AS (
  SELECT *,
    min(seq) OVER (PARTITION BY order_id, user_id, stock_symbol, order_type, price, quantity,
                                created_timestamp, action_type) AS first_copy,
    min(CASE WHEN action = 'NEW' THEN seq END) OVER (PARTITION BY order_id) AS first_new
  FROM n
)
SELECT seq, order_id, action,
  CASE WHEN action NOT IN ('NEW', 'CANCEL', 'UPDATE') THEN 'invalid_action'
       WHEN seq > first_copy THEN 'duplicate'
       WHEN action = 'NEW' AND seq > first_new THEN 'seen_order_id'
       WHEN action = 'NEW' AND (side IS NULL OR side NOT IN ('BUY', 'SELL')) THEN 'bad_side'
       WHEN action = 'NEW' AND (price IS NULL OR price <= 0) THEN 'bad_price'
       WHEN action = 'NEW' AND (quantity IS NULL OR quantity < 0) THEN 'bad_quantity' END AS reason
FROM r
WHERE action NOT IN ('NEW', 'CANCEL', 'UPDATE') OR seq > first_copy
   OR (action = 'NEW' AND (seq > first_new OR side IS NULL OR side NOT IN ('BUY', 'SELL')
       OR price IS NULL OR price <= 0 OR quantity IS NULL OR quantity < 0))
"""

# Valid new-order requests placed as pending orders or rejected for an unknown user or symbol.
ORDER_PLACEMENT_JOB_SQL = """
WITH req AS (
  SELECT * FROM command_log
  WHERE coalesce(upper(regexp_replace(action_type, '^\\s+|\\s+$', '', 'g')), '') IN ('NEW', '')
    AND coalesce(regexp_full_match(user_id, '-?[0-9]+'), false)
    AND order_type IN ('BUY', 'SELL')
    AND stock_symbol IS NOT NULL AND length(stock_symbol) BETWEEN 1 AND 10
    AND price IS NOT NULL AND price > 0 AND price < 100000000
    AND abs(price - round_even(price * 100, 0) / 100) <= 1e-9
    AND quantity IS NOT NULL AND quantity >= 0
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1
), j AS (
  SELECT req.*, a.user_id AS known_user, i.stock_symbol AS known_symbol
  FROM req
  LEFT JOIN accounts a ON a.user_id = TRY_CAST(req.user_id AS BIGINT)
  LEFT JOIN instruments i ON i.stock_symbol = upper(req.stock_symbol)
)
SELECT order_id, seq, known_user IS NOT NULL AND known_symbol IS NOT NULL AS placed,
       CASE WHEN known_user IS NULL THEN 'unknown_user' WHEN known_symbol IS NULL THEN 'unknown_symbol' END
         AS reject_reason,
       CASE WHEN known_user IS NOT NULL AND known_symbol IS NOT NULL THEN known_user END AS user_id,
       CASE WHEN known_user IS NOT NULL AND known_symbol IS NOT NULL THEN upper(stock_symbol) END AS stock_symbol,
       CASE WHEN known_user IS NOT NULL AND known_symbol IS NOT NULL THEN upper(order_type) END AS order_type,
       CASE WHEN known_user IS NOT NULL AND known_symbol IS NOT NULL
            THEN CAST(CAST(price AS VARCHAR) AS DECIMAL(10,2)) END AS price,
       CASE WHEN known_user IS NOT NULL AND known_symbol IS NOT NULL THEN quantity END AS quantity,
       CASE WHEN known_user IS NOT NULL AND known_symbol IS NOT NULL THEN 0 END AS filled_quantity,
       CASE WHEN known_user IS NOT NULL AND known_symbol IS NOT NULL THEN CAST(0 AS DECIMAL(10,2)) END AS filled_price_avg,
       CASE WHEN known_user IS NOT NULL AND known_symbol IS NOT NULL THEN 'PENDING' END AS status,
       CASE WHEN known_user IS NOT NULL AND known_symbol IS NOT NULL THEN received_at END AS created_timestamp
FROM j
"""
