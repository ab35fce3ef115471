"""End-of-day vendor bar ingest: clean, choose a vendor, find missing days, merge.

Every vendor row flows through one staged frame that records the first reason it is not
merged (or none), so the merged rows and the quarantined rows always add up to the input.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.functions.numeric import lenient_double, lenient_volume, to_cents_decimal
from tickframe.functions.text import symbol_from_file
from tickframe.operators.bars import refetch_order

PRICES = ("open", "high", "low", "close")
VENDOR_COLUMNS = ("vendor", "source_file", "fetched_at", "line_no", "symbol", "ticker", "date",
                  "open", "high", "low", "close", "volume")
PRIMARY, SECONDARY = "primary", "secondary"


def vendor_date(time_cell: F.Column) -> F.Column:
    """The bar date: the first ten characters of the time cell when they are a valid
    ``YYYY-MM-DD`` date, else null (dates, dates with midnight and zoned times all work)."""
    head = F.substring(time_cell, 1, 10)
    return F.when(head.rlike(r"^\d{4}-\d{2}-\d{2}\z"), F.try_to_date(head, "yyyy-MM-dd"))


def normalize_vendor_bars(raw: DataFrame) -> DataFrame:
    """Raw vendor cells as typed bars; rows without a valid date are dropped.

    The symbol comes from the file name, prices are read leniently (empty, NaN, '-' and junk
    become null) and volume is truncated to an integer, 0 when unreadable.
    """
    return (
        raw.select(
            "vendor", "source_file", "fetched_at", "line_no",
            symbol_from_file(F.col("source_file")).alias("symbol"), "ticker",
            vendor_date(F.col("time")).alias("date"),
            *[lenient_double(F.col(p)).alias(p) for p in PRICES],
            lenient_volume(F.col("volume")).alias("volume"),
        )
        .where(F.col("date").isNotNull())
    )


def primary_first(bars: DataFrame) -> DataFrame:
    """Keep the primary vendor's rows for symbols it covers, the secondary's otherwise.

    Gaps within a symbol are not filled from the other vendor. The covered-symbol list is one
    row per symbol, small enough for the planner to broadcast.
    """
    covered = bars.where(F.col("vendor") == PRIMARY).select(F.col("symbol").alias("_covered")).distinct()
    primary = bars.where(F.col("vendor") == PRIMARY)
    secondary = bars.where(F.col("vendor") != PRIMARY).join(covered, F.col("symbol") == F.col("_covered"), "left_anti")
    return primary.unionByName(secondary)


def tag_sector(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Attach each row's sector from the instrument list; unlisted symbols are dropped."""
    sectors = instruments.select(F.col("stock_symbol").alias("_sym"), F.col("major").alias("sector"))
    return bars.join(sectors, F.col("symbol") == F.col("_sym")).drop("_sym")


def last_stored_dates(stored: DataFrame) -> DataFrame:
    return stored.groupBy(F.col("stock_symbol").alias("_stored_symbol")).agg(F.max("date").alias("_last_stored"))


def missing_days(tagged: DataFrame, stored: DataFrame, start: dt.date, today: dt.date, which: str) -> DataFrame:
    """Rows for days the store lacks.

    ``which="incremental"``: symbols already stored, dated after their last stored day and up
    to ``today``. ``which="backfill"``: symbols with nothing stored, from ``start`` to
    ``today``. Repeated dates stay.
    """
    j = tagged.join(last_stored_dates(stored), F.col("symbol") == F.col("_stored_symbol"), "left")
    if which == "incremental":
        keep = F.col("_last_stored").isNotNull() & (F.col("date") > F.col("_last_stored")) & (F.col("date") <= F.lit(today))
    elif which == "backfill":
        keep = F.col("_last_stored").isNull() & F.col("date").between(F.lit(start), F.lit(today))
    else:
        raise ValueError("which is 'incremental' or 'backfill'")
    return j.where(keep).drop("_stored_symbol", "_last_stored")


def stage_vendor_rows(raw: DataFrame, instruments: DataFrame, stored: DataFrame,
                      start: dt.date, today: dt.date) -> DataFrame:
    """Every raw vendor row with the first reason it is not merged, or a null reason.

    Reasons in order: no_date, fallback_unused, unknown_symbol, out_of_range, null_price,
    superseded (another incoming row of the same symbol and date wins: the latest fetch, then
    the largest line number). Rows with a null reason are exactly the rows merged.
    """
    typed = raw.select(
        "vendor", "source_file", "fetched_at", "line_no",
        symbol_from_file(F.col("source_file")).alias("symbol"), "ticker",
        vendor_date(F.col("time")).alias("date"),
        *[lenient_double(F.col(p)).alias(p) for p in PRICES],
        lenient_volume(F.col("volume")).alias("volume"),
    )
    covered = typed.where((F.col("vendor") == PRIMARY) & F.col("date").isNotNull()).select(
        F.col("symbol").alias("_covered")).distinct()
    sectors = instruments.select(F.col("stock_symbol").alias("_sym"), F.col("major").alias("sector"))
    j = (
        typed.join(covered, F.col("symbol") == F.col("_covered"), "left")
        .join(sectors, F.col("symbol") == F.col("_sym"), "left")
        .join(last_stored_dates(stored), F.col("symbol") == F.col("_stored_symbol"), "left")
    )
    in_range = F.when(
        F.col("_last_stored").isNotNull(), F.col("date") > F.col("_last_stored")
    ).otherwise(F.col("date") >= F.lit(start)) & (F.col("date") <= F.lit(today))
    reason = (
        F.when(F.col("date").isNull(), F.lit("no_date"))
        .when((F.col("vendor") != PRIMARY) & F.col("_covered").isNotNull(), F.lit("fallback_unused"))
        .when(F.col("_sym").isNull(), F.lit("unknown_symbol"))
        .when(~in_range, F.lit("out_of_range"))
        .when(F.col("open").isNull() | F.col("high").isNull() | F.col("low").isNull() | F.col("close").isNull(),
              F.lit("null_price"))
    )
    staged = j.withColumn("reason", reason).drop("_covered", "_sym", "_stored_symbol", "_last_stored")
    columns = staged.columns
    # The winner of each (symbol, date) among candidate rows: the latest fetch, then the largest
    # line number (vendor and file only break exact ties). Found by aggregations joined back
    # by key, never by a per-key window, so many copies of one day combine map-side.
    order = F.struct("fetched_at", "line_no", "vendor", "source_file")
    best = staged.where(F.col("reason").isNull()).groupBy(
        F.col("symbol").alias("_w_symbol"), F.col("date").alias("_w_date")
    ).agg(F.max(order).alias("_w_order"))
    on = (F.col("symbol") == F.col("_w_symbol")) & (F.col("date") == F.col("_w_date"))
    marked = staged.join(best, on, "left").withColumn(
        "reason",
        F.when(F.col("reason").isNull() & (order != F.col("_w_order")), F.lit("superseded")).otherwise(F.col("reason")),
    ).select(*columns)
    settled = marked.where(F.col("reason").isNotNull())
    # Rows tied with the winner are repeated deliveries of one file line: one is merged and
    # the others are quarantined as superseded.
    ties = marked.where(F.col("reason").isNull()).groupBy("symbol", "date").agg(
        F.max(F.struct(*[c for c in columns if c != "reason"])).alias("_r"), F.count(F.lit(1)).alias("_n")
    )
    winners = ties.select("_r.*", F.lit(None).cast("string").alias("reason"))
    repeats = ties.where(F.col("_n") > 1).select(
        "_r.*", F.explode(F.sequence(F.lit(2), F.col("_n").cast("int"))).alias("_copy")
    ).drop("_copy").withColumn("reason", F.lit("superseded"))
    return settled.unionByName(winners).unionByName(repeats)


def merge_daily_bars(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Replace or add the stored bar of each incoming (symbol, date); keep the others.

    ``incoming`` holds at most one row per key (``stage_vendor_rows`` picks it). Prices become
    decimal(10,2) rounded half away from zero. Merging the same rows again changes nothing, and
    empty input returns the stored bars unchanged.
    """
    new = incoming.select(
        F.col("symbol").alias("stock_symbol"), "date",
        *[to_cents_decimal(F.col(p)).alias(f"{p}_price") for p in PRICES],
        F.col("volume").cast("bigint").alias("volumes"),
    )
    keys = new.select(F.col("stock_symbol").alias("_k_symbol"), F.col("date").alias("_k_date"))
    kept = stored.join(
        keys, (F.col("stock_symbol") == F.col("_k_symbol")) & (F.col("date") == F.col("_k_date")), "left_anti"
    )
    return kept.unionByName(new)


def conform_minute_bars(raw: DataFrame, symbol_length: int | None = None) -> DataFrame:
    """Minute bar rows as stored: symbol from the file name (up to its first '_'), the latest
    fetch per (symbol, minute) with ties to the larger close, prices as decimal(10,2), volume
    truncated toward zero (0 when null). Rows without a time are skipped; all hours are kept.
    ``symbol_length`` cuts symbols to that many characters, for stores whose symbol column is
    that narrow."""
    sym = symbol_from_file(F.col("source_file"), cut_at_underscore=True)
    if symbol_length:
        sym = F.substring(sym, 1, symbol_length)
    latest = F.max(F.struct(*refetch_order(), "fetched_at", "close", "open", "high", "low", "volume"))
    g = (
        raw.where(F.col("bar_time").isNotNull())
        .withColumn("stock_symbol", sym)
        .groupBy("stock_symbol", "bar_time")
        .agg(latest.alias("_b"))
    )
    vol = F.col("_b.volume")
    return g.select(
        "stock_symbol", "bar_time",
        *[to_cents_decimal(F.col(f"_b.{p}")).alias(f"{p}_price") for p in PRICES],
        F.coalesce(F.when(F.abs(vol) < 9.2e18, vol.cast("bigint")), F.lit(0).cast("bigint")).alias("volumes"),
    )


def merge_minute_bars(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert conformed minute bars into a stored minute table by (symbol, minute)."""
    keys = incoming.select(F.col("stock_symbol").alias("_k_symbol"), F.col("bar_time").alias("_k_time"))
    kept = stored.join(
        keys, (F.col("stock_symbol") == F.col("_k_symbol")) & (F.col("bar_time") == F.col("_k_time")), "left_anti"
    )
    return kept.unionByName(incoming)
