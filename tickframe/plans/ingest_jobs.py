"""The end-of-day vendor bar ingest and the intraday minute bar load."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators import ingest as I
from tickframe.session import new_folder, use_utc
from tickframe.sources.files import write_bars_csv
from tickframe.sources.sinks import commit_version, current_version, publish_json, write_table
from tickframe.sources.tables import read_table

# First day loaded for a symbol with no stored history, and the day the ingest runs for.
START_DATE = dt.date(2024, 1, 2)
RUN_DATE = dt.date(2025, 6, 27)
# The ingest runs each weekday after the close, at 16:00 market time (UTC+7): 09:00 UTC.
SCHEDULE_CRON_UTC = "0 9 * * 1-5"

DAILY_COLUMNS = ("stock_symbol", "date", "open_price", "high_price", "low_price", "close_price", "volumes")


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, name)


def normalize_vendor_bars(spark: SparkSession, root: str) -> DataFrame:
    """Raw vendor daily bar rows, typed and dated."""
    return I.normalize_vendor_bars(_t(spark, root, "vendor_bars"))


def fallback_vendor_bars(spark: SparkSession, root: str) -> DataFrame:
    """The secondary vendor only for symbols the primary vendor does not cover."""
    return I.primary_first(normalize_vendor_bars(spark, root))


def tag_sector(spark: SparkSession, root: str) -> DataFrame:
    """Vendor bars of listed symbols with their sector."""
    return I.tag_sector(fallback_vendor_bars(spark, root), _t(spark, root, "instruments"))


def incremental_bars(spark: SparkSession, root: str, today: dt.date = RUN_DATE) -> DataFrame:
    """For stored symbols, the vendor rows after the last stored day, up to today."""
    return I.missing_days(tag_sector(spark, root), _t(spark, root, "stored_bars"), START_DATE, today, "incremental")


def backfill_bars(spark: SparkSession, root: str, start: dt.date = START_DATE, today: dt.date = RUN_DATE) -> DataFrame:
    """For listed symbols with nothing stored, the vendor rows from the start date to today."""
    return I.missing_days(tag_sector(spark, root), _t(spark, root, "stored_bars"), start, today, "backfill")


def staged_vendor_rows(spark: SparkSession, root: str) -> DataFrame:
    return I.stage_vendor_rows(
        _t(spark, root, "vendor_bars"), _t(spark, root, "instruments"), _t(spark, root, "stored_bars"),
        START_DATE, RUN_DATE,
    )


def upsert_daily_bars(spark: SparkSession, root: str) -> DataFrame:
    """Stored daily bars with the new and backfilled vendor bars merged in."""
    incoming = staged_vendor_rows(spark, root).where(F.col("reason").isNull())
    return I.merge_daily_bars(_t(spark, root, "stored_bars"), incoming)


def vendor_bar_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Vendor rows the ingest does not merge, each with the first reason."""
    staged = staged_vendor_rows(spark, root)
    return staged.where(F.col("reason").isNotNull()).select("vendor", "source_file", "line_no", "reason")


def daily_bar_ingest_job(spark: SparkSession, root: str, table: str | None = None, out: str | None = None) -> DataFrame:
    """End-of-day ingest into the daily bar table at ``table`` (partitioned by symbol).

    Cleans the vendor rows, quarantines the ones not merged with a reason, merges the rest
    into the stored bars, rewrites only the symbols that changed, writes one CSV per changed
    symbol in its sector folder and publishes each new or changed bar as JSON keyed by symbol.
    A new table starts from the stored bars. Rerunning on the same input changes nothing.
    """
    out = out or new_folder(spark, "daily_bar_ingest")
    table = table or f"{out}/daily_bars"
    instruments = _t(spark, root, "instruments")
    try:
        stored = spark.read.parquet(table).select(*DAILY_COLUMNS)
    except AnalysisException:  # no table yet: start it from the stored bars
        write_table(_t(spark, root, "stored_bars"), table, partition_by=("stock_symbol",))
        stored = spark.read.parquet(table).select(*DAILY_COLUMNS)
    staged = I.stage_vendor_rows(_t(spark, root, "vendor_bars"), instruments, stored, START_DATE, RUN_DATE)
    staged = spark.read.parquet(write_table(staged, f"{out}/staged"))
    write_table(staged.where(F.col("reason").isNotNull()).select("vendor", "source_file", "line_no", "reason"),
                f"{out}/rejects")
    incoming = staged.where(F.col("reason").isNull())
    merged = I.merge_daily_bars(stored, incoming)
    # New or changed bars: incoming rows that differ from what is stored.
    fresh = I.merge_daily_bars(stored.limit(0), incoming).join(stored, list(DAILY_COLUMNS), "left_anti")
    changed = spark.read.parquet(write_table(fresh, f"{out}/changed"))
    symbols = changed.select("stock_symbol").distinct()
    rewrite = spark.read.parquet(write_table(merged.join(symbols, "stock_symbol", "left_semi"), f"{out}/rewrite"))
    (
        rewrite.select(*DAILY_COLUMNS).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy("stock_symbol").parquet(table)
    )
    sectors = instruments.select("stock_symbol", F.col("major").alias("sector"))
    files = rewrite.join(sectors, "stock_symbol").select(
        "stock_symbol", "sector", "date",
        *[F.col(f"{p}_price").alias(p) for p in I.PRICES], F.col("volumes").alias("volume"),
    )
    write_bars_csv(files, f"{out}/csv")
    publish_json(changed, "stock_symbol", f"{out}/published")
    return spark.read.parquet(table).select(*DAILY_COLUMNS)


def minute_bar_load_job(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Load minute bar files into the minute table at ``table``, upserting by symbol and minute.

    Each load writes a new version next to the old one and records it in the table's version
    log, so the current version is never overwritten while it is read; rerunning on the same
    files gives the same table.
    """
    incoming = I.conform_minute_bars(_t(spark, root, "minute_bars"))
    base = table or new_folder(spark, "minute_bars")
    current = current_version(spark, base)
    stored = spark.read.parquet(current) if current else incoming.limit(0)
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return spark.read.parquet(commit_version(spark, base, I.merge_minute_bars(stored, incoming), stamp))


_VENDOR = """
WITH v AS (
  SELECT vendor, source_file, fetched_at, line_no,
         upper(regexp_replace(regexp_extract(source_file, '([^/]*)$', 1), '\\.csv$', '')) AS symbol, ticker,
         CASE WHEN regexp_full_match(substr(time, 1, 10), '\\d{4}-\\d{2}-\\d{2}')
              THEN try_strptime(substr(time, 1, 10), '%Y-%m-%d')::DATE END AS date,
         CASE WHEN isfinite(TRY_CAST(trim(open) AS DOUBLE)) THEN TRY_CAST(trim(open) AS DOUBLE) END AS open,
         CASE WHEN isfinite(TRY_CAST(trim(high) AS DOUBLE)) THEN TRY_CAST(trim(high) AS DOUBLE) END AS high,
         CASE WHEN isfinite(TRY_CAST(trim(low) AS DOUBLE)) THEN TRY_CAST(trim(low) AS DOUBLE) END AS low,
         CASE WHEN isfinite(TRY_CAST(trim(close) AS DOUBLE)) THEN TRY_CAST(trim(close) AS DOUBLE) END AS close,
         coalesce(CAST(trunc(CASE WHEN isfinite(TRY_CAST(trim(volume) AS DOUBLE)) THEN TRY_CAST(trim(volume) AS DOUBLE) END) AS BIGINT), 0) AS volume
  FROM vendor_bars
), n AS (SELECT * FROM v WHERE date IS NOT NULL)"""

# Normalized vendor rows.
NORMALIZE_VENDOR_BARS_SQL = _VENDOR + "\nSELECT * FROM n\n"

_FALLBACK = _VENDOR + """,
f AS (
  SELECT * FROM n WHERE vendor = 'primary'
  UNION ALL
  SELECT * FROM n WHERE vendor <> 'primary' AND symbol NOT IN (SELECT symbol FROM n WHERE vendor = 'primary')
)"""

# Primary vendor first, secondary only for symbols the primary does not cover.
FALLBACK_VENDOR_BARS_SQL = _FALLBACK + "\nSELECT * FROM f\n"

_TAGGED = _FALLBACK + """,
t AS (SELECT f.*, i.major AS sector FROM f JOIN instruments i ON i.stock_symbol = f.symbol),
s AS (SELECT stock_symbol, max(date) AS last_date FROM stored_bars GROUP BY 1)"""

# Vendor rows of listed symbols with their sector.
TAG_SECTOR_SQL = _TAGGED + "\nSELECT * FROM t\n"

# Rows after each stored symbol's last day, up to the run date.
INCREMENTAL_BARS_SQL = _TAGGED + """
SELECT t.* FROM t JOIN s ON s.stock_symbol = t.symbol
WHERE t.date > s.last_date AND t.date <= DATE '2025-06-27'
"""

# Rows of symbols with nothing stored, from the start date to the run date.
BACKFILL_BARS_SQL = _TAGGED + """
SELECT t.* FROM t WHERE t.symbol NOT IN (SELECT stock_symbol FROM s)
  AND t.date BETWEEN DATE '2024-01-02' AND DATE '2025-06-27'
"""

# Stored bars with the winning incoming row of each key merged in.
UPSERT_DAILY_BARS_SQL = _TAGGED + """,
inc AS (
  SELECT t.* FROM t LEFT JOIN s ON s.stock_symbol = t.symbol
  WHERE ((s.last_date IS NOT NULL AND t.date > s.last_date)
         OR (s.last_date IS NULL AND t.date >= DATE '2024-01-02'))
    AND t.date <= DATE '2025-06-27'
    AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC, line_no DESC, vendor DESC, source_file DESC) = 1
)
SELECT stock_symbol, date, open_price, high_price, low_price, close_price, volumes FROM stored_bars b
WHERE NOT EXISTS (SELECT 1 FROM inc WHERE inc.symbol = b.stock_symbol AND inc.date = b.date)
UNION ALL
SELECT symbol, date, CAST(open AS DECIMAL(10,2)), CAST(high AS DECIMAL(10,2)), CAST(low AS DECIMAL(10,2)),
       CAST(close AS DECIMAL(10,2)), volume FROM inc
"""

# Vendor rows the ingest does not merge, with the first reason.
VENDOR_BAR_REJECTS_SQL = _VENDOR.replace("), n AS (SELECT * FROM v WHERE date IS NOT NULL)", ")") + """,
c AS (SELECT DISTINCT symbol AS covered FROM v WHERE vendor = 'primary' AND date IS NOT NULL),
s AS (SELECT stock_symbol, max(date) AS last_date FROM stored_bars GROUP BY 1),
staged AS (
  SELECT v.*,
    CASE WHEN v.date IS NULL THEN 'no_date'
         WHEN v.vendor <> 'primary' AND c.covered IS NOT NULL THEN 'fallback_unused'
         WHEN i.stock_symbol IS NULL THEN 'unknown_symbol'
         WHEN NOT ((CASE WHEN s.last_date IS NOT NULL THEN v.date > s.last_date ELSE v.date >= DATE '2024-01-02' END)
                   AND v.date <= DATE '2025-06-27') THEN 'out_of_range'
         WHEN v.open IS NULL OR v.high IS NULL OR v.low IS NULL OR v.close IS NULL THEN 'null_price' END AS reason
  FROM v LEFT JOIN c ON c.covered = v.symbol
         LEFT JOIN instruments i ON i.stock_symbol = v.symbol
         LEFT JOIN s ON s.stock_symbol = v.symbol
), ranked AS (
  SELECT *, CASE WHEN reason IS NULL THEN row_number() OVER (
              PARTITION BY symbol, date, reason IS NULL
              ORDER BY fetched_at DESC, line_no DESC, vendor DESC, source_file DESC) END AS k
  FROM staged
)
SELECT vendor, source_file, line_no, coalesce(reason, 'superseded') AS reason
FROM ranked WHERE reason IS NOT NULL OR k > 1
"""

# The minute table loaded from the minute files.
MINUTE_BAR_LOAD_JOB_SQL = """
WITH m AS (
  SELECT upper(regexp_replace(regexp_replace(regexp_extract(source_file, '([^/]*)$', 1), '\\.csv$', ''), '_.*$', ''))
           AS stock_symbol, *
  FROM minute_bars WHERE bar_time IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY upper(regexp_replace(regexp_replace(regexp_extract(source_file, '([^/]*)$', 1), '\\.csv$', ''), '_.*$', '')),
                 bar_time
    ORDER BY fetched_at DESC, coalesce(close, '-inf'::DOUBLE) DESC, coalesce(volume, '-inf'::DOUBLE) DESC,
             coalesce(open, '-inf'::DOUBLE) DESC, coalesce(high, '-inf'::DOUBLE) DESC, coalesce(low, '-inf'::DOUBLE) DESC) = 1
)
SELECT stock_symbol, bar_time,
       CAST(CAST(open AS VARCHAR) AS DECIMAL(10,2)) AS open_price, CAST(CAST(high AS VARCHAR) AS DECIMAL(10,2)) AS high_price,
       CAST(CAST(low AS VARCHAR) AS DECIMAL(10,2)) AS low_price, CAST(CAST(close AS VARCHAR) AS DECIMAL(10,2)) AS close_price,
       coalesce(CAST(trunc(volume) AS BIGINT), 0) AS volumes
FROM m
"""
