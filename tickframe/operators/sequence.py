"""Per-key ordered series that stay balanced when one key holds most of the rows.

Indicators, alerts and forecasts read each symbol's rows in order. Partitioning a window by
symbol puts a whole symbol in one task, so a symbol with a third of the tape would stall the
job. Instead:

1. ``number_rows`` gives every row its 0-based position within its key. It range-partitions
   on ``(key, order...)``, so a hot key is spread over many partitions by the range bounds,
   takes partition-local ids from ``monotonically_increasing_id`` and adds each partition's
   starting offset from a small per-(partition, key) count table.
2. ``chunk_with_halo`` cuts each key's series into chunks of ``chunk_rows`` rows and copies
   the ``halo_rows`` rows before each chunk into it, flagged ``_halo``. A frame of up to
   ``halo_rows + 1`` rows, or a recurrence warmed up over the halo, is then exact inside the
   chunk, and windows partition by ``(key, _chunk)``: bounded groups, whatever the skew.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.session import new_folder

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


@dataclass(frozen=True)
class SeriesLayout:
    """How a keyed series is cut into bounded pieces.

    ``order`` holds column names (ascending, missing values last) or sort expressions such as
    ``F.col("t").desc()``. ``chunk_rows`` bounds the rows a single task handles for one key; ``halo_rows`` is how many
    earlier rows each chunk sees (at least the longest frame minus one, and long enough for
    exponential averages to forget their starting value). ``partitions`` is the number of range
    partitions used for numbering; None means ``spark.sql.shuffle.partitions``.
    """

    key: str = "stock_symbol"
    order: tuple[str | Column, ...] = ("trade_timestamp", "seq")
    chunk_rows: int = 1_000_000
    halo_rows: int = 1_000
    partitions: int | None = None


def _range_partitioned(df: DataFrame, layout: SeriesLayout, keys: list) -> DataFrame:
    """Range-partition on ``keys``. Without an explicit count, adaptive execution sizes the
    partitions from the data: it only merges neighbouring ranges, so the order holds."""
    if layout.partitions:
        return df.repartitionByRange(layout.partitions, *keys)
    return df.repartitionByRange(*keys)


def number_rows(df: DataFrame, layout: SeriesLayout, out: str = "_rn") -> DataFrame:
    """Add ``out``: the row's 0-based position within its key in ``layout.order``.

    The order columns must make rows unique within a key (the arrival number does). The
    sorted, id-tagged rows are written once as a Parquet table in a new folder of the shared
    checkpoint root: the count table and the numbering then read the same rows, and a lost
    executor re-reads the table rather than drawing a fresh range sample.
    """
    key = layout.key
    # A row without an order value (say, a trade without a time) goes after the others.
    order = [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in layout.order]
    spark = df.sparkSession
    folder = new_folder(spark, "series")
    (
        _range_partitioned(df, layout, [F.col(key).asc_nulls_last(), *order])
        .sortWithinPartitions(F.col(key).asc_nulls_last(), *order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_pid", F.shiftright("_mid", _LOCAL_BITS))
        .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
        .drop("_mid")
        .write.parquet(folder)
    )
    tagged = spark.read.parquet(folder)
    # Keys are sorted inside each range partition, so only the first key of a partition can
    # continue from earlier partitions: the table holds at most partitions + keys rows. Spark
    # broadcasts it if that proves small, and else joins by partition and key.
    counts = tagged.groupBy("_pid", key).agg(
        F.min("_local").alias("_first_local"), F.count(F.lit(1)).alias("_n")
    )
    before = Window.partitionBy(key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        F.col("_pid").alias("_s_pid"), F.col(key).alias("_s_key"), "_first_local",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"),
    )
    on = (F.col("_pid") == F.col("_s_pid")) & F.col(key).eqNullSafe(F.col("_s_key"))
    return (
        tagged.join(starts, on)
        .withColumn(out, F.col("_start") + F.col("_local") - F.col("_first_local"))
        .drop("_pid", "_local", "_s_pid", "_s_key", "_first_local", "_start")
    )


def chunk_with_halo(numbered: DataFrame, layout: SeriesLayout, rn: str = "_rn") -> DataFrame:
    """Assign rows to chunks and copy each chunk's ``halo_rows`` predecessors into it."""
    c, h = layout.chunk_rows, layout.halo_rows
    own = F.floor(F.col(rn) / F.lit(c)).cast("bigint")
    last = F.floor((F.col(rn) + F.lit(h)) / F.lit(c)).cast("bigint")
    return (
        numbered.withColumn("_own_chunk", own)
        .withColumn("_chunk", F.explode(F.sequence(own, last)))
        .withColumn("_halo", F.col("_chunk") != F.col("_own_chunk"))
        .drop("_own_chunk")
    )


def series(df: DataFrame, layout: SeriesLayout) -> DataFrame:
    """Numbered, chunked and haloed rows, ready for ``series_window`` frames."""
    return chunk_with_halo(number_rows(df, layout), layout)


def series_window(layout: SeriesLayout) -> Window:
    """Row order of a key's series inside one chunk (halo rows first)."""
    return Window.partitionBy(layout.key, "_chunk").orderBy("_rn")


def trailing(layout: SeriesLayout, rows: int) -> Window:
    """Frame of the current row and the ``rows - 1`` before it."""
    return series_window(layout).rowsBetween(1 - rows, 0)


def own_rows(s: DataFrame) -> DataFrame:
    """Drop the halo copies and the chunking columns."""
    return s.where(~F.col("_halo")).drop("_chunk", "_halo")


def own(value: Column) -> Column:
    """``value`` on a chunk's own rows, null on its halo copies."""
    return F.when(~F.col("_halo"), value)


def running_max_before(df: DataFrame, value: str, layout: SeriesLayout, out: str = "_max_before") -> DataFrame:
    """Add ``out``: the largest ``value`` among the rows before each row of its key, in
    ``layout.order`` (null for a key's first row).

    Rows are numbered and cut into chunks without a halo; each chunk's maximum goes into a
    small per-chunk table whose running maximum seeds the chunk, so no key is gathered in one
    task however many rows it has.
    """
    key = layout.key
    flat = SeriesLayout(key, layout.order, layout.chunk_rows, 0, layout.partitions)
    s = chunk_with_halo(number_rows(df, flat), flat).drop("_halo")
    chunk_max = s.groupBy(F.col(key).alias("_c_key"), F.col("_chunk").alias("_c_chunk")).agg(
        F.max(value).alias("_c_max"))
    earlier = Window.partitionBy("_c_key").orderBy("_c_chunk").rowsBetween(Window.unboundedPreceding, -1)
    seeds = chunk_max.select("_c_key", "_c_chunk", F.max("_c_max").over(earlier).alias("_seed"))
    within = F.max(value).over(
        Window.partitionBy(key, "_chunk").orderBy("_rn").rowsBetween(Window.unboundedPreceding, -1))
    on = F.col(key).eqNullSafe(F.col("_c_key")) & (F.col("_chunk") == F.col("_c_chunk"))
    return (
        s.withColumn("_within", within)
        .join(seeds, on, "left")
        .withColumn(out, F.greatest("_seed", "_within"))
        .drop("_within", "_seed", "_c_key", "_c_chunk", "_chunk", "_rn")
    )
