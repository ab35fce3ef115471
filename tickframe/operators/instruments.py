"""Instrument lookups: listing, search and per-symbol details."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.operators.sequence import SeriesLayout, number_rows

# Names compare by code point: Spark orders strings by their UTF-8 bytes, which sorts exactly
# as code points do. The rank is a row position numbered by range partitions, not a window
# over the whole list in one task.
_BY_NAME = SeriesLayout(key="_list", order=("stock_name", "stock_symbol"))


def _ranked(instruments: DataFrame) -> DataFrame:
    numbered = number_rows(instruments.select("stock_symbol", "stock_name").withColumn("_list", F.lit(0)), _BY_NAME)
    return numbered.select((F.col("_rn") + 1).alias("rank"), "stock_symbol", "stock_name")


def list_instruments(instruments: DataFrame) -> DataFrame:
    """Every listed instrument, symbol and name as stored, ranked by name then symbol."""
    return _ranked(instruments)


def search_instruments(instruments: DataFrame, q: str, limit: int | None = None) -> DataFrame:
    """Case-insensitive substring match of ``q`` on symbol or name, ranked by name.

    Lower-casing is the full Unicode one and nothing is trimmed or accent-folded; an empty
    ``q`` matches everything. ``limit`` keeps only the best-ranked rows, as a short list does.
    """
    needle = F.lit(q.lower())
    hits = instruments.where(
        F.contains(F.lower("stock_symbol"), needle) | F.contains(F.lower("stock_name"), needle)
    )
    ranked = _ranked(hits)
    return ranked.where(F.col("rank") <= limit) if limit is not None else ranked


def symbol_info(symbols: DataFrame, instruments: DataFrame) -> DataFrame:
    """Name, sector and market for each symbol, matched exactly; ``listed`` tells if found.

    No broadcast hint: the planner broadcasts the instrument list when its measured size is
    under ``spark.sql.autoBroadcastJoinThreshold`` and falls back to a sort-merge join beyond.
    """
    info = instruments.select(
        F.col("stock_symbol").alias("_sym"), "stock_name", "major", "market_name"
    )
    joined = symbols.join(info, symbols["stock_symbol"] == F.col("_sym"), "left")
    return joined.select(
        "stock_symbol", F.col("_sym").isNotNull().alias("listed"), "stock_name", "major", "market_name"
    )
