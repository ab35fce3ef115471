"""String expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space: spaces, tabs, newlines and the other ASCII blanks.
_EDGE_SPACE = r"^\s+|\s+$"


def strip_space(c: Column) -> Column:
    """Remove leading and trailing white space (``trim`` alone leaves tabs and newlines)."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def clean_upper(c: Column) -> Column:
    """Stripped and upper-cased, the form symbols, sides and actions are compared in."""
    return F.upper(strip_space(c))


def file_stem(path: Column) -> Column:
    """File name without its folder and without a trailing ``.csv``."""
    return F.regexp_replace(F.regexp_extract(path, r"([^/]*)$", 1), r"\.csv$", "")


def symbol_from_file(path: Column, cut_at_underscore: bool = False) -> Column:
    """Ticker named by a bar file ``<sector>/<SYMBOL>[_suffix].csv``, upper-cased."""
    stem = file_stem(path)
    if cut_at_underscore:
        stem = F.regexp_replace(stem, r"_.*$", "")
    return F.upper(stem)
