"""Removing passages that repeat, across documents and within them.

Texts are cut into pieces at line ends and at sentence ends. Three consecutive pieces make a
window, and windows overlap. A window found more than once in the corpus stays where it stands
first; at all later places its pieces are covered, and covered pieces go. Each text of a removed
piece therefore remains at some earlier place.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.arrays import SPACE, Texts, Words, hashes, mix, slices
from tickframe.llm.tables import saved

PIECES = 3
_STOP, _CLOSING = np.zeros(256, bool), np.zeros(256, bool)
_STOP[list(b".!?")] = _CLOSING[list(b"\"')]")] = True
_BLANKS = re.compile(rb"[ \t\r\x0b\f]*")
#: Full-width sentence ends, which no space follows.
_WIDE_STOPS = [np.frombuffer(stop.encode(), np.uint8) for stop in "。！？"]


def _pieces(texts: Texts) -> Words:
    """Byte ranges of all lines and sentences with a word, without white space at their ends."""
    data = texts.data
    stop = _STOP[data]
    stop[1:] |= _CLOSING[data[1:]] & stop[:-1]
    opens = np.zeros(len(data) + 1, np.int32)
    opens[1:-1] = stop[:-1] & SPACE[data[1:]]
    opens[1:] |= data == 10
    for a, b, c in _WIDE_STOPS:
        opens[np.flatnonzero((data[:-2] == a) & (data[1:-1] == b) & (data[2:] == c)) + 3] = 1
    opens[texts.offsets] = 1
    at = np.flatnonzero(~SPACE[data])
    changes = np.diff(np.cumsum(opens)[at]) > 0
    edge = np.ones(min(len(at), 1), bool)
    start = at[np.concatenate([edge, changes])]
    return Words(start, at[np.concatenate([changes, edge])] + 1, np.searchsorted(start, texts.offsets))


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All windows with the number of their first piece, and two hashes: 96 bits in all.

    No chance match is to be expected even among 10**12 windows.
    """
    for batch in batches:
        for texts in slices(batch.column("text")):
            found = _pieces(texts)
            hashed = hashes(texts, found, fold=False)
            row = np.repeat(np.arange(len(texts)), np.diff(found.rows))
            first = np.flatnonzero(row[PIECES - 1 :] == row[: len(row) - PIECES + 1]) if len(row) >= PIECES else row[:0]
            wide, narrow = np.zeros((2, len(first)), np.uint64)
            for step in range(PIECES):
                wide = mix(wide + hashed[first + step])
                narrow = mix(narrow ^ mix(~hashed[first + step]))
            places = pa.array(texts.first + row[first])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(places),
                    batch.column("text_key").take(places),
                    pa.array((first - found.rows[row[first]]).astype(np.int32)),
                    pa.array(wide.view(np.int64)),
                    pa.array((narrow >> np.uint64(32)).astype(np.uint32).view(np.int32)),
                ],
                ["doc_id", "text_key", "piece", "wide", "narrow"],
            )


def _without(text: bytes, ranges: list[tuple[int, int]]) -> bytes:
    """``text`` without the given byte ranges.

    Lines of which nothing is left go altogether; what is left of different lines stays apart.
    """
    kept, at, opened, last = [], 0, True, False
    for start, end in ranges:
        part = text[at:start]
        bare = part.rstrip(b" \t\r\x0b\f")
        opened = bare.endswith(b"\n") if bare else opened
        at = _BLANKS.match(text, end).end()
        closed = text[at : at + 1] in (b"", b"\n")
        if opened:
            part, last = bare, at == len(text)
            at += closed and not last
        elif not closed and b"\n" in text[start:end]:
            part, opened = part + b"\n", True
        kept.append(part)
    left = b"".join(kept) + text[at:]
    return left.removesuffix(b"\n") if last else left


def _cut(column: pa.Array, covered: pa.Array) -> pa.Array:
    """Texts without the windows that start at their ``covered`` pieces, and how many pieces went."""
    cut, removed = [], []
    for texts in slices(column):
        found, data = _pieces(texts), texts.data.tobytes()
        for i in range(len(texts)):
            first = covered[texts.first + i].values
            if first is None:
                cut.append(None)
                removed.append(0)
                continue
            first, own = np.unique(first.to_numpy()), slice(found.rows[i], found.rows[i + 1])
            low, high = texts.offsets[i : i + 2]
            # Windows that share a piece are one range.
            new = np.flatnonzero(np.diff(first) >= PIECES) + 1
            opening, closing = first[np.append(0, new)], first[np.append(new, len(first)) - 1] + PIECES - 1
            ranges = zip((found.start[own][opening] - low).tolist(), (found.end[own][closing] - low).tolist(), strict=True)
            cut.append(_without(data[low:high], list(ranges)).decode())
            removed.append(int((closing - opening + 1).sum()))
    return pa.StructArray.from_arrays([pa.array(cut, pa.string()), pa.array(removed, pa.int64())], ["text", "n"])


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and ``n_removed`` lines and sentences.

    A passage is three or more consecutive pieces: lines, or sentences where a line has several.
    So it may begin and end within a line. Only pieces with a word count, compared without white
    space at their ends; blank lines inside a removed passage go with it. Places are ordered by
    ``doc_id`` (null first), then by piece. Returns one row per row, with all columns of ``docs``;
    a column ``n_removed`` that ``docs`` has is replaced. Texts with fewer than three pieces, null
    and empty texts stay as they are. Rows that repeat both id and text are one place: neither
    loses pieces to the other.
    """
    key = F.xxhash64("text")
    kind = f"doc_id {dict(docs.dtypes)['doc_id']}, text_key long, piece int, wide long, narrow int"
    windows = docs.select("doc_id", key.alias("text_key"), "text").mapInArrow(_windows, kind)
    windows = saved(windows.select(F.struct("doc_id", "text_key", "piece").alias("place"), "wide", "narrow"), "repeated-lines")
    places = windows.groupBy("wide", "narrow").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    # Apart from the aggregation, Spark can split the rows of a very common window over many tasks.
    repeated = saved(places.where("first != last").select("wide", "narrow", "first"), "repeated-lines")
    covered = (
        windows.join(repeated, ["wide", "narrow"])
        .where("place != first")
        .groupBy(F.col("place.doc_id").alias("covered_id"), F.col("place.text_key").alias("covered_key"))
        .agg(F.collect_set("place.piece").alias("covered"))
        .select(F.struct("*").alias("cover"))
    )
    same = F.col("row.doc_id").eqNullSafe(F.col("cover.covered_id")) & (F.col("key") == F.col("cover.covered_key"))
    joined = docs.select(F.struct("*").alias("row"), key.alias("key")).join(covered, same, "left")
    whole = F.col("cover").isNull()
    cut = F.arrow_udf(_cut, "text string, n long")(F.when(~whole, F.col("row.text")), F.col("cover.covered"))
    text = F.when(F.col("whole"), F.col("row.text")).otherwise(F.col("cut.text"))
    return joined.select("row", whole.alias("whole"), cut.alias("cut")).select(
        *(text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c != "n_removed"),
        F.when(F.col("whole"), 0).otherwise(F.col("cut.n")).cast("long").alias("n_removed"),
    )
