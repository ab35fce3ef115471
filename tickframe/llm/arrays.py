"""Words and word shingles of many texts at once, as NumPy arrays over their UTF-8 bytes.

A word is a run of bytes other than space and the control characters 9 to 13. Words are
known by 64-bit hashes of their bytes with A-Z in lower case, so no word becomes a Python
object. Texts are taken in slices of a few megabytes, which bounds the memory of a task
whatever the size of an Arrow batch; a longer text is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15
_NEXT_WORD = 0xD6E8FEB86659FD93
SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits; a bijection."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_EXACT = mix(np.arange(1, 257, dtype=np.uint64))
_ANY_CASE = _EXACT[_LOWER]


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, as long as ever needed."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            factor = np.full(n, _BASE, np.uint64)
            inverse = np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
            factor[0] = inverse[0] = 1
            cls.up, cls.down = np.cumprod(factor), np.cumprod(inverse)
        return cls.up, cls.down


@dataclass
class Texts:
    """Consecutive texts: row ``first + i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def slices(column: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """The texts of an Arrow string column in slices of about ``limit`` bytes; null is empty."""
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        chunk = chunk.cast(pa.large_string()).fill_null("")
        _, offsets, data = chunk.buffers()
        if not len(chunk):
            continue
        offsets = np.frombuffer(offsets, np.int64)[chunk.offset : chunk.offset + len(chunk) + 1]
        data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        row = 0
        while row < len(chunk):
            stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
            part = offsets[row : stop + 1]
            yield Texts(row, data[part[0] : part[-1]], part - part[0])
            row = stop


@dataclass
class Words:
    """Words of a slice: byte ranges, and for text ``i`` the words ``rows[i]:rows[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    rows: np.ndarray


def words(texts: Texts) -> Words:
    inside = np.zeros(len(texts.data) + 2, bool)
    inside[1:-1] = ~SPACE[texts.data]
    first = inside[1:-1] & ~inside[:-2]
    last = inside[1:-1] & ~inside[2:]
    cuts = texts.offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(texts.data))]
    first[cuts] = inside[1:-1][cuts]
    last[cuts - 1] = inside[1:-1][cuts - 1]
    start = np.flatnonzero(first)
    return Words(start, np.flatnonzero(last) + 1, np.searchsorted(start, texts.offsets))


def hashes(texts: Texts, found: Words, fold: bool = True) -> np.ndarray:
    """A 64-bit hash of every word, the same wherever it stands; with ``fold`` A equals a."""
    up, down = _Powers.of(len(texts.data) + 1)
    sums = np.zeros(len(texts.data) + 1, np.uint64)
    np.cumsum((_ANY_CASE if fold else _EXACT)[texts.data] * up[: len(texts.data)], out=sums[1:])
    return mix((sums[found.end] - sums[found.start]) * down[found.start])


def shingles(hashed: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words and their row bounds.

    A text with fewer words is one shingle of all its words; one without words has none.
    """
    counts = np.diff(rows)
    end = np.repeat(rows[1:], counts)
    at = np.arange(len(hashed))
    total = np.zeros(len(hashed), np.uint64)
    for step in range(size):
        inside = at + step < end
        total[inside] += hashed[at[inside] + step] * np.uint64(pow(_NEXT_WORD, step + 1, 1 << 64))
    keep = at + size <= end
    keep[rows[:-1][(counts > 0) & (counts < size)]] = True
    bounds = np.concatenate([[0], np.cumsum(keep)])[rows]
    return mix(total[keep]), bounds


def lists(values: list[np.ndarray], kind: type = np.int64) -> pa.Array:
    """An Arrow list column with one list for each array."""
    offsets = np.concatenate([[0], np.cumsum([len(v) for v in values])]).astype(np.int32)
    flat = np.concatenate(values) if values else np.zeros(0)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.astype(kind, copy=False)))


def parts(column: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """The lists of an Arrow list column without nulls, as views of one array."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat, cut = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
    return [flat[cut[i] : cut[i + 1]] for i in range(len(column))]


def gathered(flat: np.ndarray, bounds: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``flat[bounds[i]:bounds[i + 1]]`` for each ``i`` in ``chosen``, joined, and their bounds."""
    lengths = np.diff(bounds)[chosen]
    new = np.concatenate([[0], np.cumsum(lengths)])
    return flat[np.arange(new[-1]) + np.repeat(bounds[:-1][chosen] - new[:-1], lengths)], new


def n_shared(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """How many values each set of ``a`` shares with each of ``b``, as a product of 0/1 matrices."""
    sizes = [len(x) for x in (*a, *b)]
    _, column = np.unique(np.concatenate([*a, *b]), return_inverse=True)
    row = np.repeat(np.arange(len(sizes)), sizes)
    often = np.bincount(column, minlength=1)[column] > 1  # the others are in no intersection
    column, row = column[often], row[often]
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    total = np.zeros((len(a), len(b)), np.float32)
    start = 0
    while start < len(column):
        stop = int(np.searchsorted(column, column[start] + 2048))
        _, local = np.unique(column[start:stop], return_inverse=True)
        member = np.zeros((len(sizes), local.max() + 1), np.float32)
        member[row[start:stop], local] = 1
        total += member[: len(a)] @ member[len(a) :].T
        start = stop
    return total


def first_linked(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix the first row of its component."""
    label = np.arange(len(linked))
    while True:
        least = np.minimum(label, np.where(linked, label, len(label)).min(axis=1))
        least = np.minimum(least, least[least])
        if (least == label).all():
            return label
        label = least
