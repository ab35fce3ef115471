"""Scoring texts by the difference of two language models' losses.

One model is trained on texts of the wanted kind and one on the rest. A text that the first
finds easier to predict than the second resembles the wanted kind, whatever its language or
topic. Both models hold rates of words and of pairs of neighbouring words over one vocabulary,
which is that of the whole corpus and grows with it. So their counts are held by no single task:
words and pairs are dealt into buckets by hash, with the texts they stand in, and each bucket
counts its own and says what they cost each text. Only those that stand in very many texts
are counted beforehand, since each would fill a bucket; their number is bounded. Most pairs stand
in one text alone. These cost the same wherever they are, so every text is charged that for all it
has, and buckets return only how often the others stand elsewhere.

A shuffle holds a few bytes for each word or pair of a text, and never the texts themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.arrays import Texts, hashes, shingles, slices, words
from tickframe.llm.tables import saved

#: What stands in a hundredth of so many texts is taken to be common. This decides only where a
#: word or pair is counted, not its count.
SAMPLE_TEXTS = 2000
#: Entries of a bucket, one for each text that a word or pair stands in. With 40 bits of hash
#: beside the bucket's number, a few in a million share their counts with another.
BUCKET_ENTRIES = 1_000_000
#: Texts of a part are numbered in 16 bits.
PART_TEXTS = 1 << 16
#: Entries after which a part ends. Every bucket gets a row from every part, so parts should be large.
PART_ENTRIES = 2_000_000
#: Packed columns of small numbers.
SMALL = {"place": np.uint16, "n": np.int32, "more_rest": np.int32, "more_wanted": np.int32}
FIGURES = ["doc_id", "n_tokens", "n_grams", "rest", "wanted"]


def _occurrences(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words and pairs as ``row, gram``, and how many words each text has."""
    found = words(texts)
    single = hashes(texts, found)
    pairs, bounds = shingles(single, found.rows, 2)
    row = np.concatenate([np.repeat(np.arange(len(texts)), np.diff(x)) for x in (found.rows, bounds)])
    return row, np.concatenate([single, pairs]), np.diff(found.rows)


def _grams(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each text's different words and pairs as ``row, gram, n``, and the texts' words."""
    row, gram, sizes = _occurrences(texts)
    # One number holds the row and most bits of the gram, and is much faster to sort than two.
    bits = np.uint64(len(texts).bit_length())
    order = np.argsort(row.astype(np.uint64) << (np.uint64(64) - bits) | gram >> bits)
    row, gram = row[order], gram[order]
    new = np.flatnonzero(np.concatenate([np.ones(min(len(row), 1), bool), (np.diff(row) > 0) | (gram[1:] != gram[:-1])]))
    return row[new], gram[new], np.diff(np.append(new, len(row))), sizes


def _found(common: np.ndarray, gram: np.ndarray) -> np.ndarray:
    """The place of each gram in ``common``, or the length of that."""
    at = np.searchsorted(common, gram)
    at[np.append(common, np.uint64(0))[at] != gram] = len(common)
    return at


def _elsewhere(n: np.ndarray, wanted: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Occurrences on either side without a text's own ``n``, or each text would resemble the side it is on."""
    return counts - n * np.stack([~wanted, wanted])


def _bits(n: np.ndarray, elsewhere: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """What ``n`` occurrences in a text cost under the background's and the target's model.

    A side's rate is drawn to that of the whole corpus, as if one occurrence more had been both
    expected and found: what is too rare to tell the sides apart costs the same on both.
    """
    # There are no more different grams than grams, so these rates add up to at most 1.
    rate = (elsewhere.sum(axis=0) + 1) / (2 * totals.sum())
    return -n * np.log2(rate * (elsewhere + 1) / (totals[:, None] * rate + 1))


def _alone(totals: np.ndarray) -> np.ndarray:
    """What each occurrence of a gram costs that stands in no other text."""
    return _bits(np.ones(1), np.zeros((2, 1)), totals)[:, 0]


def _spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts each gram stands."""
    for batch in batches:
        for texts in slices(batch.column("text")):
            gram, n = np.unique(_grams(texts)[1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(gram.view(np.int64)), pa.array(n)], ["gram", "n"])


def _counted(common: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How often each common gram stands on either side, and after them all others together."""
        counts = np.zeros((2, len(common) + 1))
        for batch in batches:
            wanted = batch.column("wanted").to_numpy(zero_copy_only=False)
            for texts in slices(batch.column("text")):
                row, gram, _ = _occurrences(texts)
                at, side = _found(common, gram), wanted[texts.first + row]
                for k in range(2):
                    counts[k] += np.bincount(at[side == k], minlength=len(common) + 1)
        at = np.arange(len(common) + 1)
        yield pa.RecordBatch.from_arrays([pa.array(at), *map(pa.array, counts.astype(np.int64))], ["at", "rest", "wanted"])

    return run


def _packed(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """The runs ``values[cuts[i]:cuts[i + 1]]``, each as the bytes of its values."""
    offsets = (cuts * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())])


def _unpacked(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """The values of all runs of a column that ``_packed`` made."""
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _compressed(table: pa.Table) -> pa.Table:
    """``table`` with its packed small numbers compressed, for a shuffle.

    Bytes of equal rank go together, as most of the higher ones are zero. Places ascend, so they
    are written as steps.
    """
    squeeze = zstandard.ZstdCompressor(level=1).compress
    for name in set(SMALL) & set(table.column_names):
        cells = []
        for cell in table.column(name).to_pylist():
            values = np.frombuffer(cell, SMALL[name])
            if name == "place":
                values = np.diff(values, prepend=np.uint16(0))
            cells.append(squeeze(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()))
        table = table.set_column(table.column_names.index(name), name, pa.array(cells, pa.binary()))
    return table


def _decompressed(table: pa.Table) -> pa.Table:
    restore = zstandard.ZstdDecompressor().decompress
    for name in set(SMALL) & set(table.column_names):
        cells, size = [], np.dtype(SMALL[name]).itemsize
        for cell in table.column(name).to_pylist():
            values = np.frombuffer(np.frombuffer(restore(cell), np.uint8).reshape(size, -1).T.tobytes(), SMALL[name])
            cells.append((np.cumsum(values, dtype=np.uint16) if name == "place" else values).tobytes())
        table = table.set_column(table.column_names.index(name), name, pa.array(cells, pa.binary()))
    return table


def _dealt(common: np.ndarray, counts: np.ndarray, totals: np.ndarray, buckets: int):
    def part(first: int, entries: list[tuple[np.ndarray, ...]], figures: list[tuple[pa.Array, ...]]) -> pa.RecordBatch:
        """A row for each bucket; one also gets the texts' own figures."""
        place, gram, n = (np.concatenate(x) for x in zip(*entries, strict=True))
        figures = [pa.concat_arrays(x) for x in zip(*figures, strict=True)]
        bucket = ((gram >> np.uint64(40)) % np.uint64(buckets)).astype(np.min_scalar_type(buckets))
        order = np.argsort(bucket, kind="stable")
        cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
        own = np.zeros(buckets + 1, np.int32)
        own[first // 64 % buckets + 1 :] = len(figures[0])
        low, high = gram.astype(np.uint32), (gram >> np.uint64(32)).astype(np.uint8)
        table = pa.table(
            [
                pa.array(np.arange(buckets, dtype=np.int32)),
                pa.array(np.full(buckets, first)),
                *(_packed(x[order], cuts) for x in (place, n, low, high)),
                *(pa.ListArray.from_arrays(pa.array(own), x) for x in figures),
            ],
            ["bucket", "part", "place", "n", "low", "high", *FIGURES],
        )
        return _compressed(table).combine_chunks().to_batches()[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The grams of a part of the texts by bucket."""
        first = TaskContext.get().partitionId() << 40
        for batch in (b.slice(i, PART_TEXTS) for b in batches for i in range(0, b.num_rows, PART_TEXTS)):
            flags = batch.column("wanted").to_numpy(zero_copy_only=False)
            entries, figures, n_entries, n_texts = [], [], 0, 0
            for texts in slices(batch.column("text")):
                row, gram, n, sizes = _grams(texts)
                at, side = _found(common, gram), flags[texts.first + row]
                known = at < len(common)
                bits = _bits(n[known], _elsewhere(n[known], side[known], counts[:, at[known]]), totals)
                others = np.bincount(row[~known], n[~known], minlength=len(texts))
                bits = [np.bincount(row[known], b, minlength=len(texts)) + others * a for b, a in zip(bits, _alone(totals), strict=True)]
                n_grams = np.bincount(row, n, minlength=len(texts)).astype(np.int64)
                figures.append((batch.column("doc_id").slice(texts.first, len(texts)), *map(pa.array, (sizes, n_grams, *bits))))
                row, gram, n = row[~known] + n_texts, gram[~known], np.where(side, -n, n)[~known]
                entries.append((row.astype(np.uint16), gram, n.astype(np.int32)))
                n_entries, n_texts = n_entries + len(row), n_texts + len(texts)
                if n_entries >= PART_ENTRIES:
                    yield part(first, entries, figures)
                    first += n_texts
                    entries, figures, n_entries, n_texts = [], [], 0, 0
            if n_texts:
                yield part(first, entries, figures)
                first += n_texts

    return run


def _costed(totals: np.ndarray):
    def run(table: pa.Table) -> pa.Table:
        """How often each gram of a bucket that others share stands elsewhere on either side, for every part of the texts.

        What that costs is not added up by text here: how many sums a text has would then depend on the
        number of buckets.
        """
        gram = _unpacked(table.column("high"), np.uint8).astype(np.uint64) << np.uint64(32) | _unpacked(table.column("low"), np.uint32)
        _, at = np.unique(gram, return_inverse=True)
        del gram
        n = _unpacked(table.column("n"), np.int32)
        wanted, n = n < 0, np.abs(n)
        counts = np.stack([np.bincount(at, n * (wanted == k)) for k in range(2)])
        shared = np.bincount(at, minlength=1)[at] > 1
        cuts = np.cumsum([0, *(len(x) for x in table.column("high").to_pylist())])
        cuts = np.concatenate([[0], np.cumsum(shared)])[cuts]
        at, n, wanted = at[shared], n[shared], wanted[shared]
        more = _elsewhere(n, wanted, counts[:, at]).astype(np.int32)
        place = _unpacked(table.column("place"), np.uint16)[shared]
        found = table.select(["part", *FIGURES])
        for name, values in (("place", place), ("n", n), ("more_rest", more[0]), ("more_wanted", more[1])):
            found = found.append_column(name, _packed(values, cuts))
        return found

    return run


def _summed(totals: np.ndarray):
    def run(table: pa.Table) -> pa.Table:
        """The figures of a part's texts, with what shared grams cost them beyond grams that stand alone."""
        figures = {c: table.column(c).combine_chunks().flatten() for c in FIGURES}
        place, n = _unpacked(table.column("place"), np.uint16), _unpacked(table.column("n"), np.int32)
        elsewhere = np.stack([_unpacked(table.column(c), np.int32) for c in ("more_rest", "more_wanted")])
        more = (_bits(n, elsewhere, totals) - n * _alone(totals)[:, None]).astype(np.float32)
        for c, bits in zip(("rest", "wanted"), more, strict=True):
            figures[c] = pa.array(figures[c].to_numpy() + np.bincount(place, bits, minlength=len(figures[c])))
        return pa.table(figures)

    return run


def _flagged(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``docs``, stored once, with a column ``wanted`` that says whether their ids are among those of ``wanted``.

    Only ids are shuffled to find that out. The answer is a bit for each text, in a table small
    enough to be sent to the texts where a list of ids would be too large.
    """
    docs = saved(docs.select("doc_id", "text").withColumn("at", F.monotonically_increasing_id()), "language-models", "zstd")
    chosen = docs.select("doc_id", "at").join(wanted.select("doc_id").distinct(), "doc_id", "left_semi")
    bits = chosen.groupBy(F.shiftright("at", 6).alias("block")).agg(F.expr("bit_or(shiftleft(1L, int(at % 64)))").alias("bits"))
    # Once stored, its size is known, and Spark can broadcast it.
    bits = saved(bits, "language-models")
    flag = F.coalesce(F.getbit("bits", (F.col("at") % 64).cast("int")) == 1, F.lit(False))
    return docs.join(bits, F.shiftright("at", 6) == F.col("block"), "left").select("doc_id", "text", flag.alias("wanted"))


def scored_texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """How much more each text resembles the ``wanted`` documents than all others.

    Takes ``doc_id, text`` of ``docs`` and ``doc_id`` of ``wanted``. Both models are counted on
    every text of ``docs``, the target's on the wanted ones and the background's on the rest, but
    for the text that is scored. Words are told apart without regard to the case of A-Z. Returns
    one row per row: ``doc_id``; ``n_tokens``, its words; each model's mean loss in bits over its
    words and pairs; and ``score``, the target's less the background's: the lower, the nearer.
    Null, empty and blank texts have no tokens and score 0.
    """
    kind = dict(docs.dtypes)["doc_id"]
    docs = _flagged(docs, wanted)
    share = min(1.0, SAMPLE_TEXTS / max(docs.count(), 1))
    spread = docs.sample(share, seed=7).select("text").mapInArrow(_spread, "gram long, n long")
    common = spread.groupBy("gram").agg(F.sum("n").alias("n")).where(F.col("n") >= SAMPLE_TEXTS // 100).toArrow()
    common = np.sort(common.column("gram").to_numpy().view(np.uint64))
    counts = docs.select("text", "wanted").mapInArrow(_counted(common), "at long, rest long, wanted long")
    counts = counts.groupBy("at").agg(F.sum("rest").alias("rest"), F.sum("wanted").alias("wanted")).orderBy("at").toArrow()
    counts = np.stack([counts.column(c).to_numpy() for c in ("rest", "wanted")]).astype(float)
    totals = counts.sum(axis=1)
    buckets = 1 + int(counts[:, -1:].sum() / BUCKET_ENTRIES)
    figures = f"doc_id array<{kind}>, n_tokens array<long>, n_grams array<long>, rest array<double>, wanted array<double>"
    entries = "bucket int, part long, place binary, n binary, low binary, high binary"
    dealt = docs.mapInArrow(_dealt(common, counts, totals, buckets), f"{entries}, {figures}")
    costed, summed = _costed(totals), _summed(totals)
    costs = dealt.groupBy("bucket").applyInArrow(
        lambda table: _compressed(costed(_decompressed(table))),
        f"part long, {figures}, place binary, n binary, more_rest binary, more_wanted binary",
    )
    texts = costs.groupBy("part").applyInArrow(
        lambda table: summed(_decompressed(table)), f"doc_id {kind}, n_tokens long, n_grams long, rest double, wanted double"
    )
    target, background = (F.col(c) / F.greatest("n_grams", F.lit(1)) for c in ("wanted", "rest"))
    return texts.select(
        "doc_id", "n_tokens", target.alias("target_loss"), background.alias("background_loss"), (target - background).alias("score")
    )
