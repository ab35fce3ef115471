"""Token ids in files that give back single documents fast.

A token file is a Parquet table of blocks. A block holds the ids of consecutive documents, each
compressed on its own with a Zstandard dictionary that all blocks share, and the places where
they start. One document is read by decompressing its own few bytes. The dictionary lies beside
the blocks, and each block names it by its hash.
"""

from __future__ import annotations

import functools
import hashlib
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickframe.llm.arrays import hashes, slices, words
from tickframe.llm.word_ids import WordIds

BLOCK_BYTES = 4 << 20
#: Documents and bytes of ids that the dictionary is trained on, and its size.
SAMPLE_DOCS, SAMPLE_BYTES, DICTIONARY_BYTES = 1000, 8 << 20, 64 << 10

_BLOCK = (
    "part int, block int, part_start long, dictionary string, doc_ids array<long>, n_tokens array<int>, "
    "starts array<int>, payload binary"
)


@functools.lru_cache(maxsize=1)
def _known_words(tokenizer_file: str) -> WordIds:
    """Word ids that all tasks of a Python worker share."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return WordIds(lambda distinct: [x.ids for x in tokenizer.encode_batch_fast(distinct, add_special_tokens=False)])


def _ids(batches: Iterator[pa.RecordBatch], tokenizer_file: str, end_id: int) -> Iterator[tuple[int | None, np.ndarray]]:
    """Each document's id and its token ids with the end id."""
    known = _known_words(tokenizer_file)
    end = np.array([end_id], "<u4")
    for batch in batches:
        names = batch.column("doc_id").to_pylist()
        for texts in slices(batch.column("text")):
            found = words(texts)
            ids, bounds = known.of(texts.data, found.start, found.end, hashes(texts, found, fold=False))
            cuts = bounds[found.rows]
            for row in range(len(texts)):
                own = ids[cuts[row] : cuts[row + 1]].astype("<u4")
                yield names[texts.first + row], np.concatenate([own, end])


def _trained(tokenizer_file: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        samples, size = [], 0
        for _, ids in _ids(batches, tokenizer_file, end_id):
            if size < SAMPLE_BYTES:
                samples.append(ids.tobytes())
                size += len(samples[-1])
        # Too few samples make no dictionary: documents are then compressed without one.
        room = min(DICTIONARY_BYTES, size // 10)
        made = b""
        if len(samples) >= 50 and room >= 1024:
            made = zstandard.train_dictionary(room, samples).as_bytes()
        yield pa.RecordBatch.from_pydict({"hash": [hashlib.sha256(made).hexdigest()], "bytes": [made]})

    return run


def _packed(tokenizer_file: str, end_id: int, dictionary: bytes):
    name = hashlib.sha256(dictionary).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(dict_data=shared)
        part, block, start = TaskContext.get().partitionId(), 0, 0
        doc_ids, counts, frames, size = [], [], [], 0

        def made() -> pa.RecordBatch:
            starts = np.concatenate([[0], np.cumsum([len(f) for f in frames])])
            row = [part, block, start, name, doc_ids, counts, starts.tolist(), b"".join(frames)]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.string(), pa.list_(pa.int64()), pa.list_(pa.int32()),
                     pa.list_(pa.int32()), pa.binary()]
            names = [field.split()[0] for field in _BLOCK.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds, strict=True)], names)

        for doc_id, ids in _ids(batches, tokenizer_file, end_id):
            doc_ids.append(doc_id)
            counts.append(len(ids))
            frames.append(compressor.compress(ids.tobytes()))
            size += len(frames[-1])
            if size >= BLOCK_BYTES:
                yield made()
                block, start = block + 1, start + sum(counts)
                doc_ids, counts, frames, size = [], [], [], 0
        if frames:
            yield made()

    return run


def write_token_file(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Write the ids of every document of ``docs`` to the new folder ``path``, in order of ``doc_id``.

    Texts are encoded without special tokens, and ``end_id`` follows each; null texts count as
    empty. Rows without an id come first, and rows that repeat one stand side by side. Words are
    encoded apart, which suits tokenizers that split at white space and drop it. ``tokenizer_file``
    must be readable on every executor.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    chosen = docs.select("doc_id").orderBy(F.xxhash64("doc_id")).limit(SAMPLE_DOCS).distinct()
    # Only the sample meets in one task; the documents are read by as many as ever.
    sample = docs.join(chosen, "doc_id").repartition(1).mapInArrow(_trained(tokenizer_file, end_id), "hash string, bytes binary")
    sample.write.parquet(f"{path}/dictionary")
    made = docs.sparkSession.read.parquet(f"{path}/dictionary").first()
    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    dictionary = bytes(made["bytes"]) if made else b""
    ordered.mapInArrow(_packed(tokenizer_file, end_id, dictionary), _BLOCK).write.parquet(f"{path}/blocks")


def _unpacked(dictionary: bytes):
    name = hashlib.sha256(dictionary).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        reader = zstandard.ZstdDecompressor(dict_data=shared)
        for batch in batches:
            for row in range(batch.num_rows):
                block = {c: batch.column(c)[row] for c in batch.schema.names}
                if block["dictionary"].as_py() != name:
                    raise ValueError("a block was written with another dictionary")
                payload = memoryview(block["payload"].as_buffer())
                starts, counts = block["starts"].values.to_numpy(), block["n_tokens"].values.to_numpy()
                ids = [reader.decompress(payload[a:b]) for a, b in zip(starts[:-1], starts[1:], strict=True)]
                joined = pa.array(np.frombuffer(b"".join(ids), "<u4").astype(np.int32))
                offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
                first = block["start"].as_py() + np.concatenate([[0], np.cumsum(counts[:-1], dtype=np.int64)])
                yield pa.RecordBatch.from_arrays(
                    [block["doc_ids"].values, pa.array(first), pa.array([zlib.crc32(x) for x in ids], pa.int64()),
                     pa.ListArray.from_arrays(offsets, joined)],
                    ["doc_id", "start", "ids_crc32", "ids"],
                )

    return run


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token file: ``doc_id, start, ids_crc32, ids``.

    ``start`` counts the ids of all documents before, and ``ids_crc32`` is taken over the ids as
    little-endian unsigned 32-bit integers.
    """
    made = spark.read.parquet(f"{path}/dictionary").first()
    blocks = spark.read.parquet(f"{path}/blocks")
    # One row for each part of the file is enough to say where its first document starts.
    length = F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b)
    parts = blocks.groupBy("part").agg(F.sum(length).alias("length"))
    earlier = W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("before"))
    blocks = blocks.join(parts, "part").withColumn("start", F.col("before") + F.col("part_start"))
    return blocks.select("start", "dictionary", "doc_ids", "n_tokens", "starts", "payload").mapInArrow(
        _unpacked(bytes(made["bytes"]) if made else b""), "doc_id long, start long, ids_crc32 long, ids array<int>"
    )
