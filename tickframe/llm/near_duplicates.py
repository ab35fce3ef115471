"""Near-duplicate documents by an inverted join over signature coordinates.

Every document has a set of word shingles and a MinHash signature: for each of 32 hash
functions the least hash of its set. Two documents agree in a coordinate as often as their
sets overlap. Documents are posted under each (coordinate, value) pair. Two documents that
are to agree in at least ``MATCHES`` coordinates must meet in the rarest of their postings,
so a document skips its ``MATCHES - 1`` most frequent ones, and drops out altogether if fewer
than ``MATCHES`` are shared with anyone. Passages that very many documents share therefore
bring nobody together. Documents that still meet, directly or through others, form a family;
within families collisions are counted, and pairs with enough of them are confirmed on their
full shingle sets. Equal sets are one node throughout, whatever their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.arrays import first_linked, hashes, lists, mix, n_shared, parts, shingles, slices, words
from tickframe.llm.blocks import block_pairs, with_blocks
from tickframe.llm.components import components
from tickframe.llm.tables import saved

COORDINATES = 32
#: Sets with a Jaccard similarity of 0.8 agree in 26 coordinates on average and in fewer than
#: 16 with a probability of 3 in 100,000.
MATCHES = 16
#: A task compares at most about so many documents, or shingles, with as many others.
BLOCK_ROWS, BLOCK_SHINGLES = 1500, 1_500_000
#: After so many turns one by one, the sets that are left are compared all at once.
PIVOTS = 20

_SEEDS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)
_SIGNATURE = "doc_id long, n_shingles long, set_a long, set_b long, signature array<long>"


def _sets(batch: pa.RecordBatch, size: int) -> Iterator[list[np.ndarray]]:
    """For each row of ``batch`` its distinct shingle hashes in ascending order, slice by slice."""
    for texts in slices(batch.column("text")):
        found = words(texts)
        grams, rows = shingles(hashes(texts, found), found.rows, size)
        yield [np.unique(grams[rows[row] : rows[row + 1]]) for row in range(len(texts))]


def _signed(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, first = batch.num_rows, 0
            count, key = np.zeros(n, np.int64), np.zeros((2, n), np.uint64)
            signature = np.zeros((n, COORDINATES), np.uint64)
            for sets in _sets(batch, size):
                sizes = np.array([len(grams) for grams in sets])
                count[first : first + len(sets)] = sizes
                filled, grams = np.flatnonzero(sizes), np.concatenate(sets)
                start, at = (np.cumsum(sizes) - sizes)[filled], first + filled
                first += len(sets)
                if not len(filled):
                    continue
                key[0, at], key[1, at] = (np.add.reduceat(x, start) for x in (grams, mix(grams ^ _SEEDS[0])))
                for k in range(COORDINATES):
                    hashed = grams * _SEEDS[k]
                    signature[at, k] = np.minimum.reduceat(hashed ^ (hashed >> np.uint64(32)), start)
            # The coordinate's number goes into its value, so one long names a posting.
            signature = list(mix(signature ^ _SEEDS).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(count), *map(pa.array, key.view(np.int64)), lists(signature)],
                ["doc_id", "n_shingles", "set_a", "set_b", "signature"],
            )

    return run


def _shingled(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = lists([grams.view(np.int64) for sets in _sets(batch, size) for grams in sets])
            rest = [batch.column(c) for c in ("node", "family", "blocks", "signature")]
            yield pa.RecordBatch.from_arrays([*rest, sets], ["node", "family", "blocks", "signature", "grams"])

    return run


def _first_alike(grams: list[np.ndarray], near: np.ndarray, percent: int) -> np.ndarray:
    """For each set a row of its component, over those pairs of ``near`` that overlap by ``percent``.

    Some sets are first compared one by one with all that are near them. Pairs that are then in one
    component need no comparison, so of a group of copies only the outliers are left.
    """
    size = np.array([len(x) for x in grams])
    value, column, n = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
    often = n[column] > 1  # the others are in no intersection
    column, row = column[often], np.repeat(np.arange(len(size)), size)[often]
    bounds = np.searchsorted(row, np.arange(len(size) + 1))
    label = np.arange(len(size))
    alike = lambda both, sizes: 100 * both >= percent * (sizes - both)
    for _ in range(PIVOTS):
        left = near.sum(axis=1)
        pivot = int(left.argmax())
        if not left[pivot]:
            return label
        inside = np.zeros(len(value), bool)
        inside[column[bounds[pivot] : bounds[pivot + 1]]] = True
        both = np.bincount(row[inside[column]], minlength=len(size))
        linked = near[pivot] & alike(both, size + size[pivot])
        near[pivot] = near[:, pivot] = False
        if linked.any():
            label[np.isin(label, label[linked])] = label[pivot]
            members = np.flatnonzero(label == label[pivot])
            near[np.ix_(members, members)] = False
    # No pair is left within a component, so one end of each lies outside the largest.
    rest = np.flatnonzero(near.any(axis=1))
    outside = rest[label[rest] != np.bincount(label).argmax()]
    if len(outside):
        few, all_ = ([column[bounds[i] : bounds[i + 1]] for i in rows] for rows in (outside, rest))
        pairs = np.ix_(outside, rest)
        linked = label[:, None] == label
        linked[pairs] |= near[pairs] & alike(n_shared(few, all_).astype(np.int64), size[outside][:, None] + size[rest])
        label = first_linked(linked | linked.T)
    return label


def _compared(percent: int):
    def run(table: pa.Table) -> pa.Table:
        """Link each document of a cell to one of its component there."""
        node, signatures = table.column("node").to_numpy(), np.stack(parts(table.column("signature")))
        agreed = np.zeros((len(node), len(node)), np.uint8)
        for values in signatures.T.copy():
            agreed += values[:, None] == values
        near = agreed >= MATCHES
        np.fill_diagonal(near, False)
        first = _first_alike(parts(table.column("grams")), near, percent)
        moved = first != np.arange(len(node))
        return pa.table({"a": node[moved], "b": node[first[moved]]})

    return run


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents whose shingle sets overlap by ``percent`` of their union or more.

    Takes ``doc_id`` (long) and ``text`` of ``docs``; other columns play no part. Words are
    told apart without regard to the case of A-Z. Texts with fewer than ``shingle_words``
    words are one shingle of all their words. Returns one row per row of ``docs``:
    ``doc_id, n_shingles, component_id, kept``. The component is named by the least id that
    can be reached over links, and the document with that id is kept. Null, empty and blank
    texts have no shingles and are linked with nothing; neither are rows without an id, whose
    component is null and which are kept. Rows that repeat an id count as one document.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = saved(docs.mapInArrow(_signed(shingle_words), _SIGNATURE), "near-duplicates")
    same_set = ["set_a", "set_b", "n_shingles"]
    nodes = saved(
        signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy(*same_set)
        .agg(F.min("doc_id").alias("node"), F.first("signature").alias("signature")),
        "near-duplicates",
    )
    families = _families(nodes)
    cells = _cells(docs, nodes, families, shingle_words)
    links = cells.groupBy("family", "cell").applyInArrow(_compared(percent), "a long, b long")
    found = components(links)
    classes = nodes.join(found, "node", "left").select(*same_set, F.coalesce("component", "node").alias("component"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return signed.join(classes, same_set, "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def _families(nodes: DataFrame) -> DataFrame:
    """``node, family`` of all nodes that meet another one in a posting they don't skip."""
    postings = nodes.select("node", F.explode("signature").alias("posting"))
    shared = postings.groupBy("posting").agg(F.count("*").alias("n")).where("n > 1")
    rarest = F.sort_array(F.collect_list(F.struct("n", "posting"))).alias("postings")
    posted = (
        postings.join(shared, "posting")
        .groupBy("node")
        .agg(rarest)
        .where(F.size("postings") >= MATCHES)
        .select("node", F.explode(F.expr(f"slice(postings, 1, size(postings) - {MATCHES - 1})")).alias("p"))
        .select("node", F.col("p.posting").alias("posting"))
    )
    posted = saved(posted, "near-duplicates")
    leaders = posted.groupBy("posting").agg(F.min("node").alias("leader"), F.count("*").alias("n")).where("n > 1")
    met = posted.join(leaders, "posting").select(F.col("node").alias("a"), F.col("leader").alias("b"))
    found = saved(components(met), "near-duplicates")
    return found.select("node", F.col("component").alias("family")).unionAll(
        found.select(F.col("component").alias("node"), F.col("component").alias("family")).distinct()
    )


def _cells(docs: DataFrame, nodes: DataFrame, families: DataFrame, shingle_words: int) -> DataFrame:
    """The members of each family with their shingles, dealt into cells of bounded size."""
    members = with_blocks(families.join(nodes, "node"), "family", BLOCK_ROWS, F.col("n_shingles") / BLOCK_SHINGLES)
    members = members.select("node", "family", "blocks", "signature")
    shingled = (
        docs.withColumnRenamed("doc_id", "node")
        .join(members, "node")
        .mapInArrow(
            _shingled(shingle_words), "node long, family long, blocks long, signature array<long>, grams array<long>"
        )
    )
    return block_pairs(shingled, "node").drop("blocks", "block")
