"""Near-duplicate vectors by a forest of random-projection trees.

A tree splits the vectors at the median of their products with a random direction, and its
parts again, until they are small. Vectors near a split go to both sides, so that neighbours
rarely part, and those that do meet in another tree. Vectors in the same leaf are compared
exactly. Trees are laid out on a bounded sample, as that only decides where splits lie; every
vector runs through them and is compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.arrays import first_linked, lists, n_shared, parts
from tickframe.llm.blocks import block_pairs, with_blocks
from tickframe.llm.components import components
from tickframe.llm.tables import saved

TREES = 5
LEAF_ROWS = 500
BLOCK_ROWS = 1500
#: Vectors that the trees are laid out on. Leaves hold at least 8 of them, so with far more than
#: a million vectors a larger sample keeps leaves small; results do not depend on it.
SAMPLE_ROWS = 20_000


@dataclass
class _Split:
    direction: np.ndarray
    at: float
    low: _Split | int
    high: _Split | int


def _units(vectors: list[np.ndarray], width: int) -> np.ndarray:
    """Vectors as rows of length one in double precision, filled up with zeros to ``width``."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors, strict=True):
        row[: len(vector)] = vector
    # Dividing by the largest component first keeps squares of extreme values finite.
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _forest(sample: np.ndarray, total: int, margin: float, seed: int = 11) -> list[_Split | int]:
    """``TREES`` trees over ``sample``, for leaves of about ``LEAF_ROWS`` among ``total`` vectors."""
    random = np.random.default_rng(seed)
    small = max(8.0, LEAF_ROWS * len(sample) / max(total, 1))
    leaves = iter(range(1 << 31))

    def grown(rows: np.ndarray) -> _Split | int:
        if len(rows) > small:
            direction = random.standard_normal(sample.shape[1])
            direction /= np.linalg.norm(direction)
            along = sample[rows] @ direction
            at = float(np.median(along))
            low, high = rows[along <= at + margin], rows[along > at - margin]
            # Copies that differ by less than the margin can't be split: they stay one leaf.
            if max(len(low), len(high)) < 0.9 * len(rows):
                return _Split(direction, at, grown(low), grown(high))
        return next(leaves)

    return [grown(np.arange(len(sample))) for _ in range(TREES)]


def _leaves(tree: _Split | int, units: np.ndarray, margin: float) -> list[tuple[int, np.ndarray]]:
    """Each leaf of a tree with the rows of ``units`` in it."""
    found, open_ = [], [(tree, np.arange(len(units)))]
    while open_:
        node, rows = open_.pop()
        if isinstance(node, int):
            found.append((node, rows))
        elif len(rows):
            along = units[rows] @ node.direction
            open_ += [(node.low, rows[along <= node.at + margin]), (node.high, rows[along > node.at - margin])]
    return found


def _routed(forest: list[_Split | int], width: int, margin: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            units = _units(parts(batch.column("embedding")), width)
            found = [pair for tree in forest for pair in _leaves(tree, units, margin)]
            row = np.concatenate([rows for _, rows in found])
            leaf = np.concatenate([np.full(len(rows), name) for name, rows in found])
            order = np.lexsort((leaf, row))
            cuts = np.searchsorted(row[order], np.arange(1, batch.num_rows))
            leaves = lists(np.split(leaf[order], cuts))
            yield pa.RecordBatch.from_arrays([*batch.columns, leaves], [*batch.schema.names, "leaves"])

    return run


def _compared(least_cosine: float):
    def run(table: pa.Table) -> pa.Table:
        """Count each vector's links in a leaf and hang it on the first of its component there."""
        node, block = table.column("node").to_numpy(), table.column("block").to_numpy()
        copies, leaf = table.column("copies").to_numpy(), table.column("leaf")[0].as_py()
        vectors, leaves = parts(table.column("embedding")), parts(table.column("leaves"))
        length = np.array([len(v) for v in vectors])
        units = _units(vectors, length.max())
        linked = (units @ units.T >= least_cosine) & (length[:, None] == length)
        np.fill_diagonal(linked, False)
        first = first_linked(linked)
        # A pair counts in the first leaf that has both, and there in one pair of blocks.
        earlier = [x[x < leaf] for x in leaves]
        counted = linked & (n_shared(earlier, earlier) == 0)
        if (block != block[0]).any():
            counted &= block[:, None] != block
        return pa.table({"node": node, "links": counted @ copies, "first": node[first]})

    return run


def similar_vectors(vectors: DataFrame, least_cosine: float = 0.95) -> DataFrame:
    """Groups of vectors with a cosine of ``least_cosine`` or more, in double precision.

    Takes ``vec_id`` (long) and ``embedding`` (array of float) of ``vectors``; other columns play
    no part. Returns one row per row: ``vec_id, n_links, component_id, kept``, with the number of
    other vectors linked directly, the least id that links lead to, and whether that is the
    vector's own. Vectors that are null, empty or zero or have null or non-finite components are
    linked with nothing, as are those of different lengths with each other. Equal vectors are
    linked and go through the trees as one. Rows without an id have no component and are kept.
    """
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce(~odd & F.exists("embedding", lambda x: x != 0), F.lit(False)) & F.col("vec_id").isNotNull()
    classes = vectors.where(usable).groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    classes = saved(classes, "similar-vectors")
    total, width = classes.agg(F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(1))).first()
    # Across a random direction, vectors just similar enough lie about twice as far apart. Wider
    # overlaps copy each vector into ever more leaves; a pair that one tree parts meets in another.
    margin = 0.5 * float(np.sqrt(max(0.0, 2 - 2 * least_cosine) / width))
    sample = classes.orderBy(F.xxhash64("node"), "node").limit(SAMPLE_ROWS).select("embedding").toArrow()
    forest = _forest(_units(parts(sample.column(0)), width) if total else np.zeros((0, width)), total, margin)
    routed = classes.mapInArrow(
        _routed(forest, width, margin), "embedding array<float>, node long, copies long, leaves array<long>"
    )
    routed = saved(routed, "similar-vectors").withColumn("leaf", F.explode("leaves"))
    cells = block_pairs(with_blocks(routed, "leaf", BLOCK_ROWS), "node")
    compared = cells.groupBy("leaf", "cell").applyInArrow(_compared(least_cosine), "node long, links long, first long")
    compared = saved(compared, "similar-vectors")
    found = components(compared.select(F.col("node").alias("a"), F.col("first").alias("b")))
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    classes = classes.join(links, "node", "left").join(found, "node", "left")
    classes = classes.select(
        "embedding",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component"),
    )
    joined = vectors.withColumn("key", F.when(usable, F.col("embedding"))).drop("embedding")
    joined = joined.join(classes, F.col("key") == F.col("embedding"), "left")
    component = F.when(F.col("vec_id").isNotNull(), F.coalesce("component", "vec_id"))
    return joined.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )
