"""A Merkle manifest of a table: one root hash for all rows, and for each row the proof of its place.

Rows become leaves, and every two consecutive nodes become their parent's hash, first within each
group and then over the groups' roots. The tree is built by nested roll-ups: in blocks of
consecutive leaves, the binary digits of a leaf's rank are grouped away one after another, and each
new node takes its parts in as a struct. A block thus ends as one row that holds its whole subtree,
from which the proofs of its leaves are unfolded in place. Roots of blocks are leaves of the next
tier, with as many rows fewer as a block has leaves; each block meets its own way to the top in one
join.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.llm.tables import saved
from tickframe.operators.sequence import SeriesLayout, number_rows

#: Levels of a block's tree; a block holds up to 2 to this power leaves.
LEVELS = 8
_PROOF = "array<struct<before:string,after:string>>"


def digest(*texts: Column) -> Column:
    """Lower-case hex SHA-256 of the texts put together."""
    return F.sha2(F.concat(*texts).cast("binary"), 256)


def leaf(*values: Column | str) -> Column:
    """The hash of one row: each value with its length in bytes before it, or ``-`` where null.

    The lengths keep rows apart whose values differ only in where one ends and the next begins.
    """

    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return digest(*(field(F.col(v) if isinstance(v, str) else v) for v in values))


def folded(own: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, own, lambda node, step: digest(step.before, node, step.after))


def proof_digest(proof: Column) -> Column:
    """A hash of all siblings in a proof, from the leaf's level up."""
    return digest(F.array_join(F.transform(proof, lambda step: F.concat(step.before, step.after)), ""))


def _rolled_up(nodes: DataFrame) -> DataFrame:
    """Blocks of ``tree, rank, size, hash, own`` nodes as one row each, with the subtree in ``node``."""
    digits = [f"digit{level}" for level in reversed(range(LEVELS))]
    bits = [F.getbit("rank", F.lit(level)).alias(f"digit{level}") for level in reversed(range(LEVELS))]
    block = F.shiftright("rank", LEVELS).alias("block")
    rows = nodes.select("tree", block, "size", *bits, F.struct("hash", "own").alias("node"))
    # Each grouping's keys hold these two: one shuffle does for all.
    rows = rows.repartition("tree", "block")
    for level in range(LEVELS):
        digit = digits.pop()
        runs = [F.collect_list(F.when(F.col(digit) == value, F.col("node"))) for value in (0, 1)]
        rows = rows.groupBy("tree", "block", "size", *digits).agg(F.concat(*runs).alias("parts"))
        hashes = F.array_join("parts.hash", "")
        above = F.when(F.col("size") > 1 << level, digest(hashes)).otherwise(hashes)
        rows = rows.select("tree", "block", "size", *digits, F.struct(above.alias("hash"), "parts").alias("node"))
    return rows


def _parts(hashed: Column) -> Callable[[Column], Column]:
    """For a node with its proof, its parts with theirs; one step longer where parts were ``hashed``."""

    def of(entry: Column) -> Column:
        below = entry.node.parts

        def part(node: Column, at: Column) -> Column:
            before = F.when(at == 1, below[0].hash).otherwise("")
            after = F.when((at == 0) & (F.size(below) == 2), F.get(below, F.lit(1)).hash).otherwise("")
            step = F.array(F.struct(before.alias("before"), after.alias("after")))
            proof = F.when(hashed, F.concat(step, entry.proof)).otherwise(entry.proof)
            return F.struct(node.alias("node"), proof.alias("proof"))

        return F.transform(below, part)

    return of


def _unfolded(blocks: DataFrame) -> DataFrame:
    """The leaves in the blocks' ``node`` as ``own, hash, proof``; ``proof`` of a block continues theirs."""
    rows = blocks.withColumn("nodes", F.array(F.struct("node", "proof")))
    for level in reversed(range(LEVELS)):
        rows = rows.withColumn("nodes", F.flatten(F.transform("nodes", _parts(F.col("size") > 1 << level))))
    rows = rows.select("subroot", "root", F.explode("nodes").alias("leaf"))
    return rows.select("leaf.node.own", "leaf.node.hash", "leaf.proof", "subroot", "root")


def _proved(nodes: DataFrame, joined: bool = False) -> DataFrame:
    """``own, hash, proof, subroot, root`` for the nodes of all trees.

    ``nodes`` has the ``tree`` of each node, its ``rank`` in it and the tree's ``size``. Once every
    tree is a single node, these are ``joined`` as the nodes of one more tree.
    """
    most, count = nodes.agg(F.max("size"), F.count("*")).first()
    if (most or 0) > 1:
        blocks = saved(_rolled_up(nodes), "merkle")
        size = F.shiftright(F.col("size") + (1 << LEVELS) - 1, LEVELS).alias("size")
        own = F.struct("tree", "block").alias("own")
        above = _proved(blocks.select("tree", F.col("block").alias("rank"), size, "node.hash", own), joined)
        return _unfolded(blocks.join(above.select("own.*", "proof", "subroot", "root"), ["tree", "block"]))
    if joined:
        return nodes.select("own", "hash", F.array().cast(_PROOF).alias("proof"), F.lit("").alias("subroot"), F.col("hash").alias("root"))
    own = F.struct("own", "hash").alias("own")
    trees = nodes.select(F.lit(0).alias("tree"), F.col("tree").alias("rank"), F.lit(count).alias("size"), "hash", own)
    return _proved(trees, joined=True).select("own.*", "proof", F.col("hash").alias("subroot"), "root")


def manifest(
    docs: DataFrame, columns: tuple[str, ...], key: str = "doc_id", group: str = "lang", kept: tuple[str, ...] = ()
) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``leaf``, ``proof``, ``subroot``, ``root`` and ``kept``.

    A leaf hashes ``columns``. Leaves of a group ascend by ``key``, null keys last and equal keys by
    hash; rows that are equal in all of ``columns`` are leaves of their own. Groups follow each other
    by name, null first. ``proof`` lists what stands before and after a leaf's node at each level, up
    to the root; ``folded`` leads from a leaf and its proof to the root, and shows whether a row is
    still as it was. ``kept`` is a struct of the columns of ``docs`` named by that argument; all
    others are left out, so their names clash with nothing. Texts are hashed where they are read,
    however long, and never shuffled. An empty table gives an empty manifest.
    """
    extra = F.struct(F.lit(None).cast("boolean").alias("_"), *kept).alias("kept")
    leaves = docs.select(F.col(key).alias("key"), F.col(group).alias("name"), leaf(*columns).alias("hash"), extra)
    ranked = number_rows(leaves, SeriesLayout("name", ("key", "hash")), "rank")
    sizes = ranked.groupBy("name").agg(F.count("*").alias("size")).withColumn("all", F.lit(0))
    trees = number_rows(sizes, SeriesLayout("all", (F.col("name").asc_nulls_first(),)), "tree")
    trees = trees.select(F.col("name").alias("tree_name"), "size", "tree")
    nodes = ranked.join(trees, F.col("name").eqNullSafe(F.col("tree_name")))
    nodes = nodes.select("tree", "rank", "size", "hash", F.struct("key", "kept").alias("own"))
    return _proved(nodes).select(
        F.col("own.key").alias(key), F.col("hash").alias("leaf"), "proof", "subroot", "root",
        F.col("own.kept").dropFields("_").alias("kept") if kept else F.lit(None).alias("kept"),
    )
