"""Comparing all members of a group with each other without holding the group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_blocks(members: DataFrame, group: str, rows: int, load: Column | None = None) -> DataFrame:
    """``members`` with the number of ``blocks`` that their group needs.

    A block has about ``rows`` members, and fewer if their ``load``, a share of what a block may
    hold, adds up to more than 1.
    """
    needed = F.count("*") / rows
    if load is not None:
        needed = F.greatest(needed, F.sum(load))
    sizes = members.groupBy(group).agg(F.ceil(needed).alias("blocks"))
    return members.join(sizes, group)


def block_pairs(members: DataFrame, key: str) -> DataFrame:
    """Each member once for every pair of blocks that its own ``block`` is in, named by ``cell``.

    A task that gets a cell holds two blocks, or one that is paired with itself; all cells of a
    group together hold every pair of its members.
    """
    members = members.withColumn("block", F.pmod(F.xxhash64(key), F.col("blocks")))
    cells = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
        lambda other: F.least(other, "block") * F.col("blocks") + F.greatest(other, "block"),
    )
    return members.withColumn("cell", F.explode(cells))
