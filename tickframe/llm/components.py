"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.tables import saved


def _towards_least(links: DataFrame, larger_only: bool) -> DataFrame:
    """Hang the neighbours of every node on the least of them and the node itself.

    ``links`` holds each link from its larger node ``a`` to its smaller node ``b``. With
    ``larger_only`` a node moves its larger neighbours, else itself and its smaller ones.
    """
    if larger_only:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        moved = (
            links.select(F.col("b").alias("a"), F.col("a").alias("node"))
            .join(least, "a")
            .select(F.col("node").alias("a"), F.col("least").alias("b"))
        )
    else:
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        moved = moved.unionAll(least.select("a", F.col("least").alias("b")))
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """For links ``(a, b)`` of long ids, the least id of every linked node's component.

    Returns ``node, component`` for all nodes but the least one of each component. Links to
    itself or with a null end are ignored. Both steps of a pass keep components as they are
    and shorten the ways to the least node, so the number of passes grows with the logarithm
    of the number of nodes; node groups meet only in aggregations and joins.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    links = saved(links, "components")
    while True:
        ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionAll(
            links.select("b", F.lit(0), F.lit(1))
        )
        longer = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
        # Done when every node has one link, to a node that has none.
        if longer.where("up > 1 OR (up = 1 AND down = 1)").isEmpty():
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        links = saved(_towards_least(_towards_least(links, larger_only=True), larger_only=False), "components")
