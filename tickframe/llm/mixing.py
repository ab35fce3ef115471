"""Mixing the sources of a corpus to target weights, in blocks of words.

The words of each source, document after document, are packed into blocks of fixed length.
Every output shard draws its source for each of its slots, so that its counts per source are
multinomial. The slots of a source run through its blocks in a pseudorandom order, and start
over with the first block when all are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tickframe.llm.tables import saved

WHITE = " \t\n\x0b\f\r"
#: Groups that a source's documents are dealt into, so that no task orders a whole source.
GROUPS = 4096
_CELLS = 1024
_ROUNDS = 12


def n_words(text: str) -> Column:
    """Words of a text, set apart by spaces and the control characters 9 to 13; 0 for null."""
    spaced = F.translate(F.coalesce(text, F.lit("")), WHITE, " " * len(WHITE))
    return F.size(F.array_remove(F.split(spaced, " "), "")).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2
) -> DataFrame:
    """What the mix takes of each source: ``source, source_size, number, target``.

    The sources in order of their names, null last, have ``weights``, over and over. Together
    they get ``share`` times all words; what would take a source beyond ``most`` times its own
    size goes to the others by their weights. ``sizes`` has ``source, size`` rows.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    number = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last()))
    sources = sources.select("*", number.alias("number")).withColumn(
        "weight", F.get(cycle, (F.col("number") - 1) % len(weights))
    )
    limit = most * F.col("source_size")
    # In this order sources reach their limits as the level, words for each unit of weight, rises.
    order = W.orderBy(limit / F.col("weight"), "number")
    before = F.coalesce(F.sum(limit).over(order.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, W.unboundedFollowing))
    budget = share * F.sum("source_size").over(W.partitionBy())
    return sources.withColumn("level", (budget - before) / open_weight).select(
        "source", "source_size", "number",
        F.least(limit, F.col("weight") * F.max("level").over(W.partitionBy())).alias("target"),
    )


def _placed(docs: DataFrame) -> DataFrame:
    """Documents with their size, their source's number and the place of their first word in it."""
    group = F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(GROUPS))
    groups = docs.groupBy("number", group.alias("group")).agg(F.sum("size").alias("words"))
    earlier = W.partitionBy("number").orderBy("group").rowsBetween(W.unboundedPreceding, -1)
    groups = groups.select("number", "group", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("group_start"))
    within = W.partitionBy("number", "group").orderBy("doc_id", "text_key").rowsBetween(W.unboundedPreceding, -1)
    start = F.col("group_start") + F.coalesce(F.sum("size").over(within), F.lit(0))
    return docs.withColumn("group", group).join(groups, ["number", "group"]).withColumn("start", start).drop(
        "group", "group_start"
    )


def _permuted(index: Column, n: Column, *key: Column) -> Column:
    """``index`` under a pseudorandom permutation of 0 to ``n`` - 1.

    In each round an index and its mirror image about a random point change places or not.
    """

    def swap(at: Column, turn: Column) -> Column:
        mirror = F.pmod(F.xxhash64(turn, *key) % n - at, n)
        return F.when(F.xxhash64(turn, F.greatest(at, mirror), *key) % 2 == 0, mirror).otherwise(at)

    return F.aggregate(F.array(*(F.lit(i) for i in range(_ROUNDS))), index, swap)


def drawn_blocks(sources: DataFrame, block_words: int = 64, shard_blocks: int = 4096, seed: int = 7) -> DataFrame:
    """The mix as rows ``shard, number, turn, block``: each output shard's blocks by source.

    ``turn`` counts how often the source's blocks had all been used before. A source's slots in
    all shards come to its target: what the draws give it beyond that is left out, and what
    they leave it short of goes to one last shard. ``sources`` comes from ``source_targets``.
    """
    n_blocks = F.ceil(F.col("source_size") / block_words)
    quota = F.round(F.col("target") / F.col("source_size") * n_blocks).cast("long")
    sources = sources.where("source_size > 0").select("number", n_blocks.alias("n_blocks"), quota.alias("quota"))
    upto = F.sum("quota").over(W.orderBy("number"))
    sources = saved(sources.withColumn("upto", upto).where("quota > 0"), "mixing")
    total = sources.agg(F.coalesce(F.max("upto"), F.lit(0))).first()[0]
    # Each slot draws a number below the total; sources own as many numbers as their quota.
    slots = sources.sparkSession.range(total).select(
        F.floor(F.col("id") / shard_blocks).alias("shard"),
        F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(max(total, 1))).alias("draw"),
    )
    cell = max(1, total // _CELLS)
    owned = sources.select(
        "number", (F.col("upto") - F.col("quota")).alias("low"), F.col("upto").alias("high")
    ).withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") / cell), F.floor((F.col("high") - 1) / cell))))
    counts = (
        slots.withColumn("cell", F.floor(F.col("draw") / cell))
        .join(owned, "cell")
        .where("low <= draw AND draw < high")
        .groupBy("shard", "number")
        .agg(F.count("*").alias("n"))
    )
    last = sources.select(F.lit(total // shard_blocks + 1).alias("shard"), "number", F.col("quota").alias("n"))
    earlier = W.partitionBy("number").orderBy("shard").rowsBetween(W.unboundedPreceding, -1)
    runs = counts.unionByName(last).withColumn("first", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    runs = runs.join(sources, "number").withColumn("stop", F.least(F.col("first") + F.col("n"), F.col("quota")))
    slot = F.explode(F.sequence(F.col("first"), F.col("stop") - 1)).alias("slot")
    # A run is one short row that stands for thousands of slots: without a fixed number of partitions
    # Spark would judge them by their size and put all in one.
    partitions = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = runs.where("first < stop").repartition(partitions, "shard", "number")
    picked = runs.select("shard", "number", "n_blocks", slot)
    return picked.select(
        "shard", "number", F.floor(F.col("slot") / F.col("n_blocks")).alias("turn"),
        _permuted(F.col("slot") % F.col("n_blocks"), F.col("n_blocks"), F.col("number"), F.lit(seed)).alias("block"),
    )


def _planned(docs: DataFrame, block_words: int) -> tuple[DataFrame, DataFrame]:
    """Sized documents with their source's figures, and the runs of words taken of them."""
    sizes = saved(
        docs.select("doc_id", "source", F.xxhash64("text").alias("text_key"), n_words("text").alias("size")).distinct(),
        "mixing",
    )
    sources = saved(source_targets(sizes), "mixing")
    known = sources.select(F.col("source").alias("name"), "source_size", "number", "target")
    sizes = sizes.join(known, F.col("source").eqNullSafe(F.col("name"))).drop("name")
    placed = _placed(sizes)
    blocks = F.sequence(
        F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.col("size") - 1) / block_words)
    )
    pieces = placed.where("size > 0").select("doc_id", "text_key", "number", "start", "size", F.explode(blocks).alias("block"))
    low = F.greatest(F.col("block") * block_words - F.col("start"), F.lit(0))
    high = F.least((F.col("block") + 1) * block_words - F.col("start"), F.col("size"))
    # Both sides are unfolded from few short rows, by whose size Spark would judge them small enough to
    # send one side whole to every task.
    runs = pieces.join(drawn_blocks(sources, block_words).hint("merge"), ["number", "block"]).select(
        "doc_id", "text_key", "number", "turn", low.alias("low"), high.alias("high")
    )
    return sizes, runs


def mixed_sizes(docs: DataFrame, block_words: int = 64) -> DataFrame:
    """How many words the mix takes of each document.

    Takes ``doc_id, source, text`` and returns ``doc_id, size, source_size, target, taken``;
    ``target`` is that of the document's source and ``taken`` counts repeats. A null source is
    a source like any other, and null or blank texts have size 0. Rows that repeat id, source
    and text are one document, returned once.
    """
    sizes, runs = _planned(docs, block_words)
    keys = ["doc_id", "text_key", "number"]
    taken = runs.groupBy(*keys).agg(F.sum(F.col("high") - F.col("low")).alias("taken"))
    taken = taken.select(*(F.col(k).alias(f"taken_{k}") for k in keys), "taken")
    same = [F.col(k).eqNullSafe(F.col(f"taken_{k}")) for k in keys]
    return sizes.join(taken, same, "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")
    )


def mixed_texts(docs: DataFrame, block_words: int = 64) -> DataFrame:
    """The mix itself: ``docs`` with the text that each pass through its source takes.

    A document appears once for each pass that takes any of it, with the words taken, in their
    order and with the white space before them; other columns are those of ``docs``. Documents
    without words are not in the mix. Of rows that repeat id and text each gets what the mix takes
    of one, so such repeats should go first.
    """
    _, runs = _planned(docs, block_words)
    runs = runs.groupBy("doc_id", "text_key", "turn").agg(
        F.sort_array(F.collect_list(F.struct("low", "high"))).alias("runs"),
        F.sum(F.col("high") - F.col("low")).alias("taken"),
    ).select(F.struct("*").alias("mix"))
    same = F.col("row.doc_id").eqNullSafe(F.col("mix.doc_id")) & (F.col("key") == F.col("mix.text_key"))
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("key")).join(runs, same)
    words = F.regexp_extract_all("row.text", F.lit(r"[ \t-\r]*[^ \t-\r]+"), F.lit(0))
    rows = rows.select("row", "mix", words.alias("words"))
    parts = F.transform("mix.runs", lambda r: F.array_join(F.slice("words", r.low + 1, r.high - r.low), ""))
    text = F.when(F.col("mix.taken") == F.size("words"), F.col("row.text")).otherwise(F.array_join(parts, ""))
    return rows.select(*(text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))
