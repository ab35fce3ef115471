"""The row manifest against a tree that is built in plain Python, on made-up rows."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tickframe.llm import merkle

COLUMNS = ("doc_id", "lang", "n_chars", "text")


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(hashes):
    """The root over some nodes, and what stands before and after each node's way up to it."""
    ways = [[] for _ in hashes]
    nodes = [(h, [i]) for i, h in enumerate(hashes)]
    while len(nodes) > 1:
        above = []
        for i in range(0, len(nodes), 2):
            run = nodes[i : i + 2]
            for k, (_, members) in enumerate(run):
                for m in members:
                    ways[m].append(("".join(h for h, _ in run[:k]), "".join(h for h, _ in run[k + 1 :])))
            above.append((digest("".join(h for h, _ in run)), [m for _, ms in run for m in ms]))
        nodes = above
    return nodes[0][0], ways


def expected(rows):
    names = sorted({r[1] for r in rows}, key=lambda name: (name is not None, (name or "").encode()))
    groups = [sorted((r for r in rows if r[1] == n), key=lambda r: (r[0] is None, r[0] or 0, leaf(r))) for n in names]
    trees = [tree([leaf(r) for r in group]) for group in groups]
    root, ways = tree([top for top, _ in trees])
    return sorted(
        (leaf(row), tuple(way + ways[g]), trees[g][0], root)
        for g, group in enumerate(groups)
        for row, way in zip(group, trees[g][1], strict=True)
    )


def rows(sizes):
    r = random.Random(1)
    found = [(i * 3, name, r.choice([None, i]), r.choice([None, "", "é", "x" * 50000, str(i)])) for name, n in sizes.items() for i in range(n)]
    r.shuffle(found)
    return found


@pytest.mark.parametrize("levels", [2, 8])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    made = rows({"a": 37, "é": 1, None: 6, "b": 2})
    made += made[:3] + [(None, "a", 1, "no key"), (None, "a", 2, None)]
    docs = spark.createDataFrame(made, "doc_id long, lang string, n_chars long, text string")
    docs = docs.withColumn("leaf", F.lit("other")).withColumn("tree", F.lit(1)).repartition(3)
    found = merkle.manifest(docs, COLUMNS, kept=("text", "leaf")).collect()
    ways = sorted((r.leaf, tuple((s.before, s.after) for s in r.proof), r.subroot, r.root) for r in found)
    assert ways == expected(made)
    assert {r.kept.leaf for r in found} == {"other"}
    assert sorted((r.doc_id or -1, r.kept.text or "") for r in found) == sorted((r[0] or -1, r[3] or "") for r in made)


def test_proofs_show_changed_rows(spark):
    docs = spark.createDataFrame(rows({"a": 9, "b": 4}), "doc_id long, lang string, n_chars long, text string")
    # Text that is changed on purpose, to be found by its proof.
    changed = docs.withColumn("received", F.when(F.col("doc_id") == 6, merkle.leaf("doc_id", "lang", "n_chars", F.lit("changed"))).otherwise(merkle.leaf(*COLUMNS)))
    found = merkle.manifest(changed, COLUMNS, kept=("received",))
    wrong = found.where(merkle.folded(F.col("kept.received"), F.col("proof")) != F.col("root"))
    assert sorted(r.doc_id for r in wrong.collect()) == [6, 6]


def test_empty_table_and_single_row(spark):
    docs = spark.createDataFrame([(1, None, None, "one")], "doc_id long, lang string, n_chars long, text string")
    assert merkle.manifest(docs.where("doc_id > 1"), COLUMNS).count() == 0
    only = merkle.manifest(docs, COLUMNS).first()
    assert only.proof == [] and only.leaf == only.subroot == only.root == leaf((1, None, None, "one"))
