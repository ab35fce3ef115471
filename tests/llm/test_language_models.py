"""Language-model scores against counting every word and pair in plain Python, on made-up texts."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tickframe.llm import language_models


def grams(text):
    words = (text or "").lower().split()
    pairs = list(zip(words, words[1:])) or ([tuple(words)] if words else [])
    return Counter(words) + Counter(pairs), len(words)


def expected(rows, wanted):
    counts = [Counter(), Counter()]
    for i, text in rows:
        counts[i in wanted] += grams(text)[0]
    totals = [sum(c.values()) for c in counts]
    found = {}
    for i, text in rows:
        own, n_words = grams(text)
        losses = [0.0, 0.0]
        for gram, n in own.items():
            left = [counts[side][gram] - n * (side == (i in wanted)) for side in (0, 1)]
            rate = (sum(left) + 1) / (2 * sum(totals))
            for side in (0, 1):
                losses[side] -= n * math.log2(rate * (left[side] + 1) / (totals[side] * rate + 1))
        size = max(1, sum(own.values()))
        found[i] = (n_words, losses[1] / size, losses[0] / size, (losses[1] - losses[0]) / size)
    return found


@pytest.mark.parametrize("entries", [500, 1_000_000])
def test_scores_equal_plain_counting(spark, monkeypatch, entries):
    monkeypatch.setattr(language_models, "BUCKET_ENTRIES", entries)
    r = random.Random(8)
    words = [f"w{i}" for i in range(300)]
    rows = [(i, " ".join(r.choices(words, weights=range(300, 0, -1), k=r.randint(0, 60)))) for i in range(200)]
    rows += [(500, None), (501, ""), (502, " \n"), (503, "one"), (504, "W1 w2 " * 4000), (505, rows[7][1])]
    wanted = {i for i, _ in rows if i % 3 == 0}
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = language_models.scored_texts(docs, spark.createDataFrame([(i,) for i in wanted], "doc_id long"))
    found = {x.doc_id: (x.n_tokens, x.target_loss, x.background_loss, x.score) for x in found.collect()}
    want = expected(rows, wanted)
    assert set(found) == set(want)
    for i, values in want.items():
        assert found[i] == pytest.approx(values, rel=1e-4, abs=1e-4), i


def test_buckets_answer_by_part_of_the_texts():
    """A bucket returns one row for each part, however many texts it has, with figures on shared words only."""
    packed = language_models._packed
    cuts = np.array([0, 6, 12])
    gram = np.array([5, 10, 5, 11, 5, 12, 5, 20, 5, 21, 5, 22])
    figures = {c: [[1, 2, 3], []] for c in language_models.FIGURES}
    table = pa.table({
        "bucket": [0, 0], "part": [0, 64], "place": packed(np.array([0, 0, 1, 1, 2, 2] * 2, np.uint16), cuts),
        "n": packed(np.ones(12, np.int32), cuts), "low": packed(gram.astype(np.uint32), cuts),
        "high": packed(np.zeros(12, np.uint8), cuts), **figures,
    })
    found = language_models._costed(np.array([100.0, 50.0]))(table)
    assert found.column("part").to_pylist() == [0, 64]
    assert found.column("doc_id").to_pylist() == [[1, 2, 3], []]
    assert [np.frombuffer(x, np.uint16).tolist() for x in found.column("place").to_pylist()] == [[0, 1, 2]] * 2
    assert {len(x) for c in ("more_rest", "more_wanted") for x in found.column(c).to_pylist()} == {12}


def test_texts_are_flagged_without_a_shuffle(spark):
    """Only ids are shuffled to find the wanted texts, however many ids there are."""
    docs = spark.range(40_000).selectExpr("id % 39000 AS doc_id", "concat('text ', id) AS text")
    docs = docs.union(spark.createDataFrame([(None, "no id")], "doc_id long, text string"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "50k")
    try:
        flagged = language_models._flagged(docs, spark.range(0, 60_000, 3).selectExpr("id AS doc_id").union(spark.sql("SELECT NULL")))
        rows = flagged.collect()
        plan = flagged._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    assert len(rows) == 40_001
    assert all(r.wanted == (r.doc_id is not None and r.doc_id % 3 == 0) for r in rows)


def test_shuffled_numbers_take_few_bytes_and_return_unchanged():
    r = np.random.default_rng(5)
    values = {"place": np.sort(r.integers(0, 3000, 9000)), "n": r.integers(1, 3, 9000), "more_rest": r.integers(0, 20, 9000)}
    cuts = np.array([0, 0, 9000])
    table = pa.table({c: language_models._packed(x.astype(language_models.SMALL[c]), cuts) for c, x in values.items()})
    small = language_models._compressed(table)
    assert language_models._decompressed(small).equals(table)
    assert sum(len(x) for c in small.columns for x in c.to_pylist()) < 9000 * 1.5
