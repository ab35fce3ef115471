"""Clashing column names, repeated ids and repeated rows, on texts made up for the tests."""

import random

import pytest

import corpus_pipeline
from tickframe.llm import jobs, mixing, personal_data, pieces, quality_rules, repeated_lines

#: Names that the operators could use for columns of their own.
NAMES = ("id", "key", "text_key", "row", "match", "found", "all_spans", "taken_text", "cut_text", "marked", "cut", "words")


@pytest.fixture(scope="module")
def named(spark):
    r = random.Random(8)
    texts = [" ".join(f"word{r.randrange(500)}" for _ in range(40)) for _ in range(12)]
    rows = [(i, text, None, *(f"{name}{i}" for name in NAMES)) for i, text in enumerate([*texts, "x@mail.example.com", None])]
    return spark.createDataFrame(rows, "doc_id long, text string, source string" + "".join(f", {n} string" for n in NAMES))


@pytest.mark.parametrize("operator", [
    quality_rules.accepted,
    personal_data.without_personal_data,
    mixing.mixed_texts,
    repeated_lines.without_repeated_lines,
    lambda docs: pieces.encoded(docs, jobs.tokenizer_file(jobs.PIECE_MODEL)),
])
def test_other_columns_stay_whatever_their_names(named, operator):
    rows = operator(named).collect()
    assert len(rows) >= 12
    assert all(row[name] == f"{name}{row.doc_id}" for row in rows for name in NAMES)


def test_no_text_is_lost_with_a_repeated_id(spark):
    r = random.Random(9)
    one, two, three, four = (" ".join(f"word{r.randrange(500)}" for _ in range(60)) for _ in range(4))
    rows = [(3, one), (5, one), (5, two), (None, three), (None, three), (7, three), (8, four), (8, four), (9, None), (9, None), (9, "")]
    docs = spark.createDataFrame([(i, text, "web") for i, text in rows], "doc_id long, text string, key string")
    left = corpus_pipeline.one_of_each_kind(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted(row.text or "" for row in left.collect()) == sorted(["", "", one, two, three, four])
