"""Byte-pair ids against the tokenizers library, on made-up texts."""

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickframe.llm import byte_pairs

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def texts():
    """Random texts that need backtracking, odd characters, special tokens, and very long words."""
    r = random.Random(5)
    signs = ["a", "b", "e", "  ", "\n", "é", "ß", "門", "😀", "the", "ing", "'s", "1", "23", "-", "--", "\x1c", "<|endoftext|>", "౜"]
    found = [None, "", " ", "\0", "x" * 5000, "-" * 20001, "ab " * 9000]
    found += ["".join(r.choices(signs, k=r.randint(1, 40))) for _ in range(600)]
    found += ["".join(r.choices("etaoinsh", k=r.randint(1, 60))) for _ in range(1500)]
    return found + found[7:12]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "x", "y") for i, text in enumerate(texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, token_ids string, decoded string").repartition(4)


def test_ids_are_those_of_merging(docs):
    library = Tokenizer.from_file(FILE)
    found = {r.doc_id: r for r in byte_pairs.encoded(docs, FILE, decode=True).collect()}
    for i, text in enumerate(texts()):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[i].token_ids == ids
        assert found[i].decoded == (text or "") == library.decode(ids, skip_special_tokens=False)


def test_ids_decode_on_their_own(spark, docs):
    ids = byte_pairs.encoded(docs.drop("decoded"), FILE).drop("decoded")
    assert {r.doc_id: r.decoded for r in byte_pairs.decoded(ids, FILE).collect()} == {i: t or "" for i, t in enumerate(texts())}
    odd = spark.createDataFrame([(None,), ([],), ([64, None, -1, 10**6, 65],), ([447],)], "token_ids array<int>")
    assert [r.decoded for r in byte_pairs.decoded(odd, FILE).collect()] == ["", "", "ab", "�"]


def test_empty_table(docs):
    none = byte_pairs.encoded(docs.where("doc_id < 0"), FILE)
    assert none.count() == 0 and none.where(F.size("token_ids") > 0).count() == 0
