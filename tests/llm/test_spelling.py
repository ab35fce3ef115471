"""Spelling variants against a comparison of every two words, on made-up words."""

import random

from tickframe.llm import spelling


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts, times=10):
    found = {}
    for word, n in counts.items():
        near = [w for w in counts if one_edit(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form = best if near and counts[best] >= times * n else None
        found[word] = [form, word, n, len(near), form and counts[form]]
    for row in found.values():
        while found[row[1]][0]:
            row[1] = found[row[1]][0]
    return {word: tuple(row) for word, row in found.items()}


def made_up_counts():
    """Random words over few letters, so that many are alike; runs of one letter, and one very long word."""
    r = random.Random(2)
    words = {"".join(r.choices("abcdé", k=r.randint(1, 7))) for _ in range(400)}
    words |= {"", "a", "aa", "aaa", "z" * 30000, "z" * 29999, "門門", "門門😀"}
    return {word: 10 ** r.randint(0, 5) for word in sorted(words)}


def test_variants_equal_comparing_all_words(spark):
    counts = made_up_counts()
    rows = [(w, n, 1) for w, n in counts.items()] + [(None, 5, 1)]
    df = spark.createDataFrame(rows, "word string, n long, near int").repartition(4)
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_variants(df).collect()}
    assert found == expected(counts)


def test_repeated_words_add_up(spark):
    df = spark.createDataFrame([("house", 6), ("house", 6), ("hose", 1)], "word string, n long")
    found = {r.word: (r.form, r.n, r.form_n) for r in spelling.spelling_variants(df).collect()}
    assert found == {"house": (None, 12, None), "hose": ("house", 1, 12)}


def test_words_of_texts(spark):
    texts = [(1, "Letters, LETTERS-letters"), (2, "Éclairs éclairs\nshort short"), (3, None), (4, ""), (5, "Singular")]
    docs = spark.createDataFrame(texts, "word long, text string")
    assert {tuple(r) for r in spelling.word_counts(docs).collect()} == {("letters", 3)}
    assert spelling.spelling_variants(spelling.word_counts(docs.where("word > 5"))).count() == 0
