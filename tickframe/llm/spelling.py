"""Groups spelling variants: words that differ by one letter from a far more frequent one.

Comparing every two words of a vocabulary is out of the question, and so is listing all words one
edit away from each, as an alphabet has many letters. So letters are first hashed to a few symbols.
Reduced words have short lists of neighbours, which are joined with the reduced vocabulary; two words
one edit apart always meet there, since an edit changes one symbol at most. Those that meet are then
compared as they are written.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.arrays import mix
from tickframe.llm.tables import saved

LETTERS = r"[A-Za-zÀ-ÿ]+"
#: Symbols that letters are hashed to. More of them make longer lists of neighbours, fewer of them
#: more words that look alike.
SYMBOLS = 8
#: Letters whose neighbours are listed at a time, which bounds a task's memory.
_LETTERS_AT_ONCE = 1 << 16
_BASE = 0x9E3779B97F4A7C15


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to ``n`` of the hash base and of its inverse, modulo 2**64."""
    steps = np.ones((2, n + 1), np.uint64)
    steps[0, 1:], steps[1, 1:] = _BASE, pow(_BASE, -1, 1 << 64)
    return tuple(np.cumprod(steps, axis=1))


def neighbourhoods(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash of each reduced word, and those of its neighbours with the row of their word.

    A reduced word's hash adds up its symbols, each times a power of the base by its place, so each
    neighbour's hash follows from running sums. Of two neighbours only the greater, the longer or the
    one with the greater symbol, lists the other: every letter is left out, and replaced by each
    lesser symbol. A word is also its own neighbour, as others may have the same reduced form.
    """
    lengths = np.array([len(w) for w in words], np.int64)
    code = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    symbol = mix(code + np.uint64(1)) % np.uint64(SYMBOLS) + np.uint64(1)
    first = np.cumsum(lengths) - lengths
    row = np.repeat(np.arange(len(words)), lengths)
    place = np.arange(len(code)) - first[row]
    up, down = _powers(int(lengths.max(initial=0)) + 1)
    term = symbol * up[place]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(term)])
    own = sums[first + lengths] - sums[first]
    before = sums[:-1] - sums[first[row]]
    # Leaving out any letter of a run of equal symbols gives the same word.
    new = np.ones(len(code), bool)
    new[1:] = (symbol[1:] != symbol[:-1]) | (place[1:] == 0)
    shorter = before + (own[row] - before - term) * down[1]
    hashes, rows = [own, shorter[new]], [np.arange(len(words)), row[new]]
    for other in range(1, SYMBOLS):
        lesser = symbol > other
        hashes.append((own[row] + (np.uint64(other) - symbol) * up[place])[lesser])
        rows.append(row[lesser])
    return own, np.concatenate(hashes), np.concatenate(rows)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[list[str]]:
    for batch in batches:
        words = batch.column("word").to_pylist()
        ends = np.cumsum([len(w) for w in words])
        cuts = np.flatnonzero(np.diff(ends // _LETTERS_AT_ONCE)) + 1
        for start, stop in zip([0, *cuts], [*cuts, len(words)], strict=True):
            yield words[start:stop]


def _reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for words in _parts(batches):
        own, _, _ = neighbourhoods(words)
        yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(own.view(np.int64))], ["word", "reduced"])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for words in _parts(batches):
        own, hashes, rows = neighbourhoods(words)
        columns = [pa.array(x.view(np.int64)) for x in (own[rows], hashes)]
        yield pa.RecordBatch.from_arrays(columns, ["greater", "reduced"])


def word_counts(docs: DataFrame, least_letters: int = 7, least_count: int = 2) -> DataFrame:
    """``word, n``: runs of Latin letters in ``text``, A-Z in lower case, with how often they occur.

    Shorter and rarer ones than the two bounds are left out.
    """
    runs = F.regexp_extract_all("text", F.lit(f"({LETTERS})"), F.lit(1))
    words = docs.select(F.explode(runs).alias("word")).where(F.length("word") >= least_letters)
    small, large = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    counts = words.groupBy(F.translate("word", large, small).alias("word")).agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= least_count)


def near_words(words: DataFrame) -> DataFrame:
    """Every two words one inserted, deleted or replaced letter apart, once, as ``a, b``."""
    vocabulary = saved(words.select("word").mapInArrow(_reduced, "word string, reduced long"), "reduced-words")
    # Words that look alike list their neighbours once.
    one_each = vocabulary.groupBy("reduced").agg(F.min("word").alias("word")).select("word")
    listed = one_each.mapInArrow(_neighbours, "greater long, reduced long")
    known = vocabulary.select("reduced").distinct()
    met = listed.join(known, "reduced")
    greater = vocabulary.select(F.col("word").alias("a"), F.col("reduced").alias("greater"))
    lesser = vocabulary.select(F.col("word").alias("b"), "reduced")
    both = met.join(greater, "greater").join(lesser, "reduced")
    apart = (F.col("greater") != F.col("reduced")) | (F.col("a") < F.col("b"))
    return both.where(apart & (F.levenshtein("a", "b", 1) == 1)).select("a", "b")


def spelling_variants(counts: DataFrame, times: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each row of ``counts``, which has ``word, n``.

    ``n_near`` is how many other words are one letter away. The most frequent of these, of equally
    frequent ones the first in code-point order, is the word's ``form`` if it occurs at least
    ``times`` as often; else ``form`` is null. ``root`` follows forms to the last one, and is the word
    itself if it has none. Words are distinct; repeated ones count as one with their counts added,
    and null ones are left out. Very long words take time in proportion to their length. An empty
    vocabulary gives an empty result.
    """
    words = counts.where("word IS NOT NULL").groupBy("word").agg(F.sum("n").cast("long").alias("n"))
    words = saved(words, "words")
    pairs = saved(near_words(words), "near-words")
    links = pairs.unionAll(pairs.select("b", "a")).toDF("word", "near")
    near = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    found = links.join(near, "near").groupBy("word").agg(F.count("*").alias("n_near"), best)
    often = -F.col("best.order") >= times * F.col("n")
    found = words.join(found, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(often, F.col("best.near")).alias("form"), F.when(often, -F.col("best.order")).alias("form_n"),
    )
    found = saved(found, "word-forms")
    roots = _roots(found.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``word, root`` rows until no root has one of its own.

    Each pass doubles the steps taken. Counts grow with every step, so there are no circles.
    """
    while True:
        further = forms.toDF("root", "next")
        if forms.join(further, "root", "left_semi").isEmpty():
            return forms
        forms = forms.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
        forms = saved(forms, "word-roots")
