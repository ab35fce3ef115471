"""A quality classifier: gradient-boosted trees over statistics of the text.

Texts are measured once, in parallel. The trees are fitted on a bounded sample of labelled
measurements, with features cut into bins so that a split is found from histograms. Fitted trees
become flat arrays, and all rows of a batch go down a tree together, one level at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.arrays import hashes, shingles, slices, words
from tickframe.llm.tables import saved

#: Labelled documents that the trees are fitted on, at most.
SAMPLE_ROWS = 20_000
TREES, DEPTH, BINS, RATE, LEAST_WEIGHT = 60, 4, 64, 0.2, 1.0

_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "stops": b".,;:",
    "symbols": b"#*$%&<>@=+/\\_~^",
    "bars": b"|",
    "exclaims": b"!?",
    "lines": b"\n",
}
FEATURES = ["n_words", "word_bytes", *_CLASSES, "distinct", "repeated", "top_word"]


def _statistics(batch: pa.RecordBatch) -> np.ndarray:
    """A row of ``FEATURES`` for every text of a batch."""
    out = np.zeros((batch.num_rows, len(FEATURES)))
    for texts in slices(batch.column("text")):
        found = words(texts)
        hashed = hashes(texts, found)
        grams, rows = shingles(hashed, found.rows, 5)
        own = out[texts.first : texts.first + len(texts)]
        n = np.diff(found.rows)
        some = np.maximum(n, 1)
        length = np.concatenate([[0], np.cumsum(found.end - found.start)])
        own[:, 0], own[:, 1] = np.log1p(n), np.diff(length[found.rows]) / some
        for column, members in enumerate(_CLASSES.values(), 2):
            member = np.zeros(256, bool)
            member[list(members)] = True
            total = np.concatenate([[0], np.cumsum(member[texts.data])])
            own[:, column] = np.diff(total[texts.offsets]) / some
        for i in np.flatnonzero(n):
            _, counts = np.unique(hashed[found.rows[i] : found.rows[i + 1]], return_counts=True)
            windows = grams[rows[i] : rows[i + 1]]
            own[i, -3:] = len(counts) / n[i], 1 - len(np.unique(windows)) / len(windows), counts.max() / n[i]
    return out


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = [pa.array(column) for column in _statistics(batch).T]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", *FEATURES])


@dataclass
class Trees:
    """Boosted trees of equal depth: node ``i`` of a tree has the children ``2i + 1`` and ``2i + 2``."""

    feature: np.ndarray  # trees x inner nodes
    at: np.ndarray  # values above go to the second child
    leaf: np.ndarray  # trees x leaves
    base: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        total, every = np.full(len(rows), self.base), np.arange(len(rows))
        for feature, at, leaf in zip(self.feature, self.at, self.leaf, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[every, feature[node]] > at[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fitted(rows: np.ndarray, labels: np.ndarray) -> Trees:
    """Trees that tell label 1 from 0 with the least logistic loss; without rows, all score 0.5."""
    inner, n_features = 2**DEPTH - 1, rows.shape[1]
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = Trees(np.zeros((TREES, inner), np.int64), np.full((TREES, inner), np.inf), np.zeros((TREES, inner + 1)),
                  float(np.log(share / (1 - share))))
    if not len(rows):
        return model
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS)[1:-1])) for column in rows.T]
    bins = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, rows.T, strict=True)], axis=1)
    total = np.full(len(rows), model.base)
    for tree in range(TREES):
        chance = 1 / (1 + np.exp(-total))
        slope, weight = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        for level in range(DEPTH):
            first, width = 2**level - 1, 2**level
            place = ((node - first)[:, None] * n_features + np.arange(n_features)) * BINS + bins
            shape = (width, n_features, BINS)
            g, h = (
                np.bincount(place.ravel(), np.repeat(x, n_features), minlength=width * n_features * BINS).reshape(shape)
                for x in (slope, weight)
            )
            gl, hl = g.cumsum(axis=2), h.cumsum(axis=2)
            gr, hr = gl[:, :, -1:] - gl, hl[:, :, -1:] - hl
            gain = gl**2 / (hl + 1) + gr**2 / (hr + 1)
            gain[(hl < LEAST_WEIGHT) | (hr < LEAST_WEIGHT)] = -np.inf
            best = gain.reshape(width, -1).argmax(axis=1)
            for k in range(width):
                feature, cut = divmod(int(best[k]), BINS)
                if np.isfinite(gain[k, feature, cut]) and cut < len(cuts[feature]):
                    model.feature[tree, first + k], model.at[tree, first + k] = feature, cuts[feature][cut]
            column = rows[np.arange(len(rows)), model.feature[tree, node]]
            node = 2 * node + 1 + (column > model.at[tree, node])
        leaf = node - inner
        g, h = (np.bincount(leaf, x, minlength=inner + 1) for x in (slope, weight))
        model.leaf[tree] = RATE * g / (h + 1)
        total += model.leaf[tree, leaf]
    return model


def _scored(model: Trees):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.stack([batch.column(f).to_numpy() for f in FEATURES], axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.scores(rows))], ["doc_id", "score"])

    return run


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The probability that each text is good: ``doc_id, score``, one row per row of ``docs``.

    ``labels`` has ``doc_id`` and ``label`` (1 for good, 0 for bad) of the documents to learn from;
    rows with a null are left out. Only the text's own statistics go into a score. Null, empty and
    blank texts are scored like any others, by statistics that are all 0.
    """
    kept = dict(docs.dtypes)["doc_id"]
    columns = ", ".join(f"{name} double" for name in FEATURES)
    measured = saved(docs.select("doc_id", "text").mapInArrow(_measured, f"doc_id {kept}, {columns}"), "quality")
    chosen = labels.select("doc_id", "label").dropna().orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(SAMPLE_ROWS)
    sample = measured.join(chosen, "doc_id").orderBy("doc_id", *FEATURES, "label").limit(SAMPLE_ROWS).toArrow()
    rows = np.stack([sample.column(f).to_numpy() for f in FEATURES], axis=1)
    model = fitted(rows, sample.column("label").to_numpy().astype(float))
    return measured.mapInArrow(_scored(model), f"doc_id {kept}, score double")
