"""How the sets of a cell are compared, on made-up sets."""

import numpy as np
import pytest

from tickframe.llm import near_duplicates
from tickframe.llm.arrays import first_linked


def near_copies(r, n, most):
    """Sets of 60 values; copies with up to ``most`` values changed, at times of another copy."""
    base, sets = r.integers(0, 10**9, 60), []
    for _ in range(n):
        copy = base.copy()
        copy[r.integers(0, 60, r.integers(0, most))] = r.integers(0, 40)
        sets.append(np.unique(copy))
        if r.random() < 0.1:
            base = copy
    return sets


def partition(labels):
    first = {}
    return [first.setdefault(label, i) for i, label in enumerate(labels)]


@pytest.mark.parametrize("turns", [0, 3, 20])
def test_components_equal_all_pairs(monkeypatch, turns):
    monkeypatch.setattr(near_duplicates, "PIVOTS", turns)
    r = np.random.default_rng(5)
    for share in (0.05, 0.3, 1.0) * 5:
        sets = near_copies(r, 50, 14)
        near = r.random((50, 50)) < share
        near = (near | near.T) & ~np.eye(50, dtype=bool)
        overlap = [[100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b)) for b in sets] for a in sets]
        want = first_linked(near & np.array(overlap) | np.eye(50, dtype=bool))
        assert partition(near_duplicates._first_alike(sets, near, 80)) == partition(want)


def test_a_group_of_copies_needs_no_comparison_of_all_pairs(monkeypatch):
    monkeypatch.setattr(near_duplicates, "n_shared", None)
    sets = near_copies(np.random.default_rng(6), 300, 2)
    near = ~np.eye(300, dtype=bool)
    assert len(set(near_duplicates._first_alike(sets, near, 80))) == 1
