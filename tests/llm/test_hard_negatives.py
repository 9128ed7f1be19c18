"""Hard negatives of made-up vectors against exact whole-number arithmetic."""

from __future__ import annotations

import numpy as np
import pytest

from actigrid.llm import hard_negatives

ROWS = "vec_id long, label int, vector array<long>, rank string"  # the last clashes with a result


@pytest.mark.parametrize("size, length", [(3, 40), (200, 7), (2**29, 5), (1, 1), (5, 3000)])
def test_scores_from_remainders_are_exact(size, length):
    random = np.random.default_rng(size)
    a, b = (random.integers(-size, size + 1, (n, length)) for n in (6, 9))
    a[0], b[0] = size, -size
    residues = hard_negatives.Residues(length, length * size * size)
    assert (residues.scores(residues.of(a), residues.of(b)) == a @ b.T).all()


def by_hand(rows, anchors, positives=5, negatives=3):
    """The same rule over every pair of rows, in plain Python."""
    usable = [r for r in rows if r[0] is not None and r[1] is not None and r[2] is not None and None not in r[2]]
    found = []
    for anchor, label, vector in (r for r in usable if r[0] in anchors):
        near = [(-sum(x * y for x, y in zip(vector, v, strict=True)), k, lab) for k, lab, v in usable if k != anchor and len(v) == len(vector)]
        near.sort()
        for goal, positive, _ in [n for n in near if n[2] == label][:positives]:
            within = [n for n in near if n[2] != label and 50 * -goal <= 100 * -n[0] <= 95 * -goal][:negatives]
            found += [(anchor, positive, rank, k, -goal, -score) for rank, (score, k, _) in enumerate(within, 1)]
    return sorted(found)


def test_hard_negatives_equal_plain_python(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "POINTS", 50)  # so that there are several blocks
    monkeypatch.setattr(hard_negatives, "ANCHORS", 7)
    random = np.random.default_rng(3)
    rows = [(k, int(random.integers(4)), random.integers(-3, 9, 6).tolist()) for k in range(230)]  # many ties
    rows += [(300, 1, None), (301, None, [1] * 6), (302, 2, [1, None]), (None, 1, [9] * 6), (303, 1, [5, 5]), (304, 2, [4, 4]), (305, 1, [6, 5]), (306, 1, [])]
    points = spark.createDataFrame([(*r, "x") for r in rows], ROWS)
    wanted = {k for k in range(0, 400, 9)} | {303}
    got = hard_negatives.mined_negatives(points, points.where(points.vec_id.isin(wanted)))
    assert sorted(map(tuple, got.collect())) == by_hand(rows, wanted)
    assert hard_negatives.mined_negatives(points.limit(0), points.limit(0)).count() == 0
