"""Hard negatives against scores of all rows, and the bounds that rule rows out."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from dealscope.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score double, size int, `window` string"


def _table(spark, rows):
    return spark.createDataFrame([(i, v, label, 0.5, 3, "x") for i, v, label in rows], SCHEMA)


def _expected(rows, is_anchor):
    rows = sorted((i, label, [int(np.floor(256 * float(np.float32(x)))) for x in v]) for i, v, label in rows)
    score = lambda a, b: sum(x * y for x, y in zip(a[2], b[2]))
    out = set()
    for anchor in filter(lambda r: is_anchor(r[0]), rows):
        ranked = sorted((-score(anchor, r), r[0], r) for r in rows if r[0] != anchor[0])
        for p, positive, _ in [x for x in ranked if x[2][1] == anchor[1]][:5]:
            fits = [x for x in ranked if x[2][1] != anchor[1] and 50 * -p <= 100 * -x[0] <= 95 * -p][:3]
            out |= {(anchor[0], positive, k + 1, i, -p, -s) for k, (s, i, _) in enumerate(fits)}
    return out


@pytest.mark.parametrize("block_numbers", [64, 1 << 20])
def test_negatives_equal_brute_force(spark, monkeypatch, block_numbers):
    monkeypatch.setattr(hard_negatives, "BLOCK_NUMBERS", block_numbers)
    draw = np.random.default_rng(8)
    centres = draw.normal(size=(4, 6))
    # Groups of near vectors, equal vectors (ties), a vector of zeros and one far longer than the others.
    vectors = [centres[i % 4] + draw.normal(size=6) * (0.02 if i % 3 else 1) for i in range(240)]
    vectors[10] = vectors[20] = vectors[30] = vectors[40]
    vectors[50], vectors[60] = np.zeros(6), vectors[61] * 40
    rows = [(i, v.astype(np.float32).tolist(), int(draw.integers(3))) for i, v in enumerate(vectors)]
    got = hard_negatives.mine_hard_negatives(spark, _table(spark, rows), F.col("vec_id") % 10 == 0).collect()
    expected = _expected(rows, lambda i: i % 10 == 0)
    assert expected and {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_odd_rows_take_no_part(spark):
    good = [(i, [1.0, i / 10], i % 2) for i in range(8)]
    odd = [
        (None, [1.0, 0.2], 0), (20, None, 0), (21, [], 1), (22, [1.0, None], 1), (23, [1.0, float("nan")], 1),
        (24, [float("inf"), 1.0], 1), (25, [1e30, 1.0], 1), (26, [1.0, 0.2], None), (0, [1.0, 0.0], 0),
    ]
    mine = lambda rows: {tuple(r) for r in hard_negatives.mine_hard_negatives(spark, _table(spark, rows), F.col("vec_id") < 3).collect()}
    assert mine(good + odd) == mine(good) == _expected(good, lambda i: i < 3)
    # Vectors of another length meet only each other.
    longer = [(i + 100, [1.0, i / 10, 0.0], i % 2) for i in range(8)]
    assert mine(good + longer) == mine(good)
    assert mine([]) == set()


def test_bounds_hold_and_rule_rows_out():
    draw = np.random.default_rng(9)
    near = np.floor(256 * (np.eye(8)[0] + 0.02 * draw.normal(size=(50, 8))))
    far = np.floor(256 * (np.eye(8)[1] + 0.02 * draw.normal(size=(50, 8))))
    references = hard_negatives.choose_references(np.concatenate((near, far)), 4)
    angles, length = (lambda v: hard_negatives.angles_to(v, references)), (lambda v: np.linalg.norm(v, axis=1))
    for anchors in (near, draw.normal(size=(50, 8)).round(1) * 100, np.zeros((1, 8))):
        for run in (near, far, np.concatenate((far, np.zeros((1, 8))))):
            a = angles(run)
            low, high = hard_negatives.score_bounds(angles(anchors), length(anchors), a.min(axis=0), a.max(axis=0), length(run).min(), length(run).max())
            scores = anchors @ run.T
            assert (low[:, None] <= scores).all() and (scores <= high[:, None]).all()

    rows = lambda v, first, label: {"id": np.arange(first, first + len(v)), "label": np.full(len(v), label), "length": length(v), "vector": v, "angles": angles(v)}
    least = int(0.5 * 256 * 256)
    search = hard_negatives.Search(rows(near, 0, 0), [[(least, 1 << 40)]] * 50, False, 3)
    search.offer(rows(far, 100, 1))
    assert search.scored == 0
    search.offer(rows(near, 200, 1))
    assert search.scored == 2500
