"""Hard negatives against a plain search over all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from gavel.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, score string"


def plain(rows):
    """Every hard negative, from whole numbers and full sorts."""
    usable = {}
    for i, x, label, *_ in rows:
        if None not in (i, x, label) and all(v is not None and math.isfinite(v) for v in x):
            row = (label, [math.floor(256 * float(np.float32(v))) for v in x])
            usable[i] = min(usable.get(i, row), row)
    out = set()
    for a, (label, x) in usable.items():
        if a % 10:
            continue
        scored = sorted((-sum(p * q for p, q in zip(x, y)), i) for i, (_, y) in usable.items() if i != a)
        for p, positive in [s for s in scored if usable[s[1]][0] == label][:5]:
            near = [(n, i) for n, i in scored if usable[i][0] != label and 80 * -p <= 100 * -n <= 100 * -p][:5]
            out |= {(a, positive, k + 1, i, -p, -n) for k, (n, i) in enumerate(near)}
    return out


def made_rows(scale: float, size: int):
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(6, 8))
    rows = [(i, (scale * (centres[rng.integers(6)] + 0.3 * rng.normal(size=8))).tolist(), int(rng.integers(3)), "clash", "clash") for i in range(size)]
    odd = [(1000, None, 1), (1010, [1.0, None], 1), (1020, [float("nan")] * 8, 1), (1030, [float("inf")] * 8, 1), (1040, [0.0] * 8, 1),
           (1050, [scale, scale], 1), (1060, [], 2), (1070, rows[0][1], None), (None, rows[0][1], 1), (20, rows[3][1], 0), (30, rows[30][1], rows[30][2])]
    return rows + [(*r, "", "") for r in odd] + [(2000 + i, rows[5][1], i % 2, "", "") for i in range(40)]


@pytest.mark.parametrize("scale, block, part", [(0.4, 256, 8192), (0.4, 4, 60), (3000.0, 16, 8192), (1e6, 16, 100)])
def test_matches_a_search_over_all_pairs(spark, monkeypatch, scale, block, part):
    monkeypatch.setattr(negatives, "BLOCK", block)
    monkeypatch.setattr(negatives, "SLICE", part)
    monkeypatch.setattr(negatives, "ANCHORS", part // 4)
    rows = made_rows(scale, 300)
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = [tuple(r) for r in negatives.hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()]
    assert len(found) == len(set(found)) > 100
    assert set(found) == plain(rows)


def test_bounds_hold_and_exclude_far_blocks():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(400, 6)) * rng.uniform(0, 50, size=(400, 1))
    directions = vectors[:5]
    angles, length = negatives.angles_to(vectors, directions), np.linalg.norm(vectors, axis=1)
    order = np.argsort(angles[:, 0])
    excluded = 0
    for block in np.split(order, 40):
        least, most = negatives.score_bounds(angles, length, angles[block].min(axis=0), angles[block].max(axis=0), length[block].min(), length[block].max())
        scores = vectors @ vectors[block].T
        assert (scores >= least[:, None]).all() and (scores <= most[:, None]).all()
        excluded += np.count_nonzero(most < 0.8 * length * length[block].max())
    assert excluded > 1000


def test_empty_table_has_no_rows(spark):
    assert negatives.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0
