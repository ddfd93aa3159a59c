"""Hard negatives of small made-up vectors, against plain integer arithmetic."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from comunalytics.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<double>, label int, id string, score int, anchor string"


def _plain(rows, scale=256):
    taken = [(i, [math.floor(scale * x) for x in v], c) for i, v, c in rows
             if i is not None and c is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for a, va, ca in taken:
        if a % 10:
            continue
        ranked = sorted((-sum(x * y for x, y in zip(va, v)), i, c) for i, v, c in taken if i != a)
        for score, p, _ in [r for r in ranked if r[2] == ca][:5]:
            near = [(s, i) for s, i, c in ranked if c != ca and 80 * -score <= 100 * -s <= 100 * -score][:5]
            out |= {(a, p, k + 1, i, -score, -s) for k, (s, i) in enumerate(near)}
    return out


@pytest.mark.parametrize("spread", [0.1, 5_000.0])
def test_negatives_equal_a_plain_computation(spark, spread):
    rng = random.Random(4)
    rows = [(i, [rng.gauss(0.5, 1) * spread for _ in range(6)], rng.randrange(3)) for i in range(300)]
    rows += [(300 + i, rows[0][1], i % 3) for i in range(60)]  # ties
    rows += [(400, rows[1][1][:4], 1), (410, [], 1), (420, None, 1), (430, [1.0, None], 1), (440, [math.nan] * 6, 1),
             (450, [math.inf] * 6, 1), (460, rows[2][1], None), (None, rows[2][1], 1), (470, rows[3][1], 77)]
    rng.shuffle(rows)
    given = spark.createDataFrame([(*r, "extra", 1, "x") for r in rows], SCHEMA).repartition(5)
    got = [tuple(r) for r in hn.mine_hard_negatives(given, F.col("vec_id") % 10 == 0).collect()]
    assert len(got) == len(set(got)) > 500
    assert set(got) == _plain(rows)


def test_anchors_are_taken_in_several_passes(spark, monkeypatch):
    monkeypatch.setattr(hn, "ANCHOR_BYTES", 400)
    rng = random.Random(6)
    rows = [(i, [rng.random() for _ in range(4)], rng.randrange(2)) for i in range(120)]
    got = hn.mine_hard_negatives(spark.createDataFrame([(*r, "", 0, "") for r in rows], SCHEMA), F.col("vec_id") % 10 == 0)
    assert {tuple(r) for r in got.collect()} == _plain(rows)


@pytest.mark.parametrize("largest,width", [(2**20, 64), (2**55, 64), (2**40, 3000), (2**30, 1)])
def test_scores_from_residues_are_exact(largest, width):
    rng = np.random.default_rng(1)
    top = int(math.sqrt(largest / width))
    a, b = rng.integers(-top, top + 1, (20, width)), rng.integers(-top, top + 1, (30, width))
    a[0], b[0], b[1] = top, top, -top
    residues = hn.Residues.for_scores(largest, width)
    got = residues.scores(residues.split(a.astype(float)), residues.split(b.astype(float)))
    assert (got.astype(np.int64) == a @ b.T).all()


def test_nothing_to_mine(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert hn.mine_hard_negatives(none, F.col("vec_id") == 0).count() == 0
    one = spark.createDataFrame([(0, [1.0], 1, "", 0, "")], SCHEMA)
    assert hn.mine_hard_negatives(one, F.col("vec_id") == 0).count() == 0
