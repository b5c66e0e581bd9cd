"""Hard negatives against scores of all pairs."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from dimkeeper.llm import hard_negatives as mining

SCHEMA = "id long, label int, vector array<float>, extra string"


def plain(rows, is_anchor, n=5):
    """Everything by sorting all rows for each anchor."""
    known = {}
    for i, label, vector, _ in rows:
        if None not in (i, label, vector) and all(x is not None and math.isfinite(x) and abs(x) * 256 < 2 ** 25 for x in vector):
            row = label, [math.floor(256 * float(np.float32(x))) for x in vector]
            known[i] = min(known.get(i, row), row)
    out = []
    for i, (label, own) in known.items():
        if is_anchor(i):
            ranked = sorted((-sum(a * b for a, b in zip(own, other)), j, k) for j, (k, other) in known.items() if j != i)
            for score, positive, _ in [r for r in ranked if r[2] == label][:n]:
                close = [r for r in ranked if r[2] != label and -80 * score <= -100 * r[0] <= -100 * score][:n]
                out += [(i, positive, rank, r[1], -score, -r[0]) for rank, r in enumerate(close, 1)]
    return sorted(out)


@pytest.mark.parametrize("spread", [1.0, 3e4])
def test_equals_all_pairs(spark, monkeypatch, spread):
    """Also with ties, repeated rows, short vectors, values that must not take part, and several parts of anchors."""
    monkeypatch.setattr(mining, "PASS_ANCHORS", 25)
    rnd = random.Random(11)
    centres = [[rnd.gauss(0, 1) for _ in range(8)] for _ in range(6)]
    rows = [(i, rnd.randrange(4), [spread * (x + rnd.gauss(0, 0.3)) for x in rnd.choice(centres)], "x") for i in range(-20, 400)]
    rows += [(1000 + i, rnd.randrange(4), rows[i][2], "copy") for i in range(60)] + rows[:30]
    rows += [(2000, None, rows[0][2], ""), (2001, 1, None, ""), (2002, 1, [1.0, None], ""), (2003, 1, [math.nan], ""),
             (2004, 2, [math.inf], ""), (2005, 2, [], ""), (2006, 3, [2 * spread] * 3, ""), (None, 1, rows[0][2], ""), (2007, 1, [1e30], "")]
    got = mining.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("id") % 5 == 0)
    want = plain(rows, lambda i: i % 5 == 0)
    assert sorted(map(tuple, got.collect())) == want and len(want) > 100


def test_packed_scores_equal_inner_products():
    random_ints = np.random.default_rng(2)
    for most, fields in ((1, 5), (200, 2), (2 ** 20, 1), (2 ** 24, 0)):
        a, c = (random_ints.integers(-most, most + 1, (n, 64)) for n in (7, 23))
        packing = mining.Packing(-most, most, 64)
        assert 53 // packing.width >= fields and (packing.scores(a, c) == a @ c.T).all()


def test_without_rows(spark):
    assert mining.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("id") % 5 == 0).count() == 0


def test_embeddings(spark, odd):
    rows = mining.embedding_negatives(spark, odd).collect()
    assert rows and all(80 * r.positive_score <= 100 * r.negative_score <= 100 * r.positive_score for r in rows)
