"""Hard negatives against all scores of small tables."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from partylink.llm.hard_negatives import Residues, exact_products, hard_negatives, moduli

SCHEMA = "vec_id long, embedding array<double>, label int, rank string, vector string"


def expected(rows, positives=5, negatives=10):
    known = [(i, [math.floor(x * 256) for x in v], c) for i, v, c in rows
             if None not in (i, v, c) and all(x is not None and math.isfinite(x) for x in v)]
    for anchor, v, label in known:
        if anchor % 10:
            continue
        scores = sorted((-sum(a * b for a, b in zip(v, w)), i, c) for i, w, c in known)
        for p, positive, _ in [s for s in scores if s[2] == label and s[1] != anchor][:positives]:
            fit = [(i, s) for s, i, c in scores if c != label and 30 * -p <= 100 * -s <= 90 * -p][:negatives]
            yield from ((anchor, positive, n + 1, i, -p, -s) for n, (i, s) in enumerate(fit))


@pytest.mark.parametrize("size", [1, 1e6])
def test_negatives_equal_all_scores(spark, size):
    rng = np.random.default_rng(3)
    rows = [(i, (rng.normal(size=8) * size).tolist(), int(rng.integers(3))) for i in range(400)]
    rows += [(i, rows[0][1], i % 3) for i in range(400, 480)]  # copies, so ids decide
    rows += [(500, [1.0], 1), (510, None, 1), (520, rows[1][1], None), (530, [math.nan] * 8, 1), (540, [None] * 8, 1),
             (550, [math.inf] * 8, 1), (None, rows[2][1], 1)]
    df = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    df = df.unionByName(df.where("vec_id < 50"))  # repeated rows count once
    got = sorted(map(tuple, hard_negatives(df, F.col("id") % 10 == 0).collect()))
    assert got == sorted(expected(rows))
    assert got


def test_no_vectors(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.col("id") % 10 == 0).count() == 0


@pytest.mark.parametrize("width, size", [(1, 5), (64, 256), (3000, 1e6), (5, 1e9)])
def test_residues_give_exact_products(width, size):
    rng = np.random.default_rng(width)
    a, b = np.floor(rng.uniform(-size, size, (2, 6, width)))
    primes = moduli(width, width * int(size) ** 2)
    got = exact_products(Residues(a, primes), Residues(b, primes), primes, slice(None), slice(None))
    want = [[sum(int(x) * int(y) for x, y in zip(v, w)) for w in b] for v in a]
    assert got.tolist() == [[max(-2**63, min(2**63 - 1, x)) for x in row] for row in want]
