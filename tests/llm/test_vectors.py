"""Vector searches against brute force over built vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from telpulse.llm.hard_negatives import mine_negatives, multiply
from telpulse.llm.inner_products import top_inner_products
from telpulse.llm.vectors import whole_numbers

SCHEMA = "id long, label int, vector array<long>, rank string"


def built(kind, n=1500, width=9):
    """Rows with ties, repeated vectors, zeros and lengths that differ widely."""
    rng = np.random.default_rng(len(kind))
    x = rng.integers(-9, 10, (n, width))
    if kind == "flat":
        x[:, 2:] //= 8
    if kind == "skewed":
        x = (x * np.exp(rng.normal(0, 2, (n, 1)))).astype(np.int64)
    if kind == "large":
        x = x * 8_000_007
    x[n // 3:n // 2] = x[0]
    x[-20:] = 0
    label = np.where(np.arange(n) % 3, 1, np.arange(n) % 11)
    return np.arange(n) * 3, label, x


def table(spark, ids, label, x):
    rows = [(i, c, v, "clash") for i, c, v in zip(ids.tolist(), label.tolist(), x.tolist())]
    # Of rows that repeat an id the greater one counts; incomplete rows do not.
    rows += [(0, -1, [-10 ** 6], "clash"), (None, 1, [1], None), (5, 1, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def ordered(ids, x, i):
    score = x @ x[i]
    order = np.lexsort((ids, -score))
    return score, order[order != i]


@pytest.mark.parametrize("kind", ["plain", "flat", "skewed", "large"])
def test_top_products_match_brute_force(spark, kind):
    ids, label, x = built(kind)
    got = top_inner_products(table(spark, ids, label, x), 7, "id % 60 = 0").collect()
    want = set()
    for i in np.flatnonzero(ids % 60 == 0):
        score, order = ordered(ids, x, i)
        want |= {(int(ids[i]), r + 1, int(ids[j]), int(score[j])) for r, j in enumerate(order[:7])}
    assert len(got) == len(want) and {tuple(r) for r in got} == want


@pytest.mark.parametrize("kind", ["plain", "skewed", "large"])
def test_hard_negatives_match_brute_force(spark, kind):
    ids, label, x = built(kind)
    got = mine_negatives(table(spark, ids, label, x), "id % 90 = 0", positives=3, negatives=4).collect()
    want = set()
    for i in np.flatnonzero(ids % 90 == 0):
        score, order = ordered(ids, x, i)
        for p in order[label[order] == label[i]][:3]:
            inside = order[(label[order] != label[i]) & (100 * score[order] >= 30 * score[p]) & (100 * score[order] <= 90 * score[p])]
            want |= {(int(ids[i]), int(ids[p]), r + 1, int(ids[j]), int(score[p]), int(score[j])) for r, j in enumerate(inside[:4])}
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_few_or_no_rows(spark):
    none, one = (spark.createDataFrame(rows, SCHEMA) for rows in ([], [(1, 1, [2, 3], None)]))
    two = spark.createDataFrame([(1, 1, [2, 3], None), (2, 1, [1], None)], SCHEMA)
    for rows in (none, one):
        assert top_inner_products(rows, 3).collect() == [] and mine_negatives(rows, "true").collect() == []
    assert {tuple(r) for r in top_inner_products(two, 3).collect()} == {(1, 1, 2, 2), (2, 1, 1, 2)}
    assert mine_negatives(two, "true").collect() == []


def test_recursive_product_is_exact():
    rng = np.random.default_rng(3)
    for m, d, n in ((33, 65, 70), (64, 64, 64), (1, 80, 90), (131, 37, 33)):
        a, b = rng.integers(-2 ** 28, 2 ** 28, (m, d)), rng.integers(-2 ** 28, 2 ** 28, (d, n))
        assert (multiply(a, b) == a @ b).all()


def test_incomplete_vectors_become_null(spark):
    rows = [([0.5, -0.01],), ([1.0, None],), ([float("nan")],), ([float("-inf")],), ([],), (None,)]
    got = spark.createDataFrame(rows, "v array<float>").select(whole_numbers("v", 64).alias("v"))
    assert [r.v for r in got.collect()] == [[32, -1], None, None, None, None, None]
    assert got.where(F.col("v").isNull()).count() == 5
