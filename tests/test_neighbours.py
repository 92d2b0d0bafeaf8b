"""Blocked exact neighbour search against brute force, and the jobs built on it."""

import itertools

import numpy as np
import pandas as pd
import pytest

from telpulse.operators.neighbours import knn

# Small made-up points: a duplicate pair, distance ties, a zero vector and an outlier.
POINTS = [(1, 0.0, 0.0), (2, 1.0, 0.0), (3, 0.0, 1.0), (4, 1.0, 1.0), (5, 1.0, 1.0), (6, 0.0, 0.0),
          (7, 5.0, 5.0), (8, -1.0, 0.0), (9, 2.0, 2.0), (10, 0.5, 0.5), (11, 3.0, -1.0), (12, -2.0, 3.0)]


def brute(points, k, metric, weights=(1.0, 1.0)):
    w = np.asarray(weights)
    out = []
    for (qi, *qx), in zip(points):
        cands = []
        for (ci, *cx) in points:
            if ci == qi:
                continue
            a, b = np.asarray(qx) * w, np.asarray(cx) * w
            if metric == "euclidean":
                dist = float(np.sqrt(((a - b) ** 2).sum()))
            elif metric == "manhattan":
                dist = float(np.abs(a - b).sum())
            else:
                na, nb = np.linalg.norm(a), np.linalg.norm(b)
                dist = 1.0 - (float(a @ b) / (na * nb) if na * nb else 0.0)
            cands.append((dist, ci))
        cands.sort()
        out += [(qi, ci, round(dd, 9), r + 1) for r, (dd, ci) in enumerate(cands[:k])]
    return sorted(out)


@pytest.mark.parametrize("metric,blocks,corpus_blocks",
                         [(m, b, c) for m, (b, c) in itertools.product(["euclidean", "manhattan", "cosine"],
                                                                       [(1, None), (3, None), (2, 5)])])
def test_knn_matches_brute_force(spark, metric, blocks, corpus_blocks):
    df = spark.createDataFrame(POINTS, "id long, x double, y double")
    got = knn(df, df, "id", ["x", "y"], k=3, metric=metric, blocks=blocks, corpus_blocks=corpus_blocks,
              weights=[2.0, 1.0]).toPandas()
    rows = sorted((int(r.qid), int(r.cid), round(float(r.dist), 9), int(r.rank)) for r in got.itertuples())
    assert rows == brute(POINTS, 3, metric, (2.0, 1.0))


def _dist(a, b, metric):
    if metric == "euclidean":
        return float(np.sqrt(((a - b) ** 2).sum()))
    if metric == "manhattan":
        return float(np.abs(a - b).sum())
    na, nb = np.linalg.norm(a), np.linalg.norm(b)
    return 1.0 - (float(a @ b) / (na * nb) if na * nb else 0.0)
