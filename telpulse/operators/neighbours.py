"""Exact k-nearest-neighbour search without emitting pairs.

Queries are hashed into ``q_blocks`` blocks and corpus rows into
``c_blocks`` blocks.  Each query row is sent to every cell (its query
block, any corpus block) and each corpus row to every cell (any query
block, its corpus block), so a cell holds one query block and one corpus
block.  ``applyInPandas`` computes that cell's
distances with NumPy and keeps only each query's ``k`` best; a final
grouped ``min_by``-style reduction per query keeps the global ``k``.

Work is the full quadratic comparison, spread over q_blocks × c_blocks
tasks whose memory is bounded by two blocks; rows shuffled into cells are
queries × c_blocks + corpus × q_blocks, and rows leaving the cells are at
most queries × c_blocks × k, never the pairs.  ``blocks_for`` sizes the block
count from the row counts so each block stays near ``block_rows`` rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

METRICS = ("euclidean", "manhattan", "cosine")


def blocks_for(n_rows: int, block_rows: int = 2000) -> int:
    """Block count that keeps blocks near ``block_rows`` rows."""
    return max(1, math.ceil(n_rows / block_rows))


def _cell_search(k: int, metric: str, weights: np.ndarray, exclude_self: bool, dims: int):
    def search(pdf: pd.DataFrame) -> pd.DataFrame:
        q = pdf[pdf["_side"] == 0]
        c = pdf[pdf["_side"] == 1]
        if q.empty or c.empty:
            return pd.DataFrame({"qid": pd.Series(dtype="int64"), "cid": pd.Series(dtype="int64"),
                                 "dist": pd.Series(dtype="float64")})
        qx = np.stack(q["_x"].to_numpy()).reshape(len(q), dims) * weights
        cx = np.stack(c["_x"].to_numpy()).reshape(len(c), dims) * weights
        if metric == "euclidean":
            sq = (qx ** 2).sum(1)[:, None] + (cx ** 2).sum(1)[None, :] - 2.0 * (qx @ cx.T)
            d = np.sqrt(np.maximum(sq, 0.0))
        elif metric == "manhattan":
            d = np.zeros((len(qx), len(cx)))
            for j in range(dims):
                d += np.abs(qx[:, j][:, None] - cx[:, j][None, :])
        else:
            qn = np.linalg.norm(qx, axis=1)[:, None]
            cn = np.linalg.norm(cx, axis=1)[None, :]
            norms = qn * cn
            d = 1.0 - (qx @ cx.T) / np.where(norms == 0, 1.0, norms)
        qid = q["_id"].to_numpy()
        cid = c["_id"].to_numpy()
        if exclude_self:
            d = np.where(qid[:, None] == cid[None, :], np.inf, d)
        kk = min(k, d.shape[1])
        # order by distance, then corpus id, so ties resolve the same in every cell
        order = np.lexsort((np.broadcast_to(cid, d.shape), d), axis=1)[:, :kk]
        rows = np.repeat(np.arange(len(qid)), kk)
        cols = order.reshape(-1)
        dist = d[rows, cols]
        keep = np.isfinite(dist)
        return pd.DataFrame({"qid": qid[rows][keep], "cid": cid[cols][keep], "dist": dist[keep]})
    return search


def knn(queries: DataFrame, corpus: DataFrame, id_col: str, features: Sequence[str], k: int,
        metric: str = "euclidean", weights: Sequence[float] | None = None, blocks: int = 1,
        exclude_self: bool = True, corpus_blocks: int | None = None) -> DataFrame:
    """The ``k`` nearest corpus rows of each query row: (qid, cid, dist, rank).

    ``id_col`` must be a long id present in both frames; feature columns must
    be non-null numbers (impute first).  With ``exclude_self`` a row is never
    its own neighbour.  Ties in distance go to the smaller corpus id.
    ``blocks`` splits the queries and ``corpus_blocks`` (default: the same)
    the corpus."""
    if metric not in METRICS:
        raise ValueError(f"metric must be one of {METRICS}")
    dims = len(features)
    w = np.asarray(weights if weights is not None else [1.0] * dims, dtype=float)
    vec = F.array(*[F.col(f).cast("double") for f in features]).alias("_x")
    qn, cn = blocks, corpus_blocks or blocks

    def block_of(c, n):
        return F.pmod(F.xxhash64(F.col(c)), F.lit(n)).cast("int")

    q = queries.select(F.col(id_col).cast("long").alias("_id"), vec)
    c = corpus.select(F.col(id_col).cast("long").alias("_id"), vec)
    q_cells = q.select("*", F.lit(0).alias("_side"), block_of("_id", qn).alias("_qb"),
                       F.explode(F.sequence(F.lit(0), F.lit(cn - 1))).alias("_cb"))
    c_cells = c.select("*", F.lit(1).alias("_side"), F.explode(F.sequence(F.lit(0), F.lit(qn - 1))).alias("_qb"),
                       block_of("_id", cn).alias("_cb"))
    cells = q_cells.unionByName(c_cells)
    local = cells.groupBy("_qb", "_cb").applyInPandas(
        _cell_search(k, metric, w, exclude_self, dims), "qid long, cid long, dist double")
    order = Window.partitionBy("qid").orderBy(F.col("dist").asc(), F.col("cid").asc())
    return (local.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k))
