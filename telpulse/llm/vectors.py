"""Integer vectors and short ranked lists, shared by the vector searches."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telpulse.operators.cells import Search, stream_cells


def embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet")


def whole_numbers(vector_col: str, scale: int) -> Column:
    """floor(scale × x) of every component as array<bigint>; null if the vector
    is null or empty or holds a null, infinite or undefined component."""
    v = F.col(vector_col).cast("array<double>")
    finite = F.forall(v, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(finite & (F.size(v) > 0), F.transform(v, lambda x: F.floor(x * scale)))


def stacked(column) -> np.ndarray:
    """An Arrow column of equally long lists as an int64 matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.int64, copy=False)


def best_of(owner: np.ndarray, score: np.ndarray, ident: np.ndarray, k: int) -> np.ndarray:
    """Positions of each owner's ``k`` highest scores, ties by smaller id, in that order."""
    order = np.lexsort((ident, -score, owner))
    owner = owner[order]
    first = np.searchsorted(owner, owner, side="left")
    return order[np.arange(len(owner)) - first < k]


class Shortlists:
    """The ``k`` best (score, id) of each of ``n`` owners, kept while scores arrive.

    Like heaps of bounded size, two of them merge by adding one's entries to
    the other.  ``floor`` holds the score that an entry must reach."""

    LOWEST = np.iinfo(np.int64).min

    def __init__(self, n: int, k: int):
        self.k = k
        self.floor = np.full(n, self.LOWEST)
        self.owner, self.score, self.ident = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, owner: np.ndarray, score: np.ndarray, ident: np.ndarray) -> None:
        if not len(owner):
            return
        owner, score, ident = (np.concatenate(p) for p in ((self.owner, owner), (self.score, score), (self.ident, ident)))
        best = best_of(owner, score, ident, self.k)
        self.owner, self.score, self.ident = owner[best], score[best], ident[best]
        last = np.flatnonzero(np.arange(len(best)) - np.searchsorted(self.owner, self.owner) == self.k - 1)
        full = self.owner[last]
        self.floor[full] = np.maximum(self.floor[full], self.score[last])

    def add_table(self, owners: np.ndarray, scores: np.ndarray, allowed: np.ndarray, idents: np.ndarray) -> None:
        """Add the allowed cells of a table of scores with a row for each of ``owners``."""
        scores = np.where(allowed & (scores >= self.floor[owners][:, None]), scores, self.LOWEST)
        least = np.full(len(owners), self.LOWEST + 1)
        if scores.shape[1] > self.k:
            least = np.maximum(least, np.partition(scores, -self.k, axis=1)[:, -self.k])
        row, column = np.nonzero(scores >= least[:, None])
        self.add(owners[row], scores[row, column], idents[column])


def meet(queries: DataFrame, candidates: DataFrame, blocks: int, parts: int,
         search: Callable[[pa.RecordBatch], Search], schema: str) -> DataFrame:
    """Show every query to every candidate of its ``group``, in cells.

    Both tables have ``group`` (from 0), ``id`` and ``vector``.  Queries are split into ``blocks`` by
    their id, and candidates into ``parts`` by their column ``part`` (any number).  A cell holds one block of
    queries, which must fit into memory, and streams one part of the candidates in the order of
    ``place``.  Neither pairs nor whole parts are ever held."""
    groups = queries.agg(F.max("group")).first()[0]
    if groups is None:
        return queries.sparkSession.createDataFrame([], schema)
    cell = (F.col("group") * blocks + F.col("block")) * parts + F.col("part")
    block = F.pmod(F.xxhash64("id"), F.lit(blocks))
    asked = queries.withColumns({"side": F.lit(0), "block": block, "part": F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))})
    shown = candidates.filter(F.col("group") <= groups) \
        .withColumns({"side": F.lit(1), "part": F.pmod("part", F.lit(parts)), "block": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))})
    rows = asked.unionByName(shown, allowMissingColumns=True).withColumn("cell", cell.cast("int")).drop("group", "block", "part")
    cells = (groups + 1) * blocks * parts
    return stream_cells(rows, cells, search, schema)


def cells_for(queries: int, tasks: int, block_rows: int = 1 << 16) -> tuple[int, int]:
    """(blocks, parts): blocks of bounded size, and parts enough to keep ``tasks`` tasks busy."""
    blocks = max(1, -(-queries // block_rows))
    return blocks, max(1, -(-tasks // blocks))
