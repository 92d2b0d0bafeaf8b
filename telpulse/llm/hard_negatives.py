"""Hard negatives: rows of another label that score nearly as high as a positive.

Blocks of anchors meet tiles of candidates.  Their scores are products of
int64 matrices, multiplied by Strassen's recursion: seven half-sized products
in place of eight.  All additions are exact, whatever their order."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telpulse.llm.vectors import Shortlists, cells_for, meet, stacked
from telpulse.session import checkpointed

#: Matrices with a side of this length or less are multiplied directly.
LEAF = 32


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The matrix product of int64 matrices; odd sides are padded with zeros."""
    (m, d), n = a.shape, b.shape[1]
    if min(m, d, n) <= LEAF:
        return np.einsum("ij,jk->ik", a, b)
    if m % 2 or d % 2 or n % 2:
        return multiply(np.pad(a, ((0, m % 2), (0, d % 2))), np.pad(b, ((0, d % 2), (0, n % 2))))[:m, :n]
    m, d, n = m // 2, d // 2, n // 2
    a11, a12, a21, a22 = a[:m, :d], a[:m, d:], a[m:, :d], a[m:, d:]
    b11, b12, b21, b22 = b[:d, :n], b[:d, n:], b[d:, :n], b[d:, n:]
    p1, p2 = multiply(a11 + a22, b11 + b22), multiply(a21 + a22, b11)
    p3, p4 = multiply(a11, b12 - b22), multiply(a22, b21 - b11)
    p5, p6, p7 = multiply(a11 + a12, b22), multiply(a21 - a11, b11 + b12), multiply(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])


class _Search:
    """Scores of one block of anchors; ``take`` puts those of a tile on shortlists."""

    def __init__(self, anchors: pa.RecordBatch, lists: int, k: int):
        self.ids, self.labels = anchors.column("id").to_numpy(), anchors.column("label").to_numpy()
        self.vectors = stacked(anchors.column("vector"))
        self.lists = Shortlists(len(self.ids) * lists, k)

    def add(self, candidates: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for at in range(0, candidates.num_rows, 4096):
            tile = candidates.slice(at, 4096)
            ids, labels, vectors = tile.column("id").to_numpy(), tile.column("label").to_numpy(), stacked(tile.column("vector")).T
            for a in range(0, len(self.ids), 1024):
                some = np.arange(a, min(a + 1024, len(self.ids)))
                self.take(some, multiply(self.vectors[some], vectors), self.labels[some][:, None] == labels, ids)
        return iter(())


class _Positives(_Search):
    def __init__(self, anchors: pa.RecordBatch, k: int):
        super().__init__(anchors, 1, k)

    def take(self, some, scores, same, ids):
        self.lists.add_table(some, scores, same & (self.ids[some][:, None] != ids), ids)

    def result(self) -> Iterator[pa.RecordBatch]:
        found = self.lists
        yield pa.RecordBatch.from_pydict({"anchor_id": self.ids[found.owner], "positive_id": found.ident, "positive_score": found.score})


def _percent(x: np.ndarray, share: int) -> np.ndarray:
    """floor(share × x / 100), also where share × x does not fit into 64 bits."""
    return x // 100 * share + x % 100 * share // 100


class _Negatives(_Search):
    """One shortlist for each window, that is, for each positive of an anchor."""

    def __init__(self, anchors: pa.RecordBatch, positives: int, k: int, window: tuple[int, int]):
        super().__init__(anchors, positives, k)
        scores = anchors.column("positives").to_pylist()
        self.count = positives
        self.known = np.array([len(s) for s in scores])
        at = np.array([s + [0] * (positives - len(s)) for s in scores], np.int64)
        self.least, self.most = -_percent(-at, window[0]), _percent(at, window[1])

    def take(self, some, scores, same, ids):
        for i in range(self.count):
            inside = ~same & (scores >= self.least[some, i][:, None]) & (scores <= self.most[some, i][:, None])
            self.lists.add_table(some * self.count + i, scores, inside & (i < self.known[some])[:, None], ids)

    def result(self) -> Iterator[pa.RecordBatch]:
        found = self.lists
        yield pa.RecordBatch.from_pydict({"anchor_id": self.ids[found.owner // self.count], "place": found.owner % self.count + 1,
                                           "negative_id": found.ident, "negative_score": found.score})


def _ranked(found: DataFrame, keys: list[str], score: str, ident: str, k: int) -> DataFrame:
    best = Window.partitionBy(*keys).orderBy(F.desc(score), ident)
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def mine_negatives(vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 10,
                   window: tuple[int, int] = (30, 90)) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has ``id`` (long), ``label`` (int) and ``vector`` (whole
    numbers, whose inner products fit into a long).  The positives of an
    anchor are the ``positives`` other rows of its label with the highest
    inner products.  For each, the ``negatives`` highest rows of other labels
    follow whose score lies within ``window``, in percent of the positive's.
    Ties go to the smaller id.  An anchor without positives, or a positive
    with an empty window, has no rows.

    Rows with a null in any of the three columns take no part; of rows that
    repeat an id, the one with the greatest (label, vector) counts.  Vectors
    shorter than others are filled up with zeros.  Other columns are ignored."""
    spark = vectors.sparkSession
    rows = vectors.select("id", "label", "vector").dropna().groupBy("id").agg(F.max(F.struct("label", "vector")).alias("row"))
    rows = checkpointed(rows.select("id", F.col("row.label").cast("long").alias("label"), "row.vector"))
    width, asked = rows.agg(F.max(F.size("vector")), F.count_if(F.expr(is_anchor))).first()
    empty = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not asked:
        return spark.createDataFrame([], empty)
    blocks, parts = cells_for(asked, 2 * spark.sparkContext.defaultParallelism)
    rows = rows.withColumns({"vector": F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector"))),
                             "part": F.xxhash64("id"), "place": F.lit(0)})
    anchors = rows.where(is_anchor).drop("part", "place")

    # Labels are dealt to groups, so that an anchor meets few rows of other labels here.
    group = F.pmod(F.xxhash64("label"), F.lit(16)).cast("int")
    likely = meet(anchors.withColumn("group", group), rows.withColumn("group", group), blocks, -(-parts // 4),
                  lambda batch: _Positives(batch, positives), "anchor_id long, positive_id long, positive_score long")
    near = checkpointed(_ranked(likely, ["anchor_id"], "positive_score", "positive_id", positives).withColumnRenamed("rank", "place"))

    scores = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("place", "positive_score")))["positive_score"].alias("positives"))
    asking = anchors.join(scores.withColumnRenamed("anchor_id", "id"), "id").withColumn("group", F.lit(0))
    hard = meet(asking, rows.withColumn("group", F.lit(0)), blocks, parts, lambda batch: _Negatives(batch, positives, negatives, window),
                "anchor_id long, place long, negative_id long, negative_score long")
    return _ranked(hard, ["anchor_id", "place"], "negative_score", "negative_id", negatives).join(near, ["anchor_id", "place"]) \
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
