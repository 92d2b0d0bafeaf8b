"""Exact search for the rows with the highest inner products.

Candidates are read by descending length.  An inner product is at most the
product of both lengths, so a query is done once that falls below the worst
score on its shortlist.  Rotated onto their singular vectors, most of a
vector's length lies in its first components: their partial sum, and the
lengths of both remainders, bound the inner product by Cauchy-Schwarz.  Only
pairs whose bound reaches the shortlist are scored, in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telpulse.llm.vectors import Shortlists, cells_for, embeddings, meet, stacked, whole_numbers
from telpulse.session import checkpointed

#: Share of the squared length that the first rotated components hold.
HEAD_SHARE = 0.875
RESULT = "query_id long, vec_id long, score long"


def singular_vectors(vectors: DataFrame, width: int) -> tuple[np.ndarray, int]:
    """Right singular vectors of all rows of ``vector``, the strongest first, and
    how many of them hold ``HEAD_SHARE`` of the squared length.

    Each partition sums the products of its columns; the driver gets one
    number for every pair of columns."""
    def products(batches):
        total = np.zeros((width, width))
        for batch in batches:
            x = stacked(batch.column(0)).astype(float)
            total += x.T @ x
        yield pa.RecordBatch.from_pydict({"cell": np.arange(width * width), "total": total.ravel()})

    sums = vectors.select("vector").mapInArrow(products, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total"))
    cells = sums.toPandas().sort_values("cell")["total"].to_numpy().reshape(width, width)
    strength, rotation = np.linalg.eigh(cells)
    held = np.cumsum(np.maximum(strength[::-1], 0))
    return rotation[:, ::-1], int(np.searchsorted(held, HEAD_SHARE * held[-1])) + 1


class _Search:
    """Shortlists of one block of queries."""

    def __init__(self, queries: pa.RecordBatch, k: int, rotation: np.ndarray, head: int):
        self.rotation, self.head = rotation, head
        self.ids = queries.column("id").to_numpy()
        self.exact, self.rotated, self.length, self.rest = self.measured(queries)
        self.lists = Shortlists(len(self.ids), k)
        self.lists.floor = queries.column("floor").fill_null(Shortlists.LOWEST).to_numpy().copy()

    def measured(self, batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        exact = stacked(batch.column("vector"))
        rotated = exact @ self.rotation
        return exact, rotated[:, :self.head], np.linalg.norm(rotated, axis=1), np.linalg.norm(rotated[:, self.head:], axis=1)

    def add(self, candidates: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for at in range(0, candidates.num_rows, 4096):
            tile = candidates.slice(at, 4096)
            ids, (exact, rotated, length, rest) = tile.column("id").to_numpy(), self.measured(tile)
            # The bounds are rounded, so they are widened a little.
            within = np.flatnonzero(self.length * length.max() * (1 + 1e-9) >= self.lists.floor)
            for some in np.split(within, range(1024, len(within), 1024)):
                if not (self.lists.floor[some] > Shortlists.LOWEST).all():
                    other = self.ids[some][:, None] != ids
                    self.lists.add_table(some, self.scores(self.exact[some], exact), other, ids)
                    continue
                bound = self.rotated[some] @ rotated.T
                bound += self.rest[some][:, None] * rest
                bound += self.length[some][:, None] * (length * 1e-9)
                row, column = np.nonzero(bound >= self.lists.floor[some][:, None])
                row = some[row]
                score = np.einsum("ij,ij->i", self.exact[row], exact[column])
                good = (score >= self.lists.floor[row]) & (self.ids[row] != ids[column])
                self.lists.add(row[good], score[good], ids[column[good]])
        return iter(())

    @staticmethod
    def scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """All inner products; floating point is exact as long as no sum can pass 2^53."""
        if float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1] < 2.0 ** 53:
            return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
        return a @ b.T

    def result(self) -> Iterator[pa.RecordBatch]:
        found = self.lists
        yield pa.RecordBatch.from_pydict({"query_id": self.ids[found.owner], "vec_id": found.ident, "score": found.score})


def top_inner_products(vectors: DataFrame, k: int, is_query: str = "true") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` other rows with the highest
    inner product with each row for which ``is_query`` holds, ties by smaller id.

    ``vectors`` has ``id`` (long) and ``vector`` (whole numbers, whose inner
    products fit into a long).  Rows without an id or a vector take no part.
    Of rows that repeat an id, the one with the greatest vector counts, and a
    vector shorter than others is filled up with zeros.  Other columns are
    ignored.  Every query with any other row gets an answer, and nothing is
    approximated."""
    spark = vectors.sparkSession
    rows = vectors.where("id is not null and vector is not null").groupBy("id").agg(F.max("vector").alias("vector"))
    rows = rows.withColumn("length", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)))
    tasks = 2 * spark.sparkContext.defaultParallelism
    # Each partition holds a range of lengths, the longest vectors in the first.
    rows = checkpointed(rows.repartitionByRange(tasks, F.desc("length"), "id").withColumn("shelf", F.spark_partition_id()))
    width, asked, longest, first = rows.agg(F.max(F.size("vector")), F.count_if(F.expr(is_query)),
                                            F.max(F.when(F.expr(is_query), F.col("length"))), F.min("shelf")).first()
    if not asked:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    rows = rows.withColumns({"vector": F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector"))),
                             "place": -F.col("length"), "group": F.lit(0)})
    rotation, head = singular_vectors(rows, width)
    queries = rows.where(is_query).select("group", "id", "vector")
    candidates = rows.select("group", "id", "vector", "place", "shelf")
    blocks, parts = cells_for(asked, tasks)

    def search(batch):
        return _Search(batch, k, rotation, head)

    # The longest vectors give every query a score to beat.
    longest_first = candidates.where(F.col("shelf") == first).withColumn("part", F.lit(0)).drop("shelf")
    start = checkpointed(meet(queries.withColumn("floor", F.lit(None).cast("long")), longest_first, blocks, 1, search, RESULT))
    floors = start.groupBy("query_id").agg(F.min("score").alias("floor"), F.count("*").alias("n")).where(F.col("n") == k)
    floors = checkpointed(queries.join(floors.select(F.col("query_id").alias("id"), "floor"), "id", "left"))
    lowest = floors.agg(F.min(F.coalesce("floor", F.lit(Shortlists.LOWEST)))).first()[0]
    others = candidates.where((F.col("shelf") > first) & (F.col("place") * (-longest * (1 + 1e-9)) >= lowest)) \
        .withColumnRenamed("shelf", "part")
    found = start.unionByName(meet(floors, others, blocks, parts, search, RESULT))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 closest vectors of every twentieth embedding, in steps of 1/64."""
    vectors = embeddings(spark, folder).select(F.col("vec_id").alias("id"), whole_numbers("embedding", 64).alias("vector"))
    return top_inner_products(vectors, 20, "id % 20 = 0")
