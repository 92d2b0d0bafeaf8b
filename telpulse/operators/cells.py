"""Comparisons of two large sides in cells, without pairs of rows.

A cell holds some rows of one side in memory and streams those of the other
past them.  The caller decides which rows meet in which cell."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Search(Protocol):
    """What happens in one cell; both methods yield rows of the result."""

    def add(self, streamed: pa.RecordBatch) -> Iterator[pa.RecordBatch]: ...

    def result(self) -> Iterator[pa.RecordBatch]: ...


def stream_cells(rows: DataFrame, cells: int, search: Callable[[pa.RecordBatch], Search], schema: str) -> DataFrame:
    """Run ``search`` in every cell of ``rows``.

    ``rows`` has ``cell`` (int from 0, below ``cells``), ``side`` (0: held in
    memory, 1: streamed) and ``place``, the order in which rows of a side come.
    A cell without rows of either side gives nothing."""
    tasks = min(cells, max(4 * rows.sparkSession.sparkContext.defaultParallelism, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    placed = rows.repartitionById(tasks, F.col("cell") % tasks).sortWithinPartitions("cell", "side", "place")

    def run(batches):
        here, held, found = None, [], None
        for batch in batches:
            at = np.stack([batch.column(c).to_numpy() for c in ("cell", "side")])
            cuts = [0, *(np.flatnonzero((at[:, 1:] != at[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                if at[0, a] != here:
                    if found:
                        yield from found.result()
                    here, held, found = at[0, a], [], None
                if at[1, a] == 0:
                    held.append(batch.slice(a, b - a))
                elif held or found:
                    found = found or search(pa.concat_batches(held))
                    held = []
                    yield from found.add(batch.slice(a, b - a))
        if found:
            yield from found.result()

    return placed.mapInArrow(run, schema)
