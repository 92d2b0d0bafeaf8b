"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telpulse.operators.joins import sized
from telpulse.session import checkpointed

__all__ = ["WORD", "documents", "map_documents", "mix64", "row_key", "signed", "sized", "stored"]
#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def stored(df: DataFrame) -> DataFrame:
    """``df`` checkpointed, for jobs of many steps.

    Spark deletes shuffle files once the driver's JVM has collected the plans
    that made them.  With a large heap that can take hours, while every step
    adds files; so the collection is asked for here."""
    out = checkpointed(df)
    df.sparkSession.sparkContext._jvm.System.gc()
    return out


def row_key(id_col: str, text_col: str) -> Column:
    """64-bit key of a row's id and text.

    Any scan computes the same key, so results can be joined back to their
    rows even where ids repeat or are null; only rows that agree in both
    share a key."""
    return F.xxhash64(F.col(id_col), F.col(text_col))


def map_documents(docs: DataFrame, columns: list[Column], schema: str,
                  rows: Callable[[Iterator[tuple]], Iterator[tuple]]) -> DataFrame:
    """Apply ``rows`` to the tuples of each partition; it yields output tuples.

    Tuples stream through Arrow in both directions.  Output batches hold a
    few megabytes, whatever the length of a text."""
    out = docs.sparkSession.createDataFrame([], schema).schema
    from pyspark.sql.pandas.types import to_arrow_schema
    arrow = to_arrow_schema(out)

    def run(batches):
        def tuples():
            for batch in batches:
                # In slices, so that long texts are not all held twice.
                for at in range(0, batch.num_rows, 256):
                    yield from zip(*(c.to_pylist() for c in batch.slice(at, 256).columns))

        held, weight = [], 0
        for row in rows(tuples()):
            held.append(row)
            weight += 64 + sum(len(v) for v in row if isinstance(v, (bytes, str, list)))
            if weight > 4 << 20:
                yield _batch(held, arrow)
                held, weight = [], 0
        if held:
            yield _batch(held, arrow)
        pa.default_memory_pool().release_unused()  # the worker lives on with other tasks

    return docs.select(*columns).mapInArrow(run, out)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(list(v), f.type) for v, f in zip(zip(*rows), schema)], schema=schema)


def signed(value: int) -> int:
    """An unsigned 64-bit value as Spark's signed long."""
    return value - (1 << 64) if value >> 63 else value


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
