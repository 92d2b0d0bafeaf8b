"""Delimited text sources: compressed, pipe-delimited or Latin-1 CSV.

Files are read with an explicit schema, so no pass is spent inferring types
and every partition parses alike; ``columns`` keeps a subset after parsing,
which Spark prunes from the projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def read_delimited(spark: SparkSession, path: str, schema: str, sep: str = ",", header: bool = True,
                   encoding: str = "UTF-8", columns: Sequence[str] | None = None, null_value: str = "") -> DataFrame:
    """Read delimited files (gzip is detected from the extension) with a DDL schema."""
    df = (spark.read.schema(schema).option("sep", sep).option("header", header).option("encoding", encoding)
          .option("nullValue", null_value).option("mode", "FAILFAST").csv(path))
    return df.select(*columns) if columns else df
