"""From raw documents to packed training sequences, in five written stages.

Toxic documents go; of exact and of near copies one stays; sources are mixed
to their target weights, so a document may be left out or appear up to three
times; what remains is tokenized and packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telpulse.llm.common import documents, row_key, sized
from telpulse.llm.exact_dedup import exact_duplicates
from telpulse.llm.mixing import mix_sources, word_count
from telpulse.llm.near_dedup import near_duplicates
from telpulse.llm.packing import pack_documents
from telpulse.llm.tokens import tokenizer_path
from telpulse.llm.toxicity import score_toxicity
from telpulse.session import checkpointed, scratch_path


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` less the rows whose key is in ``dropped`` (one column, ``row_key``)."""
    gone = checkpointed(dropped.select(F.col("row_key").alias("_gone")).distinct())
    return docs.join(sized(gone), row_key("doc_id", "text") == F.col("_gone"), "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose probability of being toxic is below one half."""
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    return _without(docs, score_toxicity(docs, labels).filter("score >= 0.5"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts: the one with the largest id."""
    keys = checkpointed(exact_duplicates(docs).filter("group_size > 1").groupBy("row_key")
                        .agg(F.max("kept").alias("kept"), F.count("*").alias("rows")))
    # Rows that agree in id and text share a key: they go, and one comes back.
    repeated = keys.filter("kept and rows > 1").select(F.col("row_key").alias("_repeated"))
    back = docs.withColumn("_key", row_key("doc_id", "text")).join(sized(repeated), F.col("_key") == F.col("_repeated"), "left_semi")
    return _without(docs, keys.filter("not kept or rows > 1")).unionByName(back.dropDuplicates(["_key"]).drop("_key"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    rows = checkpointed(near_duplicates(docs).filter("n_shingles > 0"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))["row_key"]
    groups = rows.groupBy("component").agg(first.alias("stays"), F.count("*").alias("n")).filter("n > 1")
    return _without(docs, rows.join(sized(checkpointed(groups)), "component").filter("row_key <> stays"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    # Documents travel as one value, so that their columns can have any name.
    rows = docs.select(F.struct(*docs.columns).alias("document"), "source", word_count("text").alias("size"), row_key("doc_id", "text").alias("key"))
    copies = F.explode(F.array_repeat(F.lit(True), F.col("copies")))
    return mix_sources(rows, "size", "key").select("document", copies.alias("copy")).select("document.*")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, packed piece by piece into sequences."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``, each written and reread."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        target = scratch_path(spark, f"stage-{name}")
        stage(spark, docs, folder).write.parquet(target)
        docs = spark.read.parquet(target)
    return docs
