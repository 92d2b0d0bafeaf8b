"""Token shards: documents in id order, stored as wavelet matrices."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telpulse.llm.common import documents, map_documents, row_key, sized
from telpulse.llm.tokens import task_tokenizer, tokenizer_path
from telpulse.llm.wavelet import WaveletMatrix
from telpulse.session import scratch_path

#: Tokens after which a block of a shard is closed; documents are never cut.
BLOCK_TOKENS = 1 << 17


def write_token_shards(docs: DataFrame, target: str, tokenizer: str, id_col: str = "doc_id",
                       text_col: str = "text", end_id: int = 0) -> None:
    """Tokenize documents and write them to ``target`` in ascending id order.

    Each task writes one Parquet file, a shard.  Its rows are blocks of whole
    documents: ``shard``, ``start`` (ids before the block in the shard),
    ``ids`` and ``lengths`` of its documents, and ``matrix``, a
    ``WaveletMatrix`` of their token ids, each document's ended by ``end_id``.
    Null texts count as empty; null ids come first; rows that share an id are
    ordered by a hash of their text, so one id can fill several shards."""
    def encode(rows):
        from pyspark import TaskContext
        encoder, shard, end = task_tokenizer(tokenizer), TaskContext.get().partitionId(), end_id.to_bytes(4, "little")
        idents, texts, size, start = [], [], 0, 0

        def block():
            ids = np.frombuffer(b"".join(texts), "<u4")
            return shard, start, idents, [len(t) // 4 for t in texts], WaveletMatrix.build(ids).to_bytes()

        for ident, ids in encoder.encode_rows(rows):
            ids += end
            idents.append(ident)
            texts.append(ids)
            size += len(ids) // 4
            if size >= BLOCK_TOKENS:
                yield block()
                idents, texts, size, start = [], [], 0, start + size
        if texts:
            yield block()

    order = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
                        row_key(id_col, text_col).alias("tie"))
    order = order.repartitionByRange("id", "tie").sortWithinPartitions("id", "tie")
    shards = map_documents(order, [F.col("id"), F.col("text")],
                           "shard long, start long, ids array<long>, lengths array<int>, matrix binary", encode)
    shards.write.option("compression", "none").parquet(target)


def read_documents(spark: SparkSession, target: str, id_col: str = "doc_id") -> DataFrame:
    """(id, start, token ids as little-endian bytes) of every document in the shards.

    ``start`` counts the ids of all documents before it, over all shards."""
    shards = spark.read.parquet(target)

    def decode(rows):
        for shard, start, idents, lengths, matrix in rows:
            ids = WaveletMatrix.from_bytes(matrix).decode().astype("<u4").tobytes()
            at = 0
            for ident, n in zip(idents, lengths):
                yield shard, ident, start + at, ids[4 * at:4 * (at + n)]
                at += n

    found = map_documents(shards, [F.col(c) for c in ("shard", "start", "ids", "lengths", "matrix")],
                          f"shard long, {id_col} long, at long, tokens binary", decode)
    # One row per file: this window stays small at any corpus size.
    sizes = shards.groupBy("shard").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda s, x: s + x)).alias("n"))
    before = sizes.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before"))
    return found.join(sized(before), "shard").select(id_col, (F.col("before") + F.col("at")).alias("start"), "tokens")


def token_shard_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place, token count and checksum, read back from its shard."""
    target = scratch_path(spark, "token-shards")
    write_token_shards(documents(spark, folder), target, tokenizer_path())
    found = read_documents(spark, target)
    return found.select("doc_id", "start", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
                        F.crc32("tokens").alias("ids_crc32"))
