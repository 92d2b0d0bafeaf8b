"""Exact deduplication by recursive hash partitioning (Grace hashing)."""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telpulse.llm.common import documents, map_documents, row_key, sized
from telpulse.session import checkpointed

#: Bytes of distinct text that one hash table may hold before it spills.
TABLE_BYTES = 64 << 20

#: Spill files written by each level of partitioning.
FAN_OUT = 16

_NO_ID = -(1 << 63)


def distinct_contents(records: Iterable[tuple[bytes, int, int]], table_bytes: int = TABLE_BYTES,
                      level: int = 0) -> Iterator[tuple[bytes, int, int]]:
    """Merge (content, largest id, rows) records of equal content.

    Contents are compared in full, in a dict (an open-addressing table).  Once
    it holds ``table_bytes`` of text, everything is dealt to spill files by a
    hash that changes with the level, and each file is handled the same way.
    The files live in the task's own scratch folder and go when it ends."""
    table: dict[bytes, tuple[int, int]] = {}
    held, records = 0, iter(records)
    for content, top, rows in records:
        if content in table:
            seen = table[content]
            table[content] = (max(seen[0], top), seen[1] + rows)
            continue
        table[content] = (top, rows)
        held += len(content)
        if held > table_bytes and len(table) > 1:
            break
    else:
        for content, (top, rows) in table.items():
            yield content, top, rows
        return
    with tempfile.TemporaryDirectory(prefix="buckets-") as folder:
        paths = [f"{folder}/{i}" for i in range(FAN_OUT)]
        files = [open(p, "wb") for p in paths]

        def spill(record):
            digest = hashlib.blake2b(record[0], digest_size=4, salt=level.to_bytes(4, "big")).digest()
            pickle.dump(record, files[int.from_bytes(digest, "big") % FAN_OUT])

        while table:
            content, (top, rows) = table.popitem()
            spill((content, top, rows))
        for record in records:
            spill(record)
        for f in files:
            f.close()
        for p in paths:
            yield from distinct_contents(_read(p), table_bytes, level + 1)


def _read(path: str) -> Iterator[tuple[bytes, int, int]]:
    with open(path, "rb") as f:
        while True:
            try:
                yield pickle.load(f)
            except EOFError:
                return


def _combined(rows: Iterator[tuple], table_bytes: int) -> Iterator[tuple]:
    """Copies within one task merged, emptying the table whenever it is full."""
    table: dict[bytes, tuple[int, int]] = {}
    held = 0
    for ident, text in rows:
        content, ident = (text or b"").lower(), _NO_ID if ident is None else ident
        top, n = table.get(content, (_NO_ID, 0))
        held += 0 if n else len(content)
        table[content] = (max(top, ident), n + 1)
        if held > table_bytes:
            yield from ((c, *v) for c, v in table.items())
            table, held = {}, 0
    yield from ((c, *v) for c, v in table.items())


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Group rows whose texts are equal once A-Z are lower-cased.

    Returns one row per input row: ``row_key``, the id, ``keep_id`` (largest
    id of the group), ``group_size``, ``kept`` and ``text_sha256``.  Null
    texts count as empty, null ids as smallest; of rows that also share the
    id exactly one is kept.  Other columns are ignored.

    Digests say which rows can have a twin; only those rows' texts travel,
    merged within each task first, so a text that a third of all rows share
    crosses the network once per task.  The groups, their sizes and the id that
    stays come from comparing the complete texts."""
    docs = docs.select(id_col, text_col)  # other columns may bear any name

    def digest(rows):
        from pyspark import TaskContext
        at = TaskContext.get().partitionId() << 33
        for n, (key, ident, text) in enumerate(rows):
            yield key, ident, hashlib.sha256((text or b"").lower()).digest(), at + n

    def combine(rows):
        for content, top, n in _combined(rows, table_bytes):
            yield hashlib.sha256(content).digest(), content, top, n

    def resolve(rows):
        for content, top, n in distinct_contents(((c, t, n) for _, c, t, n in rows), table_bytes):
            yield hashlib.sha256(content).digest(), None if top == _NO_ID else top, n

    text = F.col(text_col).cast("binary").alias("text")
    ident = F.col(id_col).cast("long").alias("id")
    rows = checkpointed(map_documents(
        docs, [row_key(id_col, text_col), ident, text],
        "row_key long, id long, digest binary, row_no long", digest))
    repeated = checkpointed(rows.groupBy("digest").count().filter("count > 1").select("digest"))
    twins = checkpointed(rows.join(sized(repeated), "digest").select(F.col("row_key").alias("twin")).distinct())
    groups = map_documents(
        docs.join(sized(twins), row_key(id_col, text_col) == F.col("twin"), "left_semi"), [ident, text],
        "digest binary, content binary, top long, n long", combine).repartition("digest")
    groups = checkpointed(map_documents(groups, [F.col(c) for c in groups.columns],
                                        "digest binary, keep_id long, group_size long", resolve))
    # Rows of a group may share the id that stays; one of them is enough.
    staying = rows.join(sized(groups), "digest").where(F.col("id").eqNullSafe(F.col("keep_id")))
    found = checkpointed(groups.join(staying.groupBy("digest").agg(F.max("row_no").alias("kept_row")), "digest"))
    one = F.col("group_size").isNull()
    return rows.join(sized(found), "digest", "left").select(
        "row_key", F.col("id").alias(id_col),
        F.when(one, F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (one | (F.col("row_no") == F.col("kept_row"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def exact_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among all documents: who stays, group sizes and digests."""
    found = exact_duplicates(documents(spark, folder))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
