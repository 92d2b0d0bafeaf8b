"""Removal of long passages that occur more than once anywhere in a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telpulse.llm.common import documents, map_documents, mix64, signed, sized
from telpulse.session import checkpointed

#: Bytes of the string whose smallest hash marks the token a window is filed under.
TOKEN_BYTES = 32

#: Starts filed together at most, and stretches of one token compared in one task.
RUN, TOGETHER = 1024, 20_000

_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)


def _words(text: bytes) -> np.ndarray:
    """The eight bytes from each position on, as one number."""
    return np.ndarray((len(text) - 7,), "<u8", text, 0, (1,))


def leading_tokens(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every 32-byte string, and for each start of a
    ``length``-byte string the smallest one inside it: its leading token.

    Equal strings have equal tokens, and neighbouring starts mostly share theirs."""
    w, n = _words(text), len(text) - TOKEN_BYTES + 1
    h = w[:n] * np.uint64(_STEP)
    for i in (8, 16, 24):
        h = (h ^ (h >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93) + w[i:i + n]
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(32)
    width = length - TOKEN_BYTES + 1
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = h
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return h, np.minimum(behind[:n - width + 1], ahead[width - 1:n])


def stretches(text: bytes, length: int) -> Iterator[tuple[int, int, int, bool]]:
    """(leading token, first start, starts, whether the token recurs in there)
    for runs of starts with one token."""
    hashes, tokens = leading_tokens(text, length)
    cuts = np.flatnonzero(tokens[1:] != tokens[:-1]) + 1
    for a, b in zip(np.append(0, cuts).tolist(), np.append(cuts, len(tokens)).tolist()):
        for at in range(a, b, RUN):
            n = min(RUN, b - at)
            again = np.count_nonzero(hashes[at:at + n + length - TOKEN_BYTES] == tokens[a]) > 1
            yield int(tokens[a]), at, n, again


def suffix_keys(text: bytes, length: int) -> np.ndarray:
    """A 64-bit key of the first ``length`` bytes of every suffix that has them."""
    parts = mix64(_words(text) * np.uint64(_STEP))
    n = len(parts)
    up = np.full(n, _STEP, np.uint64)
    up[0] = 1
    down = np.full(n, _BACK, np.uint64)
    down[0] = 1
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(parts * np.cumprod(up))))
    span, starts = length - 7, len(text) - length + 1
    return mix64((total[span:] - total[:-span]) * np.cumprod(down)[:starts])


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Maximal runs that sorted or unsorted (start, end) spans cover."""
    out: list[list[int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1][1] = max(out[-1][1], b)
        else:
            out.append([a, b])
    return [tuple(x) for x in out]


def _runs(flags: np.ndarray) -> Iterator[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate(([0], flags.view(np.int8), [0]))))
    return zip(edges[::2].tolist(), edges[1::2].tolist())


def repeated_spans(docs: DataFrame, text_col: str = "text", length: int = 400) -> DataFrame:
    """(text_key, start, end): bytes covered by ``length``-byte strings that
    also start elsewhere, in another row or in the same one.

    ``text_key`` is ``xxhash64`` of the text.  Suffixes are filed under their
    leading token.  Stretches of text that occur twice in full, or whose token
    occurs once, are settled by counting.  For the others Spark samples
    splitters and range-partitions the stretches by leading token; each task
    sorts their suffixes and compares neighbours.  A token never spans two
    partitions, so no boundary needs a second look.  A token of very many
    stretches is cut into slices by suffix key, each sorted on its own."""
    docs = docs.select(text_col)  # other columns may bear any name
    text = F.col(text_col).cast("binary").alias("text")
    key = F.xxhash64(text_col).alias("text_key")

    def file(rows):
        for text_key, text in rows:
            if text and len(text) >= length:
                for token, at, n, again in stretches(text, length):
                    yield text_key, signed(token), at, n, again, signed(xxhash.xxh3_64_intdigest(text[at:at + n + length - 1]))

    filed = checkpointed(map_documents(docs, [key, text], "text_key long, token long, at int, n int, again boolean, stretch long", file))
    tokens = filed.groupBy("token").agg(F.count("*").alias("rows"), F.max("again").alias("again"),
                                        ((F.min("stretch") != F.max("stretch")) | F.max("again")).alias("differ")) \
        .filter("rows > 1 or again").select("token", "differ")
    shared = checkpointed(filed.join(tokens, "token"))
    distinct = checkpointed(shared.groupBy("token", "stretch", "differ").agg(
        F.count("*").alias("copies"), F.min(F.struct("text_key", "at", "n")).alias("first")))
    whole = shared.join(distinct.filter("copies > 1").select("token", "stretch"), ["token", "stretch"], "left_semi") \
        .select("text_key", F.col("at").alias("start"), (F.col("at") + F.col("n") + length - 1).alias("end"))

    open_ = distinct.filter("differ").select("token", "copies", "first.*")
    slices = open_.groupBy("token").agg(F.ceil(F.count("*") / TOGETHER).cast("int").alias("slices")).filter("slices > 1")
    open_ = open_.join(sized(slices), "token", "left").withColumn("slices", F.coalesce("slices", F.lit(1)))
    by_text = open_.groupBy("text_key").agg(F.collect_list(F.struct("token", "at", "n", "copies", "slices")).alias("parts"))
    by_text = checkpointed(by_text)
    texts = docs.select(key, text).join(sized(by_text.select("text_key")), "text_key", "left_semi").dropDuplicates(["text_key"])

    def cut(rows):
        for text_key, text, parts in rows:
            for p in parts:
                piece = text[p["at"]:p["at"] + p["n"] + length - 1]
                for i in range(p["slices"]):
                    yield p["token"], i, p["slices"], text_key, p["at"], p["copies"] > 1, piece

    def compare(rows):
        held, keys, size, last = [], [], 0, None

        def settle():
            every = np.concatenate(keys)
            order = np.argsort(every)
            ranked = every[order]
            same = ranked[1:] == ranked[:-1]
            twice = np.zeros(len(every), bool)
            twice[order[1:][same]] = True
            twice[order[:-1][same]] = True
            at = 0
            for (text_key, start, known, places), k in zip(held, keys):
                flags, at = twice[at:at + len(k)], at + len(k)
                if known or not flags.any():
                    continue
                if places is not None:
                    full = np.zeros(int(places[-1]) + 1, bool)
                    full[places[flags]] = True
                    flags = full
                for a, b in _runs(flags):
                    yield text_key, start + a, start + b + length - 1

        for token, i, slices, text_key, at, known, piece in rows:
            if size > 1 << 21 and (token, i) != last:
                yield from settle()
                held, keys, size = [], [], 0
            last = token, i
            k, places = suffix_keys(piece, length), None
            if slices > 1:
                places = np.flatnonzero(k % np.uint64(slices) == i)
                k = k[places]
            if len(k):
                held.append((text_key, at, known, places))
                keys.append(k)
                size += len(k)
        if held:
            yield from settle()

    pieces = map_documents(texts.join(by_text, "text_key"), [F.col(c) for c in ("text_key", "text", "parts")],
                           "token long, slice int, slices int, text_key long, at int, known boolean, piece binary", cut)
    pieces = pieces.repartitionByRange("token", "slice").sortWithinPartitions("token", "slice")
    part = map_documents(pieces, [F.col(c) for c in pieces.columns], "text_key long, start int, end int", compare)
    return whole.unionByName(part)


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             length: int = 400) -> DataFrame:
    """Documents without the bytes that ``repeated_spans`` finds.

    Returns per row the id, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal
    removed runs) and ``kept_bytes``: the UTF-8 bytes left, which may begin or
    end inside a character.  Null texts count as empty."""
    spans = repeated_spans(docs, text_col, length).groupBy("text_key") \
        .agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    spans = checkpointed(spans)

    def strip(rows):
        for ident, text, found in rows:
            text = text or b""
            runs = merged([(s["start"], s["end"]) for s in found or ()])
            edges = [0, *(x for run in runs for x in run), len(text)]
            kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
            yield ident, len(text), len(text) - len(kept), len(runs), kept

    rows = docs.select(F.col(id_col), F.col(text_col).cast("binary").alias("text"), F.xxhash64(text_col).alias("text_key"))
    keys = sized(spans.select("text_key"))
    touched = rows.join(keys, "text_key", "left_semi").join(spans, "text_key").select(id_col, "text", "spans")
    clean = rows.join(keys, "text_key", "left_anti").select(id_col, "text", F.lit(None).cast(spans.schema["spans"].dataType).alias("spans"))
    columns = [F.col(c) for c in (id_col, "text", "spans")]
    schema = f"{id_col} {docs.schema[id_col].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept_bytes binary"
    return map_documents(touched, columns, schema, strip).unionByName(map_documents(clean, columns, schema, strip))


def passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """What 400-byte passages that recur among all documents take from each."""
    found = remove_repeated_passages(documents(spark, folder))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))
