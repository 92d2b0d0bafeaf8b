"""Packing of tokenized documents into training sequences of several lengths."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telpulse.llm.common import documents, map_documents
from telpulse.llm.tokens import task_tokenizer, tokenizer_path

#: Context sizes, longest first, each half the one before.
TIERS = (1024, 512, 256, 128)

#: Tokens that a task gathers before it packs them.
BUFFER_TOKENS = 4 << 20

Piece = tuple[int, int, int]  # document in the buffer, first token, tokens


def pack_lengths(lengths: list[int], tiers: tuple[int, ...] = TIERS) -> list[tuple[int, list[Piece]]]:
    """Pack documents of the given token counts; returns (context size, pieces).

    Whole windows of the longest size are cut off first.  What is left of a
    document goes to the shortest tier that holds it.  Tier by tier, longest
    first, each window starts with a piece of its own tier, and its gap is
    filled from shorter tiers: with pieces that fit, or else with the head of
    one that doesn't.  Every window is full except the very last."""
    shelves: dict[int, list[Piece]] = {t: [] for t in tiers}
    packed: list[tuple[int, list[Piece]]] = []

    def shelve(doc: int, start: int, n: int) -> None:
        shelves[min(t for t in tiers if t >= n)].append((doc, start, n))

    for doc, n in enumerate(lengths):
        whole = n - n % tiers[0]
        packed += [(tiers[0], [(doc, at, tiers[0])]) for at in range(0, whole, tiers[0])]
        if n > whole:
            shelve(doc, whole, n - whole)
    left = sum(p[2] for shelf in shelves.values() for p in shelf)
    for tier in tiers:
        while left >= tier and (shelves[tier] or tier == tiers[-1] or left >= 2 * tier):
            window, gap = [], tier
            while gap:
                own = shelves[tier] if not window else None
                shelf = own or next((shelves[t] for t in tiers if t <= gap and shelves[t]), None) \
                    or next(shelves[t] for t in reversed(tiers) if shelves[t])
                doc, start, n = shelf.pop()
                if n > gap:
                    shelve(doc, start + gap, n - gap)
                    n = gap
                window.append((doc, start, n))
                gap -= n
            packed.append((tier, window))
            left -= tier
    rest = [p for t in tiers for p in shelves[t]]
    return packed + [(tiers[0], rest)] * bool(rest)


def step_groups(costs: list[int], size: int) -> list[int]:
    """Deal sequences to steps of about ``size``, back and forth by falling cost."""
    steps = max(1, -(-len(costs) // size))
    out = [0] * len(costs)
    for rank, i in enumerate(sorted(range(len(costs)), key=lambda i: -costs[i])):
        turn, at = divmod(rank, steps)
        out[i] = steps - 1 - at if turn % 2 else at
    return out


def pack_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                   tiers: tuple[int, ...] = TIERS, end_id: int = 0, step_size: int = 64) -> DataFrame:
    """Tokenize every document, end it with ``end_id`` and pack the ids.

    Returns one row per piece: the document's id, ``start`` and ``length`` in
    its ids, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id``, ``offset`` in that sequence, ``context`` (its size) and
    ``step_id``, which groups sequences whose attention cost adds up alike.
    Null texts count as empty; repeated rows are packed each time.

    Each task packs its own documents, so nothing is shuffled; it leaves at
    most one unfilled sequence per ``BUFFER_TOKENS``."""
    def pack(rows: Iterator[tuple]) -> Iterator[tuple]:
        from pyspark import TaskContext
        encoder, base = task_tokenizer(tokenizer), TaskContext.get().partitionId() << 33
        end, done, steps = end_id.to_bytes(4, "little"), 0, 0
        held: list[tuple] = []

        def flush():
            nonlocal done, steps
            packed = pack_lengths([len(ids) // 4 for _, ids in held], tiers)
            groups = step_groups([sum(n * n for _, _, n in window) for _, window in packed], step_size)
            for (context, window), group in zip(packed, groups):
                at = 0
                for doc, start, n in window:
                    ident, ids = held[doc]
                    yield (ident, start, n, ids[4 * start:4 * (start + n)], len(ids) // 4, base + done, at,
                           context, base + steps + group)
                    at += n
                done += 1
            steps += max(groups, default=-1) + 1

        size = 0
        for ident, ids in encoder.encode_rows(rows):
            ids += end
            held.append((ident, ids))
            size += len(ids) // 4
            if size >= BUFFER_TOKENS:
                yield from flush()
                held, size = [], 0
        yield from flush()

    return map_documents(
        docs, [F.col(id_col), F.col(text_col)],
        f"{id_col} {docs.schema[id_col].dataType.simpleString()}, start long, length long, ids binary, doc_tokens long, "
        "sequence_id long, offset long, context int, step_id long", pack)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens, piece by piece."""
    packed = pack_documents(documents(spark, folder), tokenizer_path())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "context", "step_id")
