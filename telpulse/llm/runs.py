"""Stretches of a text that repeat themselves, found from its sorted suffixes.

A run is a stretch of words whose smallest period fits into it several times.
If a run of period q starts at word s, the suffixes at s and s + q agree for
the rest of the run, and no suffix between them agrees with both for so long.
So suffixes are united into classes by decreasing common prefix, as Kruskal's
algorithm unites trees, and two positions that become neighbours within a
class seed a run if they lie closer together than their common prefix allows.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telpulse.llm.common import documents, map_documents

#: Texts are searched together until they hold so many words.
BATCH_WORDS = 1 << 18


def repeated_grams(keys: np.ndarray, length: int) -> np.ndarray:
    """Positions at which ``length`` keys stand that stand elsewhere too.

    Grams are compared by hash, so a few others may be among them."""
    if len(keys) <= length:
        return np.zeros(0, np.int64)
    grams = np.zeros(len(keys) - length + 1, np.uint64)
    for i in range(length):
        grams = (grams ^ keys[i:i + len(grams)].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        grams ^= grams >> np.uint64(29)
    ordered = np.sort(grams)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(twice, grams), len(twice) - 1)
    return np.flatnonzero(twice[at] == grams)


def sorted_suffixes(keys: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Suffixes in ascending order, and their ranks by the first 1, 2, 4, .. keys.

    Every step doubles the number of keys compared and sorts only suffixes
    that still agree with another.  Ranks end in -1 for the end of the keys."""
    n = len(keys)
    order = np.argsort(keys, kind="stable")
    rank = np.full(n + 1, -1, np.int64)
    todo, slots, compared = order, np.arange(n), keys[order]
    levels, length = [], 1
    while True:
        first = np.empty(len(todo), bool)
        first[:1] = True
        np.not_equal(compared[1:], compared[:-1], out=first[1:])
        rank[todo] = slots[np.maximum.accumulate(np.where(first, np.arange(len(todo)), 0))]
        order[slots] = todo
        levels.append(rank.astype(np.int32 if n < 1 << 31 else np.int64))
        alone = first.copy()
        alone[:-1] &= first[1:]
        todo, slots = todo[~alone], slots[~alone]
        if not len(todo):
            return order, levels
        compared = rank[todo] * (n + 1) + rank[np.minimum(todo + length, n)] + 1
        by_next = np.argsort(compared, kind="stable")
        todo, compared = todo[by_next], compared[by_next]
        length *= 2


def common_prefixes(order: np.ndarray, levels: list[np.ndarray], least: int) -> tuple[np.ndarray, ...]:
    """(suffix, next suffix in order, keys they share) where they share ``least`` or more."""
    ranks = levels[min(least.bit_length() - 1, len(levels) - 1)]
    close = np.flatnonzero(ranks[order[1:]] == ranks[order[:-1]])
    left, right = order[close], order[close + 1]
    shared = np.zeros(len(close), np.int64)
    for step in reversed(range(len(levels))):
        shared += (levels[step][left + shared] == levels[step][right + shared]).astype(np.int64) << step
    enough = shared >= least
    return left[enough], right[enough], shared[enough]


def run_seeds(left: np.ndarray, right: np.ndarray, shared: np.ndarray, exponent: int) -> np.ndarray:
    """(position, distance, common prefix) of neighbours that lie close enough.

    Classes of suffixes grow by the longest common prefixes first; the smaller
    one joins the larger, whose positions stay in order.  All pairs that a
    union brings together share exactly the prefix that causes it."""
    by_length = np.argsort(-shared, kind="stable")
    parent: dict[int, int] = {}
    members: dict[int, list[int]] = {}
    seeds = []

    def class_of(p: int) -> int:
        while (up := parent.get(p, p)) != p:
            parent[p] = p = parent.get(up, up)
        return p

    for a, b, length in zip(left[by_length].tolist(), right[by_length].tolist(), shared[by_length].tolist()):
        a, b = class_of(a), class_of(b)
        large, small = members.get(a) or [a], members.get(b) or [b]
        if len(large) < len(small):
            a, b, large, small = b, a, small, large
        parent[b] = a
        members.pop(b, None)
        members[a] = large
        for p in small:
            insort(large, p)
        reach, last = length // (exponent - 1), len(small) - 1
        for i, p in enumerate(small):
            at = bisect_left(large, p)
            if at and p - large[at - 1] <= reach and not (i and large[at - 1] == small[i - 1]):
                seeds.append((large[at - 1], p - large[at - 1], length))
            if at + 1 < len(large) and large[at + 1] - p <= reach and not (i < last and large[at + 1] == small[i + 1]):
                seeds.append((p, large[at + 1] - p, length))
    return np.array(seeds, np.int64).reshape(-1, 3)


def find_runs(keys: np.ndarray, least_length: int, exponent: int) -> np.ndarray:
    """(start, length, period) of all runs, by start and period."""
    # A run of period q leaves two suffixes q apart that share this much at least.
    least = min(max(least_length - q, (exponent - 1) * q) for q in range(1, least_length + 1))
    start, period, shared = run_seeds(*common_prefixes(*sorted_suffixes(keys), least), exponent).T
    before = np.maximum(start - 1, 0)
    whole = (period + shared >= least_length) & ((start == 0) | (keys[before] != keys[before + period]))
    found = np.stack([start, period + shared, period], axis=1)[whole]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


class _Codes(dict):
    """Numbers words as they first come up."""

    def __missing__(self, word: bytes) -> int:
        self[word] = code = len(self)
        return code


def _search(texts: list[list[bytes]], least_length: int, exponent: int) -> Iterator[tuple[list, bytes]]:
    """Runs and collapsed text of each list of words."""
    codes = _Codes()
    sizes = np.array([len(words) for words in texts])
    ends = np.cumsum(sizes)
    keys = np.fromiter(map(codes.__getitem__, chain.from_iterable(texts)), np.int64, ends[-1])
    keys += np.repeat(np.arange(len(texts)), sizes) * len(codes)  # words of different texts are never equal
    least = min(max(least_length - q, (exponent - 1) * q) for q in range(1, least_length + 1))
    some = np.zeros(len(texts), bool)
    some[np.searchsorted(ends, repeated_grams(keys, least), side="right")] = True
    runs: dict[int, np.ndarray] = {}
    if some.any():
        searched = np.flatnonzero(some)
        found = find_runs(keys[np.repeat(some, sizes)], least_length, exponent)
        borders = np.cumsum(sizes[searched])
        of = np.searchsorted(borders, found[:, 0], side="right")
        found[:, 0] -= (borders - sizes[searched])[of]
        cuts = np.searchsorted(of, np.arange(len(searched) + 1))
        runs = {int(t): found[a:b] for t, a, b in zip(searched, cuts, cuts[1:]) if a < b}
    for i, words in enumerate(texts):
        if i in runs:
            start, length, period = runs[i].T
            depth = np.zeros(len(words) + 1, np.int64)
            np.add.at(depth, start + period, 1)
            np.add.at(depth, start + length, -1)
            words = [words[j] for j in np.flatnonzero(np.cumsum(depth[:-1]) == 0).tolist()]
        yield runs[i].tolist() if i in runs else [], b" ".join(words)


def periodic_runs(docs: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",),
                  least_length: int = 6, least_exponent: int = 4) -> DataFrame:
    """``keep``, ``runs`` (start, length, period) and ``collapsed`` for each row.

    A run is a stretch of at least ``least_length`` words that holds its
    smallest period ``least_exponent`` times or more (two at least) and that no
    neighbouring word extends.  Runs come by start, then period.  ``collapsed``
    has the words outside runs and the first period of each run, with one space
    between; a word that any run repeats goes.  Null and wordless texts have no
    runs and collapse to nothing.  Columns not kept are ignored, and rows that
    repeat are searched one by one."""
    if least_exponent < 2 or least_length < 1:
        raise ValueError("a run holds its period twice at least")
    kept = docs.select(*keep)
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema]
                       + ["runs array<struct<start:bigint,length:bigint,period:bigint>>", "collapsed string"])

    def rows(tuples):
        held, texts, words = [], [], 0
        for *ids, text in tuples:
            held.append(ids)
            texts.append((text or b"").split())  # splits bytes at ASCII white space only
            words += len(texts[-1])
            if words >= BATCH_WORDS:
                yield from result(held, texts)
                held, texts, words = [], [], 0
        if held:
            yield from result(held, texts)

    def result(held, texts):
        for ids, (runs, collapsed) in zip(held, _search(texts, least_length, least_exponent)):
            yield (*ids, [dict(zip(("start", "length", "period"), r)) for r in runs], collapsed)

    columns = [F.col(c) for c in keep] + [F.col(text_col).cast("binary").alias("_text")]
    return map_documents(docs, columns, schema, rows)


def strongest(runs: str) -> Column:
    """The run that holds its period most often, the first of equals; null without runs."""
    def stronger(best: Column, run: Column) -> Column:
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)
    return F.aggregate(runs, F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>"), stronger)


def run_report(docs: DataFrame) -> DataFrame:
    """The runs of every document: their number, the strongest, and digests of
    all runs and of the collapsed text."""
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = F.col("best")
    return periodic_runs(docs).withColumn("best", strongest("runs")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best["start"].alias("start"), best["length"].alias("length"),
        best["period"].alias("period"), F.floor(1000 * best["length"] / best["period"]).alias("exponent_milli"),
        F.sha2(F.concat_ws("", listed), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def document_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs in the documents of a folder as they are."""
    return run_report(documents(spark, folder))
