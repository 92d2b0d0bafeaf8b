"""Near-duplicate documents by an inverted join over MinHash coordinates."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telpulse.llm.common import documents, map_documents, mix64, row_key, signed, sized, stored
from telpulse.llm.components import component_stars

#: MinHash coordinates per signature.
COORDINATES = 64


def required_matches(percent: int, coordinates: int = COORDINATES) -> int:
    """Equal coordinates a pair must show: five standard deviations below the
    mean at the similarity threshold, which misses about one pair in a million."""
    p = percent / 100
    return max(1, int(coordinates * p - 5 * (coordinates * p * (1 - p)) ** 0.5))


def shingle_set(text: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word shingles of a text.

    A-Z are lower-cased.  A text of fewer words is one shingle; a text without
    words has none."""
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(h))
    out = h[:len(h) - size + 1].copy()
    for i in range(1, size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + h[i:len(h) - size + 1 + i]
    return np.unique(mix64(out + np.uint64(size)))


def signature(shingles: np.ndarray, coordinates: int = COORDINATES) -> np.ndarray:
    """Smallest value of each of ``coordinates`` hash functions over a set."""
    rng = np.random.default_rng(20_240)
    a = rng.integers(0, 1 << 31, coordinates, np.uint32) * np.uint32(2) + np.uint32(1)
    b = rng.integers(0, 1 << 32, coordinates, np.uint32)
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    best = np.full(coordinates, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(low), 2048):
        part = low[at:at + 2048]
        np.minimum(best, ((part[None, :] ^ b[:, None]) * a[:, None]).min(axis=1), out=best)
    return best.view(np.int32)


#: Members beyond which a list is compared in blocks, and members of a block.
LONG_LIST, BLOCK = 64, 512


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections, as products of 0/1 matrices."""
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, copies = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = copies > 1
    row, column = row[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(column, (at, at + 4096))
        part = np.zeros((len(sets), 4096), np.float32)
        part[row[a:b], column[a:b] - at] = 1
        total += part @ part.T
    return total


def spanning_links(near: np.ndarray) -> Iterator[tuple[int, int]]:
    """Few of the links of a symmetric 0/1 matrix that connect what all of them do."""
    left = near.any(axis=1)
    while left.any():
        frontier = np.flatnonzero(left)[:1]
        left[frontier] = False
        while len(frontier):
            reached = np.flatnonzero(near[frontier].any(axis=0) & left)
            yield from zip(frontier[near[np.ix_(frontier, reached)].argmax(axis=0)].tolist(), reached.tolist())
            left[reached] = False
            frontier = reached


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5,
                    percent: int = 80, coordinates: int = COORDINATES) -> DataFrame:
    """Components of documents whose shingle sets have a Jaccard similarity of
    at least ``percent`` / 100.

    Returns one row per input row: ``row_key``, the id, ``n_shingles``,
    ``component_id`` (smallest id reachable), ``kept`` (whether the row has
    that id) and ``component`` (a key of the group, also where ids are null).
    Null texts count as empty; documents without words link with
    nothing.  Rows with equal sets are one class from the start.

    Every class is posted under its coordinate values.  A linked pair shares
    at least ``required_matches`` of them, so values that only one class has
    drop out, as do classes with too few others; of the rest only the rarest
    are needed to meet each partner (prefix filter).  Lists are merged against
    their first and last member, then between members not yet connected, and
    lists that lie within one component are skipped.  Pairs that pass the
    count are confirmed on the full sets.  Links join the components found so
    far, so that each step connects only what is new.  Long lists that stay open, such as
    thousands of copies just under the threshold, are compared block by block
    inside the tasks, which emit links only."""
    docs = docs.select(id_col, text_col)  # other columns may bear any name
    need = required_matches(percent, coordinates)

    def sketch(rows):
        for key, ident, text in rows:
            s = shingle_set(text, shingle)
            yield (key, ident, signed(xxhash.xxh3_64_intdigest(s.tobytes())), len(s),
                   signature(s, coordinates) if len(s) else None)

    columns = [row_key(id_col, text_col), F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text")]
    rows = stored(map_documents(
        docs, columns, "row_key long, id long, class long, n_shingles long, signature array<int>", sketch))
    classes = rows.filter("n_shingles > 0").select("class", "signature").dropDuplicates(["class"])
    posts = classes.select("class", F.posexplode("signature").alias("at", "value")) \
        .select("class", F.xxhash64("at", "value").alias("post"))
    common = posts.groupBy("post").agg(F.count("*").alias("n")).filter("n > 1")
    lists = F.sort_array(F.collect_list(F.struct("n", "post")))
    prefix = posts.join(common, "post").groupBy("class").agg(lists.alias("posts")) \
        .filter(F.size("posts") >= need) \
        .select("class", F.explode(F.slice("posts", F.lit(1), F.size("posts") - need + 1)).alias("p")) \
        .select("class", "p.post")
    prefix = stored(prefix)
    members = sized(stored(prefix.select("class").distinct()))

    def sets(rows):
        for _, _, text in rows:
            s = shingle_set(text, shingle)
            yield signed(xxhash.xxh3_64_intdigest(s.tobytes())), s.tobytes()

    wanted = rows.join(members, "class", "left_semi").groupBy("class").agg(F.min("row_key").alias("wanted"))
    wanted = stored(wanted.select("wanted"))
    full = map_documents(docs.join(sized(wanted), row_key(id_col, text_col) == F.col("wanted"), "left_semi"),
                         columns, "class long, shingles binary", sets).dropDuplicates(["class"])
    full = stored(full.join(classes.join(members, "class", "left_semi"), "class"))

    def linked(pairs: DataFrame) -> DataFrame:
        """Pairs (a, b) that agree in enough coordinates and in their full sets."""
        a = full.select(F.col("class").alias("a"), F.col("signature").alias("sig_a"))
        b = full.select(F.col("class").alias("b"), F.col("signature").alias("sig_b"))
        same = F.aggregate(F.zip_with("sig_a", "sig_b", lambda x, y: (x == y).cast("int")), F.lit(0), lambda s, x: s + x)
        close = pairs.distinct().join(a, "a").join(b, "b").filter(same >= need).select("a", "b")
        a = full.select(F.col("class").alias("a"), F.col("shingles").alias("set_a"))
        b = full.select(F.col("class").alias("b"), F.col("shingles").alias("set_b"))

        def confirm(rows: Iterator[tuple]) -> Iterator[tuple]:
            for x, y, p, q in rows:
                p, q = np.frombuffer(p, np.uint64), np.frombuffer(q, np.uint64)
                both = len(np.intersect1d(p, q, assume_unique=True))
                if 100 * both >= percent * (len(p) + len(q) - both):
                    yield x, y

        close = close.join(a, "a").join(b, "b")
        return stored(map_documents(close, [F.col(c) for c in ("a", "b", "set_a", "set_b")],
                                    "a long, b long", confirm))

    def in_blocks(lists: DataFrame) -> DataFrame:
        """Links between the components of long lists, a pair of blocks at a time."""
        def compare(rows: Iterator[tuple]) -> Iterator[tuple]:
            for (_, i, j), group in groupby(rows, key=itemgetter(0, 1, 2)):
                _, _, _, block, parts, sets = zip(*group)
                sets = [np.frombuffer(s, np.uint64) for s in sets]
                size, block, parts = np.array([len(s) for s in sets]), np.array(block), np.array(parts)
                both = overlaps(sets)
                near = 100 * both >= percent * (size[:, None] + size - both)
                near &= parts[:, None] != parts
                if i < j:
                    near &= block[:, None] != block
                yield from ((int(parts[x]), int(parts[y])) for x, y in spanning_links(near))

        blocks = F.ceil(F.col("n") / BLOCK).cast("int")
        rows = lists.withColumn("block", F.pmod(F.xxhash64("class"), blocks).cast("int")) \
            .withColumn("with", F.explode(F.sequence(F.lit(0), blocks - 1))) \
            .select("post", F.least("block", "with").alias("i"), F.greatest("block", "with").alias("j"), "block", "class", "component")
        key = ["post", "i", "j"]
        rows = rows.join(full.select("class", "shingles"), "class").repartition(*key).sortWithinPartitions(*key)
        columns = [F.col(c) for c in (*key, "block", "component", "shingles")]
        return stored(map_documents(rows, columns, "a long, b long", compare))

    def merged(parts: DataFrame, links: DataFrame) -> DataFrame:
        """``parts`` (class, component) with the components that ``links`` connect made one."""
        into = component_stars(links).select("node", F.col("component").alias("into"))
        if into.isEmpty():
            return parts
        return sized(stored(parts.join(sized(into), F.col("component") == F.col("node"), "left")
                            .select("class", F.coalesce("into", "component").alias("component"))))

    def between(links: DataFrame, parts: DataFrame) -> DataFrame:
        """Links of classes as links of their components."""
        a = parts.select(F.col("class").alias("a"), F.col("component").alias("part_a"))
        b = parts.select(F.col("class").alias("b"), F.col("component").alias("part_b"))
        return links.join(a, "a").join(b, "b").select(F.col("part_a").alias("a"), F.col("part_b").alias("b"))

    def still_open(lists: DataFrame, parts: DataFrame) -> DataFrame:
        """Postings of the lists that touch several components, with the length of their list."""
        now = lists.select("post", "class").join(parts, "class")
        spread = now.groupBy("post").agg(F.count("*").alias("n"), F.min("component").alias("x"), F.max("component").alias("y"))
        return stored(now.join(spread.filter("x <> y").select("post", "n"), "post"))

    ends = prefix.groupBy("post").agg(F.min("class").alias("lead"), F.max("class").alias("last"))
    star = prefix.join(ends, "post").select(F.inline(F.array(
        F.struct(F.col("lead").alias("a"), F.col("class").alias("b")), F.struct(F.col("class").alias("a"), F.col("last").alias("b")))))
    parts = merged(members.withColumn("component", F.col("class")), linked(star.filter("a < b")))
    still = still_open(prefix, parts)
    long = still.filter(F.col("n") > LONG_LIST)
    if not long.isEmpty():  # one list for each member mostly closes the others
        longest = long.groupBy("class").agg(F.max(F.struct("n", "post")).alias("top")).select("class", "top.post")
        parts = merged(parts, in_blocks(long.join(longest, ["class", "post"], "left_semi")))
        still = still_open(still, parts)
    short = still.filter(F.col("n") <= LONG_LIST)
    other = short.select("post", F.col("class").alias("b"), F.col("component").alias("other"))
    rest = short.join(other, "post").filter("component < other") \
        .select(F.least("class", "b").alias("a"), F.greatest("class", "b").alias("b"))
    links = between(linked(rest), parts)
    long = still.filter(F.col("n") > LONG_LIST)
    if not long.isEmpty():
        links = links.unionByName(in_blocks(long))
    parts = merged(parts, links)

    found = parts.filter("class <> component").withColumnRenamed("class", "node")
    rows = rows.drop("signature").join(sized(found), F.col("class") == F.col("node"), "left") \
        .withColumn("component", F.coalesce("component", "class"))
    firsts = rows.filter("n_shingles > 0").groupBy("component").agg(F.min("id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    rows = rows.join(sized(stored(firsts.drop("n"))), "component", "left")
    first = F.when(F.col("n_shingles") > 0, F.coalesce("first", "id")).otherwise(F.col("id"))
    return rows.select("row_key", F.col("id").alias(id_col), "n_shingles", first.alias("component_id"),
                       F.col("id").eqNullSafe(first).alias("kept"), "component")


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among all documents: three-word shingles, similarity 0.85."""
    found = near_duplicates(documents(spark, folder), shingle=3, percent=85)
    return found.select("doc_id", "n_shingles", "component_id", "kept")
