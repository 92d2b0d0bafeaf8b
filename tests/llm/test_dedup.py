"""Exact copies, near copies and repeated passages against brute force."""

import hashlib
import random
from collections import Counter

import pytest

from telpulse.llm import near_dedup
from telpulse.llm.components import component_stars
from telpulse.llm.exact_dedup import distinct_contents, exact_duplicates
from telpulse.llm.near_dedup import near_duplicates, signature, shingle_set
from telpulse.llm.passages import remove_repeated_passages

SCHEMA = "doc_id long, text string, digest string, row_key long, twin int"


def rows_of(texts):
    return [(i, t, "clash", 1, 2) for i, t in texts]


def test_spilled_buckets_give_the_same_groups():
    rng = random.Random(3)
    records = [(str(rng.randrange(300)).encode() * 5, i, 1) for i in range(3000)]
    want = Counter(c for c, _, _ in records)
    got = list(distinct_contents(records, table_bytes=200))
    assert {c: n for c, _, n in got} == want and len(got) == len(want)
    assert all(top == max(i for c, i, _ in records if c == content) for content, top, _ in got)


def test_exact_copies_with_odd_rows(spark):
    texts = [(1, "Hello World"), (5, "hello world"), (3, "HELLO WORLD"), (7, None), (2, ""), (9, "É"), (10, "é"),
             (4, "same"), (4, "same"), (None, "same"), (None, "alone"), (11, "x" * 200_000)]
    got = exact_duplicates(spark.createDataFrame(rows_of(texts), SCHEMA)).collect()
    assert len(got) == len(texts)
    by_text = Counter((t or "").encode().lower() for _, t in texts)
    sizes = {hashlib.sha256(t).hexdigest(): n for t, n in by_text.items()}
    assert all(r.group_size == sizes[r.text_sha256] for r in got)
    assert Counter(r.text_sha256 for r in got if r.kept) == Counter(sizes.keys())
    assert {r.keep_id for r in got if r.doc_id in (1, 3, 5)} == {5}
    assert {r.keep_id for r in got if r.doc_id in (2, 7)} == {7}


def test_near_copies_link_through_a_chain_of_edits(spark):
    rng = random.Random(5)
    words = [f"w{rng.randrange(10**6)}" for _ in range(400)]
    texts, chain = [], list(words)
    for i in range(12):  # each differs a little from the one before, the last a lot from the first
        texts.append((100 + i, " ".join(chain)))
        chain = chain[:]
        for _ in range(4):
            chain[rng.randrange(400)] = f"e{rng.randrange(10**6)}"
    texts += [(1, " ".join(f"z{rng.randrange(10**6)}" for _ in range(300))), (2, ""), (3, None), (4, "One word"), (5, "one  WORD"), (6, " \n ")]
    got = {r.doc_id: r for r in near_duplicates(spark.createDataFrame(rows_of(texts), SCHEMA), shingle=3, percent=85).collect()}
    assert {got[100 + i].component_id for i in range(12)} == {100}
    assert [i for i in got if got[i].kept] == [i for i in got if i == got[i].component_id]
    assert got[5].component_id == 4 and got[5].n_shingles == 1
    assert [got[i].component_id for i in (1, 2, 3, 6)] == [1, 2, 3, 6] and got[3].n_shingles == 0


def test_long_lists_of_copies_under_the_threshold(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "LONG_LIST", 3)
    monkeypatch.setattr(near_dedup, "BLOCK", 16)
    rng = random.Random(9)
    base = [f"w{rng.randrange(10**6)}" for _ in range(300)]
    texts = []
    for i in range(120):
        words = base[:]
        for _ in range(rng.choice((3, 6, 9))):
            words[rng.randrange(300)] = f"e{rng.randrange(10**6)}"
        texts.append((i, " ".join(words)))
    sets = [set(shingle_set(t.encode(), 3).tolist()) for _, t in texts]
    group = list(range(120))
    for a in range(120):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: r.component_id for r in near_duplicates(spark.createDataFrame(rows_of(texts), SCHEMA), shingle=3, percent=85).collect()}
    assert [got[i] for i in range(120)] == group and len(set(group)) > 5


def jobs_of(spark, name, work):
    """What ``work`` returns, and how many Spark jobs it took."""
    spark.sparkContext.setJobGroup(name, name)
    try:
        return work(), len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


@pytest.mark.parametrize("shape", ["random", "chain", "stars", "none"])
def test_components_match_merging_one_edge_at_a_time(spark, shape):
    rng = random.Random(4)
    edges = {"random": [(rng.randrange(-200, 200), rng.randrange(-200, 200)) for _ in range(180)],
             "chain": rng.sample([(i * 37 % 101, (i + 1) * 37 % 101) for i in range(100)], 100),
             "stars": [(i % 5, i) for i in range(60)] * 2, "none": []}[shape]
    group = {x: x for e in edges for x in e}
    for a, b in edges:
        low, high = sorted((group[a], group[b]))
        group = {x: low if g == high else g for x, g in group.items()}
    got = component_stars(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted(map(tuple, got)) == sorted((x, g) for x, g in group.items() if x != g)


def test_pairs_of_near_copies_take_few_jobs(spark):
    """Each job leaves records of its tasks in the driver's memory."""
    rng = random.Random(6)
    texts = []
    for i in range(0, 60, 2):
        words = [f"w{rng.randrange(10**6)}" for _ in range(200)]
        texts += [(i, " ".join(words)), (i + 1, " ".join(words[:-1]))]
    docs = spark.createDataFrame(rows_of(texts), SCHEMA)
    got, jobs = jobs_of(spark, "near copies", lambda: near_duplicates(docs, shingle=3, percent=85).collect())
    assert all(r.component_id == r.doc_id // 2 * 2 for r in got) and len(got) == 60
    assert jobs <= 75, jobs


def test_signatures_estimate_similarity():
    a, b = (shingle_set(" ".join(map(str, range(x, x + 1000))).encode(), 3) for x in (0, 100))
    same = (signature(a, 512) == signature(b, 512)).mean()
    assert abs(same - 898 / 1098) < 0.08


@pytest.mark.parametrize("length", [60])
def test_repeated_passages_match_brute_force(spark, length):
    rng = random.Random(8)
    noise = lambda n: "".join(rng.choice("abcdeé ") for _ in range(n))
    passage, other = noise(150), noise(75)
    texts = [noise(90) + passage + noise(40), passage[20:] + noise(30), noise(10) + passage[:80] + other, other + noise(99),
             "ab" * 90, "ab" * 20, "", None, noise(300), noise(61)]
    texts += [texts[8], noise(20) + other[:60] + noise(5) + other[10:]]
    data = [(i, t) for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in remove_repeated_passages(spark.createDataFrame(rows_of(data), SCHEMA), length=length).collect()}
    raw = {i: (t or "").encode() for i, t in data}
    seen = Counter(t[a:a + length] for t in raw.values() for a in range(len(t) - length + 1))
    for i, t in raw.items():
        gone = {b for a in range(len(t) - length + 1) if seen[t[a:a + length]] > 1 for b in range(a, a + length)}
        assert got[i].kept_bytes == bytes(c for b, c in enumerate(t) if b not in gone), i
        assert got[i].n_removed == len(gone) and got[i].n_bytes == len(t)
        assert got[i].n_spans == sum(b - 1 not in gone for b in gone)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert exact_duplicates(none).count() == near_duplicates(none).count() == remove_repeated_passages(none).count() == 0
