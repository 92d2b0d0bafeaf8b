"""Periodic runs against a plain search over all periods."""

import hashlib
import random

from telpulse.llm.runs import periodic_runs, run_report


def plain_runs(words, least_length=6, exponent=4):
    found = []
    for q in range(1, len(words) // exponent + 1):
        s = 0
        while s + q < len(words):
            t = s
            while t + q < len(words) and words[t] == words[t + q]:
                t += 1
            run = words[s:t + q]
            smallest = all(any(run[i] != run[i + p] for i in range(len(run) - p)) for p in range(1, q))
            if t > s and len(run) >= max(least_length, exponent * q) and smallest:
                found.append((s, len(run), q))
            s = max(t, s + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapse(words, runs):
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def texts():
    rng = random.Random(11)
    for _ in range(120):
        words = []
        for _ in range(rng.randrange(1, 6)):
            unit = [rng.choice("ab" if rng.random() < 0.5 else "abcdé") for _ in range(rng.randrange(1, 7))]
            words += (unit * 9)[:rng.randrange(1, 40)]
        yield rng.choice((" ", "\n", " \t ")).join(words)


def test_runs_and_collapsed_texts_match_a_plain_search(spark):
    odd = [None, "", " \n\t", "a", "a " * 5, "a " * 6, "x y " * 8, "x\x1cy " * 8, "ab c " * 30_000, "ab " * 4 + "z " + "ab " * 7]
    docs = list(enumerate(odd + list(texts()))) * 2  # every row twice
    # Columns named as the results are left out.
    table = spark.createDataFrame([(i, t, i, "x") for i, t in docs], "doc_id long, text string, runs long, collapsed string")
    for least_length, exponent in ((6, 4), (3, 2)):
        got = periodic_runs(table, least_length=least_length, least_exponent=exponent).collect()
        assert len(got) == len(docs)
        for (i, text), r in zip(docs, got):
            words = (text or "").encode().split()
            words = [w.decode() for w in words]
            want = [(0, len(words), 2)] if len(words) > 50_000 else plain_runs(words, least_length, exponent)
            assert (r.doc_id, [tuple(x) for x in r.runs]) == (i, want)
            assert r.collapsed == collapse(words, want)


def test_report_names_the_run_that_repeats_most(spark):
    text = "a b " * 4 + "c " + "d " * 6 + "e " + "f " * 6
    rows = run_report(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).collect()
    first, empty = sorted(rows, key=lambda r: r.doc_id)
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (3, 9, 6, 1, 6000)
    assert first.runs_sha256 == hashlib.sha256(b"0,8,2\n9,6,1\n16,6,1\n").hexdigest()
    assert first.collapsed_sha256 == hashlib.sha256(b"a b c d e f").hexdigest()
    nothing = hashlib.sha256(b"").hexdigest()
    assert tuple(empty) == (2, 0, None, None, None, None, nothing, nothing)


def test_no_documents_give_no_runs(spark):
    assert run_report(spark.createDataFrame([], "doc_id long, text string")).collect() == []
