"""Tokens read back from packed sequences and from shards equal the library's."""

from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from telpulse.llm.packing import pack_documents, pack_lengths, step_groups
from telpulse.llm.token_shards import read_documents, write_token_shards
from telpulse.llm.tokens import WordTokenizer, task_tokenizer, tokenizer_path
from telpulse.llm.wavelet import WaveletMatrix
from telpulse.session import scratch_path

TEXTS = [(7, "The cat sat. It's 12:30!\n\n\nNew  gap \t tab \n x"), (2, None), (None, "no id"), (3, "wörld ñ 漢字 <|endoftext|> 'some"),
         (3, "same id"), (9, "word " * 3000), (4, " lead and trail "), (5, "a b  c d")]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def test_remembered_words_give_the_librarys_ids(library):
    own = WordTokenizer(tokenizer_path(), remembered=3)
    for _, text in TEXTS:
        assert np.frombuffer(own.encode(text or ""), "<u4").tolist() == library(text)[:-1]


def test_gaps_and_marks_between_words_give_the_librarys_ids(library):
    parts = ["a", "The", "word", " ", " ", " ", " ", "\n", "\n", "\t", "\r\n", ".", ',!"', "12", "\u00b2", "\u00e9", "\u6f22\u5b57", "\u201d",
             "'s", "-", "<|endoftext|>", "\u00a0", "\x85", "\x1c", "\x00", "\u2167", "\u0e01\u0e47", "\U0001f600"]
    draw = np.random.default_rng(4)
    texts = ["".join(draw.choice(parts, draw.integers(0, 25))) for _ in range(3000)]
    own = WordTokenizer(tokenizer_path(), remembered=100)
    for at in range(0, len(texts), 100):
        got = own.encode_all(texts[at:at + 100])
        assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == [library(t)[:-1] for t in texts[at:at + 100]]


def test_later_tasks_of_a_worker_know_the_words_met_before(monkeypatch):
    text = "Zebras,\nquaggas and okapis graze. 12 zebras sleep."
    first = task_tokenizer(tokenizer_path()).encode(text)
    later, learnt = task_tokenizer(tokenizer_path()), []
    monkeypatch.setattr(later, "_learn", lambda words: learnt.extend(words) or range(len(words)))
    assert later.encode(text) == first and not learnt


def test_shards_keep_every_document_in_order(spark, library):
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string")
    target = scratch_path(spark, "test-shards")
    write_token_shards(docs, target, tokenizer_path())
    got = sorted(read_documents(spark, target).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((i for i, _ in TEXTS), key=lambda i: (i is not None, i))
    assert sorted(np.frombuffer(r.tokens, "<u4").tolist() for r in got) == sorted(library(t) for _, t in TEXTS)
    ends = np.cumsum([len(r.tokens) // 4 for r in got]).tolist()
    assert [r.start for r in got] == [0, *ends[:-1]]


def test_wavelet_matrix_answers_without_decoding():
    v = np.random.default_rng(1).integers(0, 300, 3000)
    w = WaveletMatrix.from_bytes(WaveletMatrix.build(v).to_bytes())
    assert (w.decode() == v).all() and [w[i] for i in range(0, 3000, 71)] == v[::71].tolist()
    for x in (0, 7, 299, 5000):
        places = np.flatnonzero(v == x)
        assert w.count(x) == len(places) and w.count(x, 1001) == (places < 1001).sum()
        assert [w.find(x, k) for k in range(len(places))] == places.tolist()
    assert len(WaveletMatrix.from_bytes(WaveletMatrix.build(np.array([], int)).to_bytes()).decode()) == 0


def test_packed_pieces_restore_every_document(spark, library):
    pieces = pack_documents(spark.createDataFrame(TEXTS, "doc_id long, text string").coalesce(1), tokenizer_path()).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id, p.doc_tokens].append((p.start, np.frombuffer(p.ids, "<u4").tolist()))
        by_sequence[p.sequence_id].append((p.offset, p.length, p.context))
    assert sorted(sum((ids for _, ids in sorted(d)), []) for d in by_doc.values()) == sorted(library(t) for _, t in TEXTS)
    for window in by_sequence.values():
        window.sort()
        assert [o for o, _, _ in window] == [sum(n for _, n, _ in window[:i]) for i in range(len(window))]
        assert sum(n for _, n, _ in window) <= window[0][2]


def test_windows_are_full_but_for_the_last():
    lengths = np.random.default_rng(2).integers(1, 3000, 500).tolist()
    packed = pack_lengths(lengths)
    short = [w for t, w in packed if sum(n for _, _, n in w) < t]
    assert len(short) <= 1 and sum(n for _, w in packed for _, _, n in w) == sum(lengths)
    assert {t for t, _ in packed} > {1024}


def test_steps_carry_like_costs():
    costs = np.random.default_rng(3).integers(1, 1000, 640).tolist()
    sums = np.bincount(step_groups(costs, 64), weights=costs)
    assert len(sums) == 10 and sums.max() < 1.02 * sums.min()
