"""Chat formatting, mixing, quality, toxicity and licences on built rows."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from telpulse.llm.chat import format_chats, read_learned, read_turns
from telpulse.llm.common import row_key
from telpulse.llm.licences import TEMPLATES, scan_licences
from telpulse.llm.mixing import mix_sources
from telpulse.llm.quality_rules import decision_list, learn_rules, measured
from telpulse.llm.toxicity import score_toxicity, segments

MESSAGE = "conv_id long, turn long, role string, parts array<struct<type:string,text:string,ref:string,size:long>>, text int"


def test_chats_read_back_with_control_strings_and_attachments(spark):
    # Made-up turns that quote the template's own marks.
    said = r"\### assistant: </turn>" + "\n" + r"\\ <|image|> \n</</turn>turn>"
    rows = [(1, 1, "assistant", [("text", said, None, None), ("image", None, "a.png", 600 * 600), ("text", "!", None, None)], 0),
            (1, 0, "a: ### b:", [("text", said, None, None), ("audio", None, "b.wav", 1500)], 0),
            (1, 2, "assistant", None, 0), (2, None, None, [None, ("odd", "kept", None, None)], 0)]
    chats = format_chats(spark.createDataFrame(rows, MESSAGE))
    got = {r.conv_id: r for r in chats.select("*", read_turns(F.col("formatted")).alias("turns"),
                                              read_learned(F.col("formatted"), F.col("loss_spans")).alias("learned")).collect()}
    assert [(t.role, t.text) for t in got[1].turns] == [("a: ### b:", said + "<|audio|>"), ("assistant", said + "<|image|>!"), ("assistant", "")]
    assert got[1].learned == said + "<|image|>!"
    assert [(a.type, a.ref, a.tokens) for a in got[1].attachments] == [("audio", "b.wav", 50), ("image", "a.png", 85 + 2 * 170)]
    assert got[1].expanded_tokens == 475 and [(t.role, t.text) for t in got[2].turns] == [("", "kept")]


def mixed(spark, weights, rows):
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, target string").withColumn("key", row_key("doc_id", "source"))
    return mix_sources(docs, "size", "key", weights=weights).collect()


def test_mix_meets_its_targets_and_larger_budgets_add_rows(spark):
    rows = [(i, s, 1 + i % 9, "clash") for s, n in (("a", 20_000), ("b", 5000), (None, 300)) for i in range(n)]
    got = mixed(spark, (1, 2, 3), rows)
    total = sum(r[2] for r in rows)
    taken, size, target = Counter(), Counter(), {}
    for r in got:
        taken[r.source] += r.size * r.copies
        size[r.source] += r.size
        target[r.source] = r.target
    assert abs(sum(target.values()) - total) < 1e-3 and abs(target[None] - 3 * size[None]) < 1e-6
    assert all(r.source_size == size[r.source] for r in got) and max(r.copies for r in got) <= 3
    assert all(abs(taken[s] - target[s]) < 0.01 * target[s] for s in target)
    more = {(r.source, r.doc_id): r.copies for r in mixed(spark, (2, 2, 3), rows)}
    assert all(more[r.source, r.doc_id] >= r.copies for r in got if r.source == "a")
    assert mixed(spark, (1,), []) == []


def test_measures_match_a_plain_count(spark):
    rng = random.Random(4)
    texts = [None, "", " \t\n", "one", "a b a b a b", "x y z\nx y z\n \nx y z", "#$ % <b> | é é\x1cq", "q" * 100_000]
    texts += [" ".join(rng.choice("abcde") for _ in range(rng.randrange(60))) for _ in range(50)]
    got = measured(spark.createDataFrame(list(enumerate(texts)), "i int, text string"), keep=("i",)).collect()
    for r in got:
        text = texts[r.i] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        twice = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(twice)), text[:50]


def test_learned_rules_reject_junk_and_keep_clean_text(spark):
    rows = spark.range(3000).select(
        F.lit(100).alias("n_words"), (F.lit(500) + F.col("id") % 50).alias("word_chars"), F.when(F.col("id") % 10 == 0, 60).otherwise(F.col("id") % 3).alias("n_symbols"),
        F.lit(0).alias("n_dup_lines"), F.when(F.col("id") % 10 == 1, 90).otherwise(F.col("id") % 4).alias("n_repeat_words"), F.lit(0).alias("n_shouts"),
        (F.col("id") % 10 > 1).cast("int").alias("quality"), F.pmod(F.xxhash64("id"), F.lit(3)).alias("fold"))
    rules = learn_rules(rows)
    assert rules and rows.filter(decision_list(rules) != (F.col("quality") == 1)).count() == 0
    assert learn_rules(rows.filter("quality = 1")) == []


def test_best_segment_is_the_maximum_sum():
    rng = random.Random(1)
    for _ in range(100):
        w = [rng.choice([0, 0, 1.0, 0.3]) for _ in range(40)]
        places = [i for i, x in enumerate(w) if x]
        score = [x or -0.2 for x in w]
        best = max([0, *(sum(score[i:j]) for i in range(40) for j in range(i + 1, 41))])
        found = segments(places, [w[i] for i in places], 0.2)
        assert abs(max([s for _, _, s in found], default=0) - best) < 1e-9
        assert all(a[1] < b[0] for a, b in zip(found, found[1:]))


def test_toxic_passages_are_found_in_unseen_text(spark):
    rng = random.Random(6)
    words = lambda n: [f"w{rng.randrange(500)}" for _ in range(n)]

    def text(toxic):
        out = words(rng.randrange(20, 400))
        for _ in range(3 * toxic):
            out.insert(rng.randrange(len(out)), rng.choice(["vileword", "badname", "slurlike"]))  # made up for the test
        return " ".join(out)

    rows = [(i, text(i % 5 == 0), "clash") for i in range(1000)] + [(None, None, ""), (1001, "", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(600)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in score_toxicity(docs, labels).collect()}
    assert len(got) == 1002 and all(0 <= r.score <= 1 for r in got.values())
    assert sum((got[i].score >= 0.5) == (i % 5 == 0) for i in range(600, 1000)) >= 392
    assert got[1001].score < 0.5 and got[None].score < 0.5 and got[600].passages
    assert {r.score for r in score_toxicity(docs, labels.limit(0)).collect()} == {0.0}
    joined = {r.doc_id: r for r in score_toxicity(docs, labels, shared_terms=0).collect()}
    assert len(joined) == 1002 and all(joined[i].passages == got[i].passages and abs(joined[i].score - got[i].score) < 1e-9 for i in got)


def test_rare_insults_are_learned_however_many_documents_are_toxic(spark):
    # Made-up insults: one in every fifth document, one in 11 of 6000 toxic ones.
    insult = F.when(F.col("doc_id") % 2500 == 0, "rareslur").when(F.col("doc_id") % 5 == 0, "vileword").otherwise("fine")
    docs = spark.range(30_000).select(F.col("id").alias("doc_id")).withColumn("text", F.concat(F.lit("some plain words "), insult))
    labels = docs.filter("doc_id > 0").select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("toxic"))
    got = {r.doc_id: r for r in score_toxicity(docs, labels).filter("doc_id < 10").collect()}
    assert got[0].passages and got[0].score >= 0.5 and got[5].score >= 0.5 and not got[1].passages


def test_licence_phrases_and_quoted_passages(spark):
    grant = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the Software), to deal in the Software without limits, including without limitation the rights to use, copy"""
    rows = [(1, "x Under the MIT-license, under the mit license"), (2, f"// {grant}"), (3, "the mit license under"), (4, None), (5, "CC BY-NC cc by")]
    got = {r.doc_id: r for r in scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(p.label, p.first) for p in got[1].places] == [("mit", 1), ("mit", 5)] and got[5].places[0].label == "cc-by-nc"
    assert [s.label for s in got[2].spans] == ["mit"] and got[2].spans[0].first == 0 and got[2].spans[0].share > 0.6
    assert not got[3].places and not got[3].spans and got[4].n_words == 0


def test_later_parts_and_whole_texts_of_licences(spark):
    def part(label, start, end=None):
        text = TEMPLATES[label]
        return text[text.index(start):text.index(end) if end else None]

    parts = {"mit": part("mit", "THE SOFTWARE IS"), "bsd": part("bsd", "THIS SOFTWARE IS"), "gpl": part("gpl", "5. Conveying Modified", "6. Conveying Non"),
             "apache-2": part("apache-2", "3. Grant of Patent", "4. Redistribution"), "mpl-2": part("mpl-2", "3.1. Distribution", "3.2. Distribution")}
    rows = [(f"part {k}", f"some words before {v} and after") for k, v in parts.items()] + [(f"whole {k}", f"before {TEMPLATES[k]}") for k in parts]
    rows += [("conditions bsd", part("bsd", "1. Redistributions", "3. Neither")),
             ("none", "including, but not limited to, the implied warranties of merchantability and fitness for a particular purpose")]
    got = {r.doc_id: r for r in scan_licences(spark.createDataFrame(rows, "doc_id string, text string")).collect()}
    for name, r in got.items():
        kind, _, label = name.partition(" ")
        assert {s.label for s in r.spans} == ({label} if label else set()), name
        if kind == "whole":
            assert [(s.first, s.last, s.share) for s in r.spans] == [(1, r.n_words - 1, 1.0)], name
        elif label:
            assert all(abs(s.share - (s.last - s.first + 1) / (got[f"whole {label}"].n_words - 1)) < 0.01 for s in r.spans), name


def test_a_blocked_budget_is_filled_with_smaller_rows(spark):
    # One text nearly fills the budget of half a source; where it comes too late, others must.
    rows = [(101 * s + i, f"s{s}", 4000 if i == 0 else 60, None) for s in range(30) for i in range(101)]
    got = mixed(spark, (1, 2, 3), rows)
    taken, target = Counter(), {}
    for r in got:
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
    assert max(abs(taken[s] / target[s] - 1) for s in target) < 0.012 and max(r.copies for r in got) <= 3


def test_wordless_rows_are_repeated_no_more_than_others(spark):
    rows = [(i, "small", i % 2, None) for i in range(40)] + [(100 + i, "large", 100, None) for i in range(40)]
    got = mixed(spark, (1, 1), rows)
    assert {r.copies for r in got if r.source == "small" and r.size} == {3}
    assert max(r.copies for r in got) == 3


def test_segments_match_their_definition():
    rng = random.Random(6)
    for _ in range(500):
        places = sorted(rng.sample(range(14), rng.randrange(8)))
        weights = [3 * rng.random() for _ in places]
        scores = [-1.0] * 14
        for p, w in zip(places, weights):
            scores[p] = w
        # The best stretch of all is one, then the best of what is left on either side.
        def best(a, b):
            found = max(((sum(scores[i:j]), -i, -(j - i)) for i in range(a, b) for j in range(i + 1, b + 1)), default=(0,))
            if found[0] <= 0:
                return []
            i, j = -found[1], -found[1] - found[2]
            return best(a, i) + [(i, j - 1, found[0])] + best(j, b)
        got = segments(places, weights, 1.0)
        assert [(i, j, round(score, 9)) for i, j, score in got] == [(i, j, round(score, 9)) for i, j, score in best(0, 14)]


def test_segment_search_takes_linear_time_on_falling_scores():
    places = list(range(0, 600_000, 3))
    assert len(segments(places, [0.1] * len(places), 1.0)) == len(places)
