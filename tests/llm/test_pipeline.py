"""Every pipeline stage on tables with nulls, repeated rows and repeated keys."""

import os

import corpus_pipeline
from telpulse.llm.common import documents


def test_stages_keep_columns_and_pack_what_is_left(spark, odd):
    docs = documents(spark, odd)
    first = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, odd).cache()
        assert out.columns == docs.columns, name
        if name != "source_mix":
            assert 0 < out.count() <= docs.count() and out.exceptAll(docs).count() == 0, name
        docs = out
    pieces = corpus_pipeline.pack(spark, docs, odd).filter("start = 0").count()
    assert pieces == docs.count() and first > pieces * 0.8


def test_one_row_stays_of_rows_that_agree_in_everything(spark, odd):
    rows = [(1, "Same text", "en", "a", 9)] * 3 + [(2, "same text", "en", "b", 9), (2, "other", None, None, None), (None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    left = corpus_pipeline.drop_exact_copies(spark, docs, os.path.join(odd, "")).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in left) == [(0, ""), (2, "other"), (2, "same text")]


def test_mixing_keeps_columns_of_any_name(spark, odd):
    rows = [(i, "some words here", "en", "ab"[i % 2], 15, f"t{i}", "kept", i, 0.5) for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, target string, copies string, size long, source_size double")
    out = corpus_pipeline.mix_to_weights(spark, docs, odd)
    assert out.columns == docs.columns and out.exceptAll(docs.unionAll(docs).unionAll(docs)).count() == 0 < out.count()
