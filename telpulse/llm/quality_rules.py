"""Text quality: measures in Spark expressions, and decision lists learned on them."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telpulse.llm.common import WORD, documents, row_key, sized
from telpulse.session import checkpointed


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found twice or more in the text.

    Window hashes are sorted with their places only if two are equal."""
    def places(windows: Column) -> Column:
        ranked = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = _let(ranked, lambda r: F.filter(r, lambda x, k: (x["h"] == F.get(r, k - 1)["h"]) | (x["h"] == F.get(r, k + 1)["h"])))
        return F.size(F.array_distinct(F.flatten(F.transform(twice, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))))

    windows = F.transform(F.slice(words, F.lit(1), F.size(words) - 2),
                          lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    return F.when(F.size(words) < 4, 0).otherwise(
        _let(windows, lambda t: F.when(F.size(F.array_distinct(t)) == F.size(t), 0).otherwise(places(t))))


def text_measures(text_col: str) -> Column:
    """Struct of counts over a whole text: n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words and n_shouts (runs of capitals)."""
    text = F.coalesce(text_col, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.rlike(x, F.lit(WORD)))
    words = _let(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeated_words(w).cast("long").alias("n_repeat_words")))
    return F.struct(
        words.alias("words"), (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
        _let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long")).alias("n_dup_lines"),
        F.regexp_count(text, F.lit("[A-Z]{3,}")).cast("long").alias("n_shouts"))


def measured(docs: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` columns with every measure of ``text_measures`` as a column."""
    rows = docs.select(*keep, text_measures(text_col).alias("m"))
    return rows.select(*keep, "m.words.*", "m.n_symbols", "m.n_dup_lines", "m.n_shouts")


#: What rules may test, and its count: each is a rate, so that no rule depends on length.
FEATURES = {"word_chars": "word_chars", "symbols": "n_symbols", "dup_lines": "n_dup_lines",
            "repeats": "n_repeat_words", "shouts": "n_shouts"}


def per_word(feature: str) -> Column:
    return F.col(FEATURES[feature]) / F.greatest("n_words", F.lit(1))


@dataclass(frozen=True)
class Rule:
    """Reject a text if every (feature, "<" or ">=", threshold) holds."""
    conditions: tuple[tuple[str, str, float], ...]
    bad: int
    good: int

    def expression(self) -> Column:
        out = F.lit(True)
        for name, side, edge in self.conditions:
            out = out & (per_word(name) < edge if side == "<" else per_word(name) >= edge)
        return out


def decision_list(rules: list[Rule]) -> Column:
    """Ordered conditional expression: the first rule that holds rejects."""
    out = F
    for rule in rules:
        out = out.when(rule.expression(), False)
    return out.otherwise(True) if rules else F.lit(True)


def learn_rules(labelled: DataFrame, label: str = "quality", fold: str = "fold", most_rules: int = 8,
                most_conditions: int = 3, precision: float = 0.9) -> list[Rule]:
    """Sequential covering over statistics of all labelled rows.

    Each feature is cut at quantiles of the good and of the bad rows, and the
    rows are counted by cell, so the driver sees counts whose number the cuts
    bound (12 steps in each of 5 features), however many rows there are.  A rule grows by the condition with the best
    information gain on two thirds of the rows (``fold`` > 0), loses conditions
    that don't help on the rest, and stays if enough of what it rejects there
    is bad.  Its rows are then taken out, and the next one is learned."""
    at = {1: [0.001, 0.01, 0.99, 0.999], 0: [0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]}
    edges = labelled.groupBy(label).agg(*[F.percentile_approx(per_word(n), at[1] + at[0], 10_000).alias(n) for n in FEATURES]).collect()
    cuts: dict[str, list[float]] = {n: [] for n in FEATURES}
    for row in edges:
        pick = slice(0, 4) if row[label] == 1 else slice(4, 11)
        for n in FEATURES:
            cuts[n] += row[n][pick]
    cuts = {n: sorted(set(c)) for n, c in cuts.items()}
    cell = [sum((per_word(n) >= e).cast("int") for e in cuts[n]) if cuts[n] else F.lit(0) for n in FEATURES]
    counts = labelled.groupBy(*[c.alias(n) for n, c in zip(FEATURES, cell)]).agg(
        *[F.count_if((F.col(label) == y) & ((F.col(fold) > 0) == grow)).alias(f"{k}{y}") for k, grow in (("grow", True), ("prune", False)) for y in (0, 1)])
    cells = [(tuple(r)[:len(FEATURES)], tuple(r)[len(FEATURES):]) for r in counts.collect()]
    names = list(FEATURES)
    tests = [(i, side, k) for i, n in enumerate(names) for k in range(1, len(cuts[n]) + 1) for side in ("<", ">=")]

    def holds(where, conditions) -> bool:
        return all((where[i] < k) == (side == "<") for i, side, k in conditions)

    def total(rows, conditions, first) -> tuple[int, int]:
        hit = [n for where, n in rows if holds(where, conditions)]
        return sum(n[first] for n in hit), sum(n[first + 1] for n in hit)

    rules: list[Rule] = []
    while len(rules) < most_rules:
        chosen: tuple = ()
        bad, good = total(cells, chosen, 0)
        while good and bad and len(chosen) < most_conditions:
            base = math.log2(bad / (bad + good))
            gain, best = max(((b * (math.log2(b / (b + g)) - base) if b else 0.0), t)
                             for t in tests for b, g in [total(cells, (*chosen, t), 0)])
            if gain <= 0:
                break
            chosen += (best,)
            bad, good = total(cells, chosen, 0)

        def worth(conditions) -> float:
            b, g = total(cells, conditions, 2)
            return (b + 1) / (b + g + 2) if b else 0.0

        while len(chosen) > 1:
            shorter = max(((*chosen[:i], *chosen[i + 1:]) for i in range(len(chosen))), key=worth)
            if worth(shorter) < worth(chosen):
                break
            chosen = shorter
        b, g = total(cells, chosen, 2)
        if not chosen or b < 3 or b < precision * (b + g):
            break
        rules.append(Rule(tuple((names[i], side, float(cuts[names[i]][k - 1])) for i, side, k in chosen), b, g))
        cells = [(where, n) for where, n in cells if not holds(where, chosen)]
    return rules


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of all documents, and which ones fixed limits and learned rules keep."""
    docs = documents(spark, folder).withColumn("key", row_key("doc_id", "text"))
    rows = checkpointed(measured(docs, keep=("doc_id", "key")))
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet").filter(F.col("quality").isin(0, 1)) \
        .groupBy("doc_id").agg(F.min("quality").alias("quality"))
    labelled = rows.join(sized(labels), "doc_id").withColumn("fold", F.pmod("key", F.lit(3)))
    rules = learn_rules(checkpointed(labelled))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       failed.alias("base_failed"), (~failed & decision_list(rules)).alias("kept"))
