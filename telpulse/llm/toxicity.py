"""Toxic passages as maximum-scoring segments of token log-odds."""

from __future__ import annotations

from collections import Counter
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telpulse.llm.common import documents, map_documents, row_key, sized
from telpulse.session import checkpointed

#: A term must occur in so many toxic training documents, whatever their number.
LEAST = 3

#: Terms that are shared with every task; more are joined to the words instead.
SHARED_TERMS = 500_000

#: Weight of the background in the Dirichlet prior, in documents.
PRIOR = 20.0

#: What each word between two toxic ones takes off a passage's score.
GAP = 0.05

_EDGES = ".,;:!?\"'()[]*#-"


def word_terms(word: str) -> tuple[str, ...]:
    """What is known of a word, most specific first: itself, then its stems."""
    word = word.strip(_EDGES)
    n = len(word)
    if n > 7:
        return word, word[:7] + "*", word[:5] + "*", word[:4] + "*"
    if n > 5:
        return word, word[:5] + "*", word[:4] + "*"
    if n > 4:
        return word, word[:4] + "*"
    return (word,) if word else ()


class _Memo(dict):
    """``make(word)`` by word, forgotten whenever very many words are held."""

    def __init__(self, make):
        self.make = make

    def __missing__(self, word: str):
        if len(self) > 500_000:
            self.clear()
        self[word] = out = self.make(word)
        return out


def _terms_of(text: str | None, memo: _Memo) -> set[str]:
    return set(chain.from_iterable(map(memo.__getitem__, set((text or "").lower().split()))))


def segments(places: list[int], weights: list[float], gap: float = GAP) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first word, last word, score), in linear time.

    ``places`` are the words with a positive weight; all others cost ``gap``.
    Each new segment looks back for one that started lower; if that one also
    ended lower, both and all between become one.  Segments remember the last
    one that started lower than they did, so those between are never looked at
    again."""
    kept: list[tuple[int, int, float, float, int]] = []  # first, last, total before, total after, last that started lower
    total, last = 0.0, -1
    for at, weight in zip(places, weights):
        total -= gap * (at - last - 1)
        first, low, high = at, total, total + weight
        total, last = high, at
        below = len(kept) - 1
        while True:
            while below >= 0 and kept[below][2] >= low:
                below = kept[below][4]
            if below < 0 or kept[below][3] >= high:
                kept.append((first, at, low, high, below))
                break
            first, _, low, _, before = kept[below]
            del kept[below:]
            below = before
    return [(a, b, high - low) for a, b, low, high, _ in kept]


def learn_weights(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str,
                  shared_terms: int = SHARED_TERMS) -> tuple[DataFrame, bool]:
    """Weight of each term that toxic documents use significantly more often,
    and whether the terms are few enough to share with every task.

    Counts are documents.  The prior of a term is its share of all documents,
    labelled or not, and half a document, without which a term that no clean
    document holds would have no upper limit to its uncertainty.  A weight is
    the lower end of the log-odds' 95% interval, less a margin; 0 marks terms
    that are known to be harmless.  Terms that could be either are left out,
    so that a word's stem decides."""
    toxic = labels.filter("toxic = 1").select(F.col(id_col).alias("labelled"))
    clean = labels.filter("toxic = 0").select(F.col(id_col).alias("labelled"), F.lit(True).alias("clean"))
    n_toxic, n_clean = toxic.count(), clean.count()

    def count(rows):
        found: Counter = Counter()
        memo = _Memo(word_terms)
        for (text,) in rows:
            found.update(_terms_of(text, memo))
            if len(found) > 200_000:
                yield from found.items()
                found.clear()
        yield from found.items()

    bad = docs.join(sized(toxic), F.col(id_col) == F.col("labelled"), "left_semi")
    terms = checkpointed(map_documents(bad, [F.col(text_col)], "term string, n long", count)
                         .groupBy("term").agg(F.sum("n").alias("toxic")).filter(F.col("toxic") >= LEAST))
    few = terms.count() <= shared_terms
    known = docs.sparkSession.sparkContext.broadcast(frozenset(r.term for r in terms.select("term").collect()) if few else None)

    def compare(rows):
        harmless: Counter = Counter()
        others: Counter = Counter()
        wanted = known.value and {t: t for t in known.value}  # one object per term, which sets compare fast

        def frequent(word: str) -> tuple[str, ...]:
            terms = word_terms(word)  # none is more frequent than the last
            return tuple(wanted[t] for t in terms if t in wanted) if terms and terms[-1] in wanted else ()

        memo = _Memo(word_terms if wanted is None else frequent)
        n = 0
        for text, is_clean in rows:
            (harmless if is_clean else others).update(_terms_of(text, memo))
            n += 1
            if len(harmless) + len(others) > 400_000:
                yield from ((term, k, k) for term, k in harmless.items())
                yield from ((term, k, 0) for term, k in others.items())
                harmless.clear()
                others.clear()
        yield "", n, 0
        yield from ((term, k + others.pop(term, 0), k) for term, k in harmless.items())
        yield from ((term, k, 0) for term, k in others.items())

    marked = docs.join(sized(clean), F.col(id_col) == F.col("labelled"), "left")
    sums = map_documents(marked, [F.col(text_col), F.col("clean")], "term string, n long, clean long", compare) \
        .groupBy("term").agg(F.sum("n").alias("n"), F.sum("clean").alias("clean"))
    sums = checkpointed(sums.join(terms, "term", "left").filter("toxic is not null or term = ''"))
    n_all = max(1, sums.filter("term = ''").agg(F.sum("n")).first()[0] or 0)
    prior = PRIOR * F.col("n") / n_all + 0.5
    odds = [F.log((F.col(k) + prior) / (n + PRIOR + 1 - F.col(k) - prior)) for k, n in (("toxic", n_toxic), ("clean", n_clean))]
    more, width = odds[0] - odds[1], 1.96 * F.sqrt(1 / (F.col("toxic") + prior) + 1 / (F.col("clean") + prior))
    weight = F.when(more - width > 0.5, more - width - 0.5).when(more + width < 1.5, 0.0)
    return checkpointed(sums.filter("term <> ''").select("term", weight.alias("weight")).filter("weight is not null")), few


def _joined_hits(docs: DataFrame, weights: DataFrame, key: Column, text_col: str) -> DataFrame:
    """Weighted words of each document (``row_key``, ``hits``), found by joins."""
    def said(rows):
        for key, text in rows:
            places: dict[str, list[int]] = {}
            for at, word in enumerate((text or "").lower().split()):
                places.setdefault(word, []).append(at)
            yield from ((key, word, at) for word, at in places.items())

    def terms(rows):
        for (word,) in rows:
            yield from ((word, rank, term) for rank, term in enumerate(word_terms(word)))

    words = map_documents(docs, [key, F.col(text_col)], "row_key long, word string, places array<long>", said)
    known = map_documents(words.select("word").distinct(), [F.col("word")], "word string, rank int, term string", terms) \
        .join(weights, "term").groupBy("word").agg(F.min_by("weight", "rank").alias("own"), F.max("weight").alias("weight"))
    known = checkpointed(known.filter("own > 0").select("word", "weight"))
    # A set, as rows that agree in id and text share a key.
    return words.join(sized(known), "word").select("row_key", F.explode("places").alias("at"), "weight") \
        .groupBy("row_key").agg(F.array_sort(F.collect_set(F.struct("at", "weight"))).alias("hits"))


def _logistic(bins: list[tuple[float, int, int]]) -> tuple[float, float]:
    """Intercept and slope of P(toxic) by surprise, from (value, toxic, clean) counts."""
    x, p, n = (np.array(c, float) for c in zip(*bins))
    design = np.stack((np.ones_like(x), x), 1)
    beta = np.zeros(2)
    for _ in range(50):
        q = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (p - (p + n) * q) - 1e-2 * beta
        curve = (design * ((p + n) * q * (1 - q))[:, None]).T @ design + 1e-2 * np.eye(2)
        beta += np.clip(np.linalg.solve(curve, slope), -2, 2)
    return float(beta[0]), max(0.0, float(beta[1]))


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   shared_terms: int = SHARED_TERMS) -> DataFrame:
    """Probability that a document is toxic, and the passages that make it so.

    ``labels`` (the id, toxic 0/1) are the rows to learn from; unlabelled and
    null ones are left out.  Returns per row ``row_key``, the id, ``score``,
    ``passages`` (first word, last word, score) and ``surprise``: minus the log
    of the chance that a clean text of this length holds so strong a passage,
    by an extreme-value law fitted to the clean training documents.  Null texts
    count as empty.  Without labels of both kinds every score is 0."""
    docs = docs.select(id_col, text_col)  # other columns may bear any name
    labels = labels.filter(F.col("toxic").isin(0, 1) & F.col(id_col).isNotNull()).groupBy(id_col).agg(F.max("toxic").alias("toxic"))
    labels = checkpointed(labels)
    weights, few = learn_weights(docs, labels, id_col, text_col, shared_terms)
    shared = docs.sparkSession.sparkContext.broadcast({r.term: r.weight for r in weights.collect()} if few else {})

    def passages(key, ident, n_words, places, scores):
        found = segments(places, scores)
        return (key, ident, n_words, max((s for _, _, s in found), default=0.0),
                [{"first": a, "last": b, "score": s} for a, b, s in found])

    def scan(rows):
        table = shared.value

        def weigh(word: str) -> float:
            known = [table[t] for t in word_terms(word) if t in table]
            return max(known) if known and known[0] else 0.0  # its stem may be better attested

        memo = _Memo(weigh)
        for key, ident, text in rows:
            words = (text or "").lower().split()
            w = np.fromiter(map(memo.__getitem__, words), np.float64, len(words))
            places = np.flatnonzero(w)
            yield passages(key, ident, len(words), places.tolist(), w[places].tolist())

    def measure(rows):
        yield from ((key, ident, len((text or "").split())) for key, ident, text in rows)

    def gather(rows):
        for *row, places, scores in rows:
            yield passages(*row, places or [], scores or [])

    kind = docs.schema[id_col].dataType.simpleString()
    key, result = row_key(id_col, text_col), "best double, passages array<struct<first:long,last:long,score:double>>"
    columns, head = [key.alias("row_key"), F.col(id_col), F.col(text_col)], f"row_key long, {id_col} {kind}, n_words long"
    if few:
        rows = map_documents(docs, columns, f"{head}, {result}", scan)
    else:
        rows = map_documents(docs, columns, head, measure).join(_joined_hits(docs, weights, key, text_col), "row_key", "left")
        rows = map_documents(rows, [F.col(c) for c in ("row_key", id_col, "n_words", "hits.at", "hits.weight")], f"{head}, {result}", gather)
    rows = checkpointed(rows)
    trained = checkpointed(rows.select(id_col, "n_words", "best").join(sized(labels), id_col))
    clean = trained.filter("toxic = 0")
    # Above a level that few clean texts reach, their best scores fall off exponentially.
    level = clean.filter("best > 0").agg(F.percentile_approx("best", 0.5)).first()[0] or 1.0
    tail = clean.agg(F.sum((F.col("best") >= level).cast("long")).alias("n"), F.sum("n_words").alias("words"),
                     F.avg(F.when(F.col("best") >= level, F.col("best") - level)).alias("excess")).first()
    rate, decay = ((tail.n or 0) + 0.5) / ((tail.words or 0) + 1), 1 / max(tail.excess or 0, 0.25)
    surprise = _surprise(F.col("best"), F.col("n_words"), level, rate, decay)
    bins = trained.groupBy(F.round(surprise * 4).alias("bin")).agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).collect()
    rows = rows.withColumn("surprise", surprise)
    if not any(b.toxic for b in bins) or not any(b.n - b.toxic for b in bins):
        return rows.withColumn("score", F.lit(0.0)).select("row_key", id_col, "score", "passages", "surprise")
    base, slope = _logistic([(b.bin / 4, b.toxic, b.n - b.toxic) for b in bins])
    score = 1 / (1 + F.exp(-(F.lit(base) + slope * F.col("surprise"))))
    return rows.select("row_key", id_col, score.alias("score"), "passages", "surprise")


def _surprise(best: Column, words: Column, level: float, rate: float, decay: float) -> Column:
    """Minus the log of the chance of a best score this high, 50 at most."""
    expected = words * rate * F.exp(-decay * (best - level))
    chance = F.when(expected < 1e-6, expected).otherwise(1 - F.exp(-expected))
    return F.when(best > 0, F.least(-F.log(F.greatest(chance, F.lit(1e-300))), F.lit(50.0))).otherwise(0.0)


def held_out(id_col: str = "doc_id") -> Column:
    """A fifth of all ids, chosen by checksum, on which nothing is learned."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels outside the held-out fifth."""
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet").filter(~held_out())
    found = score_toxicity(documents(spark, folder), labels)
    return found.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")
