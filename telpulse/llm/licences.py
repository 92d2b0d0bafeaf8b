"""Licence scans: matching statistics of a suffix automaton of licence texts."""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass, field
from importlib.resources import files

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telpulse.llm.common import documents, map_documents

#: Phrases that name a licence by themselves.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Licences whose whole text is known, one file each.
WHOLE = ("mit", "apache-2", "bsd", "gpl", "mpl-2")

#: Whole texts of common licences, then notices and opening passages that
#: stand for a licence by themselves, as published.
TEMPLATES = {name: files(__package__).joinpath("licence_texts", f"{name}.txt").read_text("utf-8") for name in WHOLE} | {
    "mit-notice": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use,
copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software""",
    "apache-2-notice": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0""",
    "bsd-notice": """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met""",
    "gpl-notice-long": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version""",
    "gpl-notice": "licensed under the GNU General Public License",
    "mpl-2-notice": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/""",
    "cc-by-nc-notice": "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    "cc-by-sa-notice": "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
}

#: Words a match must have, words that may lie between two matches of a chain,
#: and the share of a template that a chain must cover.
MIN_MATCH, MAX_GAP, MIN_COVER = 4, 20, 0.6

#: A smaller part of a whole text counts as a quote if so many words of it
#: follow each other as they do in that licence and in no other.
MIN_QUOTE = 12

#: Every byte that is no part of a word becomes a space; A-Z become a-z.
_WORD_BYTES = bytes(b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else b + 32 if 0x41 <= b <= 0x5A else 32
                    for b in range(256))


def licence_words(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters."""
    return (text or b"").translate(_WORD_BYTES).split()


@dataclass
class State:
    length: int
    link: int = -1
    next: dict[int, int] = field(default_factory=dict)
    ends: set[tuple[int, int]] = field(default_factory=set)  # (text, words up to here)


class LicenceAutomaton:
    """Generalised suffix automaton over the words of phrases and templates."""

    def __init__(self, phrases: dict[str, str], templates: dict[str, str]):
        self.texts = [(label, licence_words(t.encode()), True) for t, label in phrases.items()]
        self.texts += [(label.partition("-notice")[0], licence_words(t.encode()), False) for label, t in templates.items()]
        self.notices = {n for n, label in enumerate(templates, len(phrases)) if "-notice" in label}
        self.vocabulary: dict[bytes, int] = {}
        self.states = [State(0)]
        for number, (_, words, _) in enumerate(self.texts):
            last = 0
            for at, word in enumerate(words, 1):
                last = self._extend(last, self.vocabulary.setdefault(word, len(self.vocabulary)))
                self.states[last].ends.add((number, at))
        for state in sorted(self.states[1:], key=lambda s: -s.length):
            if state.link > 0:
                self.states[state.link].ends |= state.ends
        whole = {(n, len(words)) for n, (_, words, named) in enumerate(self.texts) if named}
        self.phrase_ends = []
        for state in self.states:  # phrases that are a suffix of the state's longest string
            found, s = [], state
            while s.length:
                low = self.states[s.link].length
                found += [n for n, m in s.ends & whole if low < m <= s.length]
                s = self.states[s.link]
            self.phrase_ends.append(found)
        self.shortest = min([MIN_MATCH, *(len(w) for _, w, named in self.texts if named)])

    def _extend(self, last: int, word: int) -> int:
        states = self.states
        if word in states[last].next:
            q = states[last].next[word]
            return q if states[q].length == states[last].length + 1 else self._clone(last, word, q)
        states.append(State(states[last].length + 1))
        new, p = len(states) - 1, last
        while p >= 0 and word not in states[p].next:
            states[p].next[word] = new
            p = states[p].link
        if p < 0:
            states[new].link = 0
        else:
            q = states[p].next[word]
            states[new].link = q if states[q].length == states[p].length + 1 else self._clone(p, word, q)
        return new

    def _clone(self, p: int, word: int, q: int) -> int:
        states = self.states
        states.append(State(states[p].length + 1, states[q].link, dict(states[q].next)))
        copy = len(states) - 1
        states[q].link = copy
        while p >= 0 and states[p].next.get(word) == q:
            states[p].next[word] = copy
            p = states[p].link
        return copy

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], list[tuple[int, int, int, float]]]:
        """Phrase places (text, first word) and covered spans (text, first
        word, last word, share of the template covered)."""
        ids = np.fromiter(map(self.vocabulary.get, words, [-1] * len(words)), np.int32, len(words)) if words else np.empty(0, np.int32)
        known = np.flatnonzero(np.diff(np.concatenate(([0], (ids >= 0).view(np.int8), [0]))))
        places, matches = [], []
        for a, b in zip(known[::2].tolist(), known[1::2].tolist()):
            if b - a < self.shortest:
                continue
            state, length = 0, 0
            for at, word in enumerate(ids[a:b].tolist(), a):
                if length >= MIN_MATCH and word not in self.states[state].next:
                    matches.append((at - length, length, state))
                while state and word not in self.states[state].next:
                    state = self.states[state].link
                    length = self.states[state].length
                if word in self.states[state].next:
                    state, length = self.states[state].next[word], length + 1
                places += [(n, at + 1 - len(self.texts[n][1])) for n in self.phrase_ends[state] if length >= len(self.texts[n][1])]
            if length >= MIN_MATCH:
                matches.append((b - length, length, state))
        return places, self._chains(matches)

    def _chains(self, matches: list[tuple[int, int, int]]) -> list[tuple[int, int, int, float]]:
        """Join matches that follow each other in both the text and a template."""
        open_: dict[int, list[int]] = {}  # text: first word, last word, template words read, covered, quoted
        spans = []

        def close(n: int) -> None:
            first, last, _, covered, quoted = open_.pop(n)
            share = covered / len(self.texts[n][1])
            if share >= MIN_COVER or quoted and n not in self.notices:
                spans.append((n, first, last, min(1.0, share)))

        for start, length, state in matches:
            ends: dict[int, list[int]] = {}
            for n, end in self.states[state].ends:
                if not self.texts[n][2]:
                    ends.setdefault(n, []).append(end)
            own = length >= MIN_QUOTE and len({self.texts[n][0] for n in ends}) == 1
            for n, places in ends.items():
                chain = open_.get(n)
                later = [e for e in places if chain and e > chain[2]]
                if chain and later and start - chain[1] <= MAX_GAP:
                    end = min(later)
                    fresh = min(length, end - chain[2], start + length - 1 - chain[1])
                    open_[n] = [chain[0], start + length - 1, end, chain[3] + max(0, fresh), chain[4] or own]
                else:
                    if chain:
                        close(n)
                    open_[n] = [start, start + length - 1, min(places), length, own]
        for n in list(open_):
            close(n)
        found: dict[int, list[tuple[int, int, int, float]]] = {}
        for span in spans:
            found.setdefault(span[0], []).append(span)

        def extra(span: tuple[int, int, int, float]) -> bool:
            # Spans of one text begin and end in order: only the last to begin by then can hold this one.
            before = ((same, bisect_right(same, span[1], key=lambda s: s[1])) for same in found.values())
            return any(at and self._covers(same[at - 1], span) for same, at in before)

        return [s for s in spans if not extra(s)]

    def _covers(self, span: tuple[int, int, int, float], other: tuple[int, int, int, float]) -> bool:
        """Whether ``span`` makes ``other``, of the same licence, superfluous:
        a notice all that is quoted of the text, or most of the text a notice."""
        (n, first, last, share), (m, start, end, _) = span, other
        return (self.texts[n][0] == self.texts[m][0] and first <= start and end <= last
                and (n in self.notices) != (m in self.notices) and (n in self.notices or share >= MIN_COVER and (first, last) != (start, end)))


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES) -> DataFrame:
    """Find licence phrases and passages of licence texts in every document.

    Returns per row the id, ``n_words``, ``places`` (label, first word) of
    the phrases and ``spans`` (label, first word, last word, share of the
    template covered).  Null texts count as empty; other columns are ignored."""
    def scan(rows):
        automaton = LicenceAutomaton(phrases, templates)
        label = [t[0] for t in automaton.texts]
        for ident, text in rows:
            words = licence_words(text)
            places, spans = automaton.scan(words)
            yield (ident, len(words), [{"label": label[n], "first": at} for n, at in places],
                   [{"label": label[n], "first": a, "last": b, "share": share} for n, a, b, share in spans])

    return map_documents(
        docs, [F.col(id_col), F.col(text_col).cast("binary")],
        f"{id_col} {docs.schema[id_col].dataType.simpleString()}, n_words long, places array<struct<label:string,first:long>>, "
        "spans array<struct<label:string,first:long,last:long,share:double>>", scan)


def licence_report(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or quoted in every document."""
    found = scan_licences(documents(spark, folder))

    def labels(column):
        return F.array_join(F.array_sort(F.array_distinct(column)), ",")

    named = F.size("places") > 0
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min("places.first").alias("first_word"),
        F.array_max("places.first").alias("last_word"), labels(F.col("places.label")).alias("base_labels"),
        labels(F.concat("places.label", "spans.label")).alias("labels"),
        F.when(named, 1.0).otherwise(F.coalesce(F.array_max("spans.share"), F.lit(0.0))).alias("score"), "spans")
