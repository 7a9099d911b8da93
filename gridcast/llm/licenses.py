"""Licence notices in documents, whole or in part, by their words.

All notices together make one suffix automaton, which tells for every word of a text the
longest run up to it that some notice contains. Long runs that follow each other in the
same order in text and notice are chained into the span that the notice covers.
"""

from __future__ import annotations

from bisect import bisect
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.words import ALPHANUMERIC, FOLDED, Texts, Words, describe_texts
from gridcast.sources.tables import read_table

#: Names that count wherever their words stand together.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Standard notices as their authors publish them.
NOTICES = {
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
           "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later "
           "version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
           "implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    "lgpl": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
            "Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) "
            "any later version.",
    "apache": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with "
              "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by "
              "applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, "
              "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
           "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the "
           "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
           "persons to whom the Software is furnished to do so.",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
           "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
           "conditions and the following disclaimer.",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
           "provided that the above copyright notice and this permission notice appear in all copies.",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
           "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "cc-by-sa": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "unlicense": "This is free and unencumbered software released into the public domain.",
}

LEAST_RUN = 4  # words in a run worth chaining
MOST_GAP = 12  # words between two runs of a chain
LEAST_COVERED = 0.6  # of a notice's words


@dataclass
class _State:
    longest: int
    link: int
    next: dict[int, int] = field(default_factory=dict)
    ends: set[int] = field(default_factory=set)
    phrases: list[tuple[int, str]] = field(default_factory=list)


class LicenceAutomaton:
    """Suffix automaton over the words of all notices and phrases."""

    def __init__(self, notices: dict[str, str], phrases: dict[str, str]) -> None:
        sources = [*notices.items(), *((label, words) for words, label in phrases.items())]
        words = Texts.of([t.encode() for _, t in sources]).words(ALPHANUMERIC, FOLDED)
        pairs, whole = words.grams(2)
        self.pairs = np.unique(pairs[whole])
        self.labels = [label for label, _ in sources]
        self.size = words.counts
        self.states = [_State(0, -1)]
        self.notice, self.at = [], []  # of each word in the order it was added
        last = 0
        for i in range(len(sources)):
            for k, w in enumerate(words.hash[words.first[i] : words.first[i + 1]].tolist()):
                last = self._add(last, w, len(self.at))
                self.notice.append(i)
                self.at.append(k)
            last = self._add(last, -1 - i, len(self.at))  # no text has this word, so no run crosses notices
            self.notice.append(i)
            self.at.append(-1)
        for state in sorted(self.states[1:], key=lambda s: -s.longest):
            self.states[state.link].ends |= state.ends
        for i in range(len(notices), len(sources)):
            state = 0
            for w in words.hash[words.first[i] : words.first[i + 1]].tolist():
                state = self.states[state].next[w]
            self.states[state].phrases.append((int(self.size[i]), self.labels[i]))
        for state in sorted(self.states[1:], key=lambda s: s.longest):
            state.phrases = state.phrases + self.states[state.link].phrases

    def _add(self, last: int, word: int, end: int) -> int:
        states = self.states
        new = len(states)
        states.append(_State(states[last].longest + 1, 0, ends={end}))
        while last >= 0 and word not in states[last].next:
            states[last].next[word] = new
            last = states[last].link
        if last >= 0:
            old = states[last].next[word]
            if states[old].longest == states[last].longest + 1:
                states[new].link = old
            else:
                twin = len(states)
                states.append(_State(states[last].longest + 1, states[old].link, dict(states[old].next)))
                while last >= 0 and states[last].next.get(word) == old:
                    states[last].next[word] = twin
                    last = states[last].link
                states[old].link = states[new].link = twin
        return new

    def scan(self, words: list[int], begin: int) -> tuple[list[tuple[int, str]], list[tuple[int, int, set[int]]]]:
        """Places of phrases, and runs (last word, length, ends in notices) that can't be extended."""
        places, runs, state, length = [], [], 0, 0
        for i, w in enumerate(words, begin):
            before, was = length, state
            while state and w not in self.states[state].next:
                state = self.states[state].link
                length = self.states[state].longest
            if w in self.states[state].next:
                state, length = self.states[state].next[w], length + 1
            if before >= LEAST_RUN and length <= before:
                runs.append((i - 1, before, self.states[was].ends))
            places += [(i - n + 1, label) for n, label in self.states[state].phrases if n <= length]
        if length >= LEAST_RUN:
            runs.append((begin + len(words) - 1, length, self.states[state].ends))
        return places, runs

    def chains(self, runs: list[tuple[int, int, set[int]]]) -> list[tuple[str, int, int, float]]:
        """Label, first and last word, and covered share of each notice that runs add up to."""
        done, chained = [], {}  # by notice: its runs so far as [last word, last in notice, covered, first word, whether another run goes on]
        for last, length, ends in [*runs, (1 << 60, 0, set(range(len(self.at))))]:
            for end in ends:
                i, at = self.notice[end], self.at[end]
                near = []
                for c in chained.get(i, []):
                    if last - length + 1 - c[0] <= MOST_GAP:
                        near.append(c)
                    elif not c[4] and c[2] >= LEAST_COVERED * self.size[i]:
                        done.append((-c[2], c[3], c[0], i))
                if length:
                    best, before = (length, last - length + 1), None
                    for c in near:
                        stop, upto, covered, first, _ = c
                        more = length - max(0, stop - (last - length), upto - (at - length))
                        if upto < at and more > 0 and covered + more > best[0]:
                            best, before = (covered + more, first), c
                    if before:
                        before[4] = True
                    near.append([last, at, *best, False])
                chained[i] = near
        # Of chains of one notice that overlap in the text, the one that covers most counts.
        spans, taken = [], {}
        for covered, first, stop, i in sorted(done):
            held = taken.setdefault(i, [])
            k = bisect(held, (first, stop))
            if (k == 0 or held[k - 1][1] < first) and (k == len(held) or held[k][0] > stop):
                held.insert(k, (first, stop))
                spans.append((self.labels[i], first, stop, -covered / int(self.size[i])))
        return sorted(spans, key=lambda s: s[1:3])

    def find(self, words: Words) -> tuple[list[list[dict]], list[list[dict]]]:
        """Phrase places and notice spans of each text."""
        grams, whole = words.grams(2)
        known = np.flatnonzero(whole & np.isin(grams, self.pairs))
        places, spans = ([[] for _ in words.counts] for _ in range(2))
        if len(known):
            text = words.text
            # Runs of known neighbours; nothing longer than a word can match across their edges.
            breaks = np.flatnonzero((np.diff(known) > 1) | (text[known[1:]] != text[known[:-1]])) + 1
            found: dict[int, list] = {}
            for part in np.split(known, breaks):
                i = int(text[part[0]])
                begin = int(part[0] - words.first[i])
                some, runs = self.scan(words.hash[part[0] : part[-1] + 2].tolist(), begin)
                places[i] += [{"start": at, "label": label} for at, label in some]
                if runs:
                    found.setdefault(i, []).extend(runs)
            for i, runs in found.items():
                spans[i] = [dict(zip(("label", "start", "end", "covered"), s, strict=True)) for s in self.chains(runs)]
        return places, spans


def scan_licences(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text`` replaced by ``n_words``, ``phrases`` and ``notices``, for every row.

    ``phrases`` lists each place (first word and label) of the names in PHRASES; ``notices``
    the spans that cover most of a notice, with the share covered. Words are runs of ASCII
    letters, digits and non-ASCII characters; A to Z count as lower case. Null texts count as
    empty and have none of either.
    """
    automaton = LicenceAutomaton(NOTICES, PHRASES)
    phrase, notice = "struct<start: long, label: string>", "struct<label: string, start: long, end: long, covered: double>"
    arrow_phrase = pa.struct([("start", pa.int64()), ("label", pa.string())])
    arrow_notice = pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("covered", pa.float64())])

    def search(texts: Texts) -> list:
        words = texts.words(ALPHANUMERIC, FOLDED)
        places, spans = automaton.find(words)
        return [words.counts, pa.array(places, pa.list_(arrow_phrase)), pa.array(spans, pa.list_(arrow_notice))]

    return describe_texts(docs, search, f"n_words long, phrases array<{phrase}>, notices array<{notice}>")


def licence_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence names and notices of every document; ``score`` is the best covered share, 1 for a name."""
    found = scan_licences(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    named, starts = F.col("phrases.label"), F.col("phrases.start")
    text = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), text(named).alias("base_labels"), text(F.concat(named, F.col("notices.label"))).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.covered"), F.lit(0.0))).alias("score"))
