"""Find license notices by an exact set-similarity join of text blocks with notice templates.

A template matches a block when the block holds at least ``threshold`` of the template's distinct
words, among them those that name the license. All template words are ordered by their frequency in the
whole corpus, rarest first. A matching block must then hold one of a template's first ``n - need + 1`` words
(prefix filter), have at least ``need`` template words (length filter), and after the first word that both share,
both must have enough words left to reach ``need`` (positional filter). Only blocks that pass are compared in full.

Blocks are overlapping runs of words, twice as long as the template they are compared with, so a notice is found
however its lines are wrapped, while its words scattered over a page are not.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterlab.llm.texts import ids_and_text, slices, utf8, words

#: Phrases whose words name a license by themselves.
PHRASES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}


class Notice(NamedTuple):
    """A license notice. A block must hold every word of ``names``, and none of ``others``, which name another license."""

    label: str
    text: str
    names: str = ""
    others: str = ""


#: Notices and opening clauses of common licenses.
NOTICES = [
    Notice("apache", "Licensed under the Apache License, Version 2.0", "apache"),
    Notice("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    Notice("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License", "creative commons attribution", "noncommercial"),
    Notice("cc-by", "Licensed under CC BY 4.0", "cc by", "nc"),
    Notice("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", "creative commons noncommercial"),
    Notice("cc-by-nc", "Licensed under CC BY-NC 4.0", "cc by nc"),
    Notice("gpl", "This work is licensed under the GNU General Public License, version 3", "gnu general public"),
    Notice("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License", "gnu general public"),
    Notice("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    Notice("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    Notice("mit", "Released under the MIT License", "mit"),
    Notice("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "mozilla"),
]


def _tokens(text: str) -> list[bytes]:
    return words(text.encode())


def vocabulary_of(notices: list[Notice]) -> set[bytes]:
    return {word for notice in notices for part in notice[1:] for word in _tokens(part)}


def word_frequencies(docs: DataFrame, vocabulary: set[bytes]) -> dict[bytes, int]:
    """How often each word of ``vocabulary`` stands in all of ``docs``.

    The result has one number per template word, so its size does not depend on ``docs``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in slices(batches):
            for text in utf8(batch):
                found.update(filter(vocabulary.__contains__, words(text)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], names=["word", "n"]
        )

    counted = ids_and_text(docs).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(row["word"]): row["n"] for row in counted.collect()}


class Template(NamedTuple):
    """A notice whose words are numbers, rarest first. ``size`` is its length in words, repeats included."""

    label: str
    words: list[int]
    need: int
    size: int
    names: set[int]
    others: set[int]


class NoticeIndex:
    """Templates with frequency-ordered words, indexed by the words of their prefixes."""

    def __init__(self, notices: list[Notice], frequency: dict[bytes, int], threshold: float) -> None:
        vocabulary = vocabulary_of(notices)
        self.ranks = {word: rank for rank, word in enumerate(sorted(vocabulary, key=lambda w: (frequency.get(w, 0), w)))}
        self.templates: list[Template] = []
        self.prefixes: dict[int, list[tuple[int, int]]] = {}
        for notice in notices:
            found, names, others = ([self.ranks[w] for w in _tokens(part)] for part in notice[1:])
            ordered = sorted(set(found))
            need = max(1, math.ceil(threshold * len(ordered) - 1e-9))
            for place, word in enumerate(ordered[: len(ordered) - need + 1]):
                self.prefixes.setdefault(word, []).append((len(self.templates), place))
            self.templates.append(Template(notice.label, ordered, need, len(found), set(names), set(others)))
        self.rare = {word for word, rank in self.ranks.items() if rank in self.prefixes}

    def matches(self, text_words: list[bytes]) -> dict[str, float]:
        """The best containment of each label over all blocks of a text."""
        if self.rare.isdisjoint(text_words):
            return {}
        places = [at for at, word in enumerate(text_words) if word in self.ranks]
        ranks = [self.ranks[text_words[at]] for at in places]
        first: dict[tuple[int, int], int] = {}  # the first shared word of each template and block
        for at, rank in zip(places, ranks, strict=True):
            for number, place in self.prefixes.get(rank, ()):
                block = at // self.templates[number].size
                for key in ((number, block), (number, block - 1)) if block else ((number, block),):
                    first[key] = min(place, first.get(key, place))
        found: dict[str, float] = {}
        for (number, block), place in first.items():
            template = self.templates[number]
            start = block * template.size
            held = sorted(set(ranks[bisect_left(places, start) : bisect_left(places, start + 2 * template.size)]))
            left = min(len(template.words) - place, 1 + len(held) - bisect_right(held, template.words[place]))
            if len(held) < template.need or left < template.need:
                continue
            shared = len(set(template.words).intersection(held))
            if shared >= template.need and template.names.issubset(held) and template.others.isdisjoint(held):
                found[template.label] = max(found.get(template.label, 0.0), shared / len(template.words))
        return found


def phrase_starts(text_words: list[bytes], phrase: list[bytes]) -> list[int]:
    """Every index at which the words of ``phrase`` stand consecutively."""
    out, at = [], -1
    for _ in range(text_words.count(phrase[0])):
        at = text_words.index(phrase[0], at + 1)
        if text_words[at : at + len(phrase)] == phrase:
            out.append(at)
    return out


def scan_licenses(
    docs: DataFrame,
    notices: list[Notice] | None = None,
    phrases: dict[str, str] | None = None,
    threshold: float = 0.8,
) -> DataFrame:
    """License labels of every row of ``docs``.

    Returns ``doc_id, n_words, n_base`` (places of a phrase), ``first_word, last_word`` (smallest and
    largest start of those places, else null), ``base_labels`` (from phrases), ``labels`` (phrases and
    notices; both comma-joined, sorted) and ``score`` (best containment; 1 where a phrase stands, 0
    where nothing matches). Null and empty texts have no words and no labels. Repeated rows are each
    scanned, other columns are ignored.
    """
    notices = NOTICES if notices is None else notices
    wanted = {label: _tokens(text) for label, text in (PHRASES if phrases is None else phrases).items()}
    docs = ids_and_text(docs)
    index = NoticeIndex(notices, word_frequencies(docs, vocabulary_of(notices)), threshold)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for text in utf8(batch):
                found = words(text)
                starts = {label: at for label, phrase in wanted.items() if (at := phrase_starts(found, phrase))}
                places = [i for at in starts.values() for i in at]
                scores = index.matches(found)
                rows.append((
                    len(found), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(starts)),
                    ",".join(sorted(starts.keys() | scores.keys())), 1.0 if starts else max(scores.values(), default=0.0),
                ))
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            columns = [pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *columns],
                names=["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"],
            )

    return docs.mapInArrow(
        scan,
        "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double",
    )
