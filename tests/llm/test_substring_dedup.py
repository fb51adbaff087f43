"""Repeated passages of words against a dictionary of all windows, on texts made up for these tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from clusterlab.llm import substring_dedup
from clusterlab.llm.suffix_dedup import merge_spans


def expected(rows, length):
    texts = [(i, (t or "").encode().split()) for i, t in rows]
    places = Counter(tuple(w[k : k + length]) for _, w in texts for k in range(len(w) - length + 1))
    out = []
    for doc, words in texts:
        spans = merge_spans([(k, k + length) for k in range(len(words) - length + 1) if places[tuple(words[k : k + length])] > 1])
        gone = {k for a, z in spans for k in range(a, z)}
        out.append((doc, len(words), spans, b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    return sorted(out, key=str)


def found(df):
    return sorted(((r.doc_id, r.n_words, [tuple(s) for s in r.spans], r.kept) for r in df.collect()), key=str)


def made_up_rows():
    chance = random.Random(4)
    words = [f"w{k}" for k in range(3000)]
    passage, long = chance.choices(words, k=60), chance.choices(words, k=3000)
    rows = [(k, " ".join(chance.choices(words, k=40) + passage[k % 7 :] + chance.choices(words, k=30))) for k in range(40)]
    rows += [(100 + k, " ".join(long[300 * k : 300 * k + 1500] + ["end"])) for k in range(5)]
    rows += [(200, "la " * 400), (201, "do re mi " * 20), (202, "x " * 34), (203, "y " * 35), (204, "z " * 36)]
    rows += [(205, "\t".join(long[:36])), (206, "one two three\n" * 30)]
    return [*rows, (None, " ".join(passage)), (None, " ".join(long[40:90])), (207, " ".join(long[:80])), (207, " ".join(passage + long[900:990]))]


@pytest.mark.parametrize("frequent", [substring_dedup.FREQUENT, 3])
def test_matches_dictionary(make_docs, odd_texts, monkeypatch, frequent):
    monkeypatch.setattr(substring_dedup, "FREQUENT", frequent)
    rows = odd_texts + made_up_rows()
    assert found(substring_dedup.remove_repeated_passages(make_docs(rows))) == expected(rows, 35)


def test_short_windows(make_docs):
    rows = [(1, "a b c d e"), (2, "x b c d y"), (3, "b c"), (4, "c d c d")]
    assert found(substring_dedup.remove_repeated_passages(make_docs(rows), length=3)) == expected(rows, 3)


def test_depth_of_shared_suffixes():
    chance = random.Random(6)
    parts = [[chance.choice([b"a", b"b"]) for _ in range(chance.randint(1, 30))] for _ in range(12)]
    suffixes = {(p, k): part[k:] for p, part in enumerate(parts) for k in range(len(part))}

    def shared(a, b):
        return next((k for k, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))

    deepest = {at: max(shared(s, t) for other, t in suffixes.items() if other != at) for at, s in suffixes.items()}
    part, place, node = (x.tolist() for x in substring_dedup.longest_repeats(parts, 5))
    assert dict(zip(zip(part, place, strict=True), node, strict=True)) == {at: min(d, 8) for at, d in deepest.items() if d >= 5}


def test_empty_table(make_docs):
    assert substring_dedup.remove_repeated_passages(make_docs([])).collect() == []
