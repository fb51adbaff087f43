"""Repeated passages against a dictionary of all strings."""

from __future__ import annotations

import numpy as np

from clusterlab.llm.suffix_dedup import merge_spans, remove_repeated_passages, repeated_places, string_intervals, suffix_order


def expected(rows, length=50):
    first = {}
    order = lambda i: -1 if i is None else i
    for doc, text in rows:
        data = (text or "").encode()
        for k in range(len(data) - length + 1):
            part = data[k : k + length]
            first[part] = min(order(doc), first.get(part, order(doc)))
    out = []
    for doc, text in rows:
        data = (text or "").encode()
        spans = merge_spans([(k, k + length) for k in range(len(data) - length + 1) if first[data[k : k + length]] < order(doc)])
        gone = {b for a, z in spans for b in range(a, z)}
        out.append((doc, len(data), spans, bytes(b for k, b in enumerate(data) if k not in gone)))
    return sorted(out, key=str)


def rows_of(df):
    return sorted(((r.doc_id, r.n_bytes, [tuple(s) for s in r.spans], bytes(r.kept)) for r in df.collect()), key=str)


def test_matches_dictionary(make_docs, odd_texts):
    rows = odd_texts + [(90, "ab" * 300), (91, "x" + "ab" * 100), (92, "q" * 49), (93, "q" * 50), (94, "z" + "q" * 51)]
    assert rows_of(remove_repeated_passages(make_docs(rows))) == expected(rows)


def test_different_texts_under_one_id(make_docs, odd_texts):
    long, other = odd_texts[-2][1][:9000], "".join(t for _, t in odd_texts[:12])
    rows = [(1, long), (2, other), (2, long + other[:300]), (2, "short"), (3, long), (3, other[:60] + "only here, nowhere else"), (None, other[40:200]), (None, "of its own " * 9)]
    assert len(long) > 5000
    assert rows_of(remove_repeated_passages(make_docs(rows))) == expected(rows)


def test_intervals_are_the_shared_strings():
    data = np.random.default_rng(2).integers(1, 4, 400).astype(np.uint64)
    data[-1] = 0
    order = suffix_order(data, 7)
    interval = string_intervals(data, order, 6)
    text = data.astype(np.uint8).tobytes()
    found = {}
    for at, number in zip(order.tolist(), interval.tolist(), strict=True):
        if at <= len(text) - 6:
            found.setdefault(text[at : at + 6], set()).add(number)
    assert all(len(numbers) == 1 for numbers in found.values()) and len(set().union(*found.values())) == len(found)


def test_places_of_one_shard():
    parts = [b"0123456789", b"xx23456", b"none of it"]
    of, start, stop = repeated_places(parts, np.array([4, 9, 1]), 4)
    assert [of.tolist(), start.tolist(), stop.tolist()] == [[1], [2], [7]]


def test_empty_table(make_docs):
    assert remove_repeated_passages(make_docs([])).collect() == []
