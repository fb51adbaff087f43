"""Benchmark passages against a search of every window in every document."""

from __future__ import annotations

import numpy as np

from clusterlab.llm import decontamination
from clusterlab.llm.decontamination import find_test_passages
from clusterlab.llm.texts import words

ITEM = "item_id string, text string"


def expected(rows, items, window=13):
    out = []
    for doc, text in rows:
        own = words((text or "").encode())
        hit, found = np.zeros(len(own), dtype=bool), set()
        for item, passage in items:
            test = words((passage or "").encode())
            size = min(window, len(test))
            for k in range(len(test) - size + 1 if size else 0):
                for at in range(len(own) - size + 1):
                    if own[at : at + size] == test[k : k + size]:
                        hit[at : at + size] = True
                        found.add(item or "")
        out.append((doc, len(own), int(hit.sum()), sorted(found), bool(hit.any() and 20 * hit.sum() >= len(own))))
    return sorted(out, key=str)


def rows_of(df):
    return sorted(((r.doc_id, r.n_words, r.n_hit, r.items, r.contaminated) for r in df.collect()), key=str)


def items_from(rows):
    texts = dict((i, t) for i, t in rows if t)
    return [
        ("a", " ".join(texts[5].split()[20:50])), ("b", " ".join(texts[7].split()[3:18]).upper()), ("c", "a b"), ("d", None), ("e", ""),
        ("f", " ".join(texts[50].split()[25:45])), ("g", " ".join(texts[50].split()[30:50])), (None, "never there at all"),
    ]


def test_matches_every_window(spark, make_docs, odd_texts):
    rows = [r for r in odd_texts if r[0] != 81]
    items = items_from(rows)
    assert rows_of(find_test_passages(make_docs(rows), spark.createDataFrame(items, ITEM))) == expected(rows, items)


def test_blocks_of_test_items_add_up(spark, make_docs, odd_texts, monkeypatch):
    rows = [r for r in odd_texts if r[0] != 81]
    items = items_from(rows)
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 200)
    assert rows_of(find_test_passages(make_docs(rows), spark.createDataFrame(items, ITEM))) == expected(rows, items)


def test_empty_tables(spark, make_docs):
    nothing = spark.createDataFrame([], ITEM)
    assert find_test_passages(make_docs([]), nothing).collect() == []
    assert find_test_passages(make_docs([(1, "a b")]), nothing).first().contaminated is False
