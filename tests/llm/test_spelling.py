"""Spelling variants against a comparison of all words, on texts made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from clusterlab.llm.spelling import group_variants, one_letter_apart


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    long, short = sorted((a, b), key=len, reverse=True)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def expected(texts: list[str | None], ratio: int = 5) -> list[tuple]:
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", (t or "").translate(lower)))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    neighbours = {w: [v for v in counts if near(w, v)] for w in counts}
    forms = {w: min(found, key=lambda v: (-counts[v], v)) for w, found in neighbours.items() if found}
    forms = {w: v for w, v in forms.items() if counts[v] >= ratio * counts[w]}
    rows = []
    for w, n in counts.items():
        root = w
        while root in forms:
            root = forms[root]
        rows.append((w, n, len(neighbours[w]), forms.get(w), counts.get(forms.get(w)), root))
    return sorted(rows)


def made_up_words(chance: random.Random) -> list[str]:
    words = ["".join(chance.choices("abcé", k=chance.randint(6, 9))) for _ in range(120)]
    words += [w[:k] + chance.choice("xyÀ") + w[k:] for w in words[:20] for k in (0, 3, len(w))] + [w[:k] + w[k + 1 :] for w in words[:20] for k in (0, 3, len(w) - 1)]
    return [*words, "x" * 40, "x" * 39 + "y", "x" * 41, "chain" * 2, "chain" * 2 + "s", "chain" * 2 + "st", "ab×÷cdef"]


def test_matches_comparison_of_all_words(spark, make_docs):
    chance = random.Random(8)
    words = made_up_words(chance)
    texts = [" ".join(chance.choices(words, weights=[5 ** (k % 5) for k in range(len(words))], k=900)) for _ in range(12)]
    texts += ["chainchain " * 2000 + "chainchains " * 300 + "CHAINCHAINST " * 40, None, "", "short short short short short", "ōxxxxxxxxō 日本 " * 6]
    found = group_variants(make_docs([(k % 5 or None, t) for k, t in enumerate(texts)]))
    assert sorted((r.word, r.n, r.n_near, r.form, r.form_n, r.root) for r in found.collect()) == expected(texts)


def test_search_of_a_block():
    words = sorted(set(made_up_words(random.Random(3))) | {"a", "ab", "b", "x" * 3000, "x" * 2999})
    pairs = set(zip(*(x.tolist() for x in one_letter_apart(words)), strict=True))
    assert pairs == {(i, j) for i, a in enumerate(words) for j, b in enumerate(words) if near(a, b)}


def test_empty_table(make_docs):
    assert group_variants(make_docs([])).collect() == []
