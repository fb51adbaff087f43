"""Fingerprints against their definition, and groups against all pairs."""

from __future__ import annotations

import numpy as np
import xxhash

from clusterlab.llm.simhash import BKTree, fingerprint, link_group, near_duplicate_groups


def defined(text: str) -> int:
    words = text.translate({c: c + 32 for c in range(65, 91)}).split()
    runs = [" ".join(words[k : k + 3]) for k in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints, radius):
    group = list(range(len(prints)))
    for a in range(len(prints)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= radius:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    return group


def test_groups_match_all_pairs(make_docs, odd_texts):
    near = [(200 + k, t.replace("ta", "to", 1)) for k, t in odd_texts[:30] if t]
    rows = [(i, t) for i, t in odd_texts if " " not in (t or "")] + near
    got = near_duplicate_groups(make_docs(rows)).collect()
    prints = [defined(t or "") for _, t in rows]
    assert sorted(((r.doc_id, r.fingerprint) for r in got), key=str) == sorted(((i, f"{p:016x}") for (i, _), p in zip(rows, prints, strict=True)), key=str)
    group = groups(prints, 2)
    smallest = {g: min(i for (i, _), h in zip(rows, group, strict=True) if h == g and i is not None) for g in set(group)}
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in got} == {(i, f"{p:016x}", smallest[g]) for (i, _), p, g in zip(rows, prints, group, strict=True)}


def test_rows_without_id_link_others(make_docs):
    """Three made-up texts in a chain; only the middle one's row has no id."""
    texts = chain_of_three()
    rows = [(7, texts[0]), (None, texts[1]), (9, texts[2])]
    assert {r.doc_id: r.component_id for r in near_duplicate_groups(make_docs(rows), radius=chain_radius(texts)).collect()} == {7: 7, None: 7, 9: 7}
    assert [r.component_id for r in near_duplicate_groups(make_docs([(None, texts[0]), (None, texts[1])]), radius=chain_radius(texts)).collect()] == [None, None]


def chain_of_three() -> list[str]:
    words = [f"w{k}" for k in range(400)]
    return [" ".join(words), " ".join([*words[:-20], *"abcdefghij"]), " ".join([*words[:-40], *"abcdefghij"])]


def chain_radius(texts: list[str]) -> int:
    first, middle, last = map(defined, texts)
    near = max((first ^ middle).bit_count(), (middle ^ last).bit_count())
    assert near < (first ^ last).bit_count()
    return near


def test_tree_finds_all_neighbours():
    random = np.random.default_rng(5)
    base = random.integers(0, 2**63, 40, dtype=np.uint64)
    flips = np.uint64(1) << random.integers(0, 64, (40, 12)).astype(np.uint64)
    prints = np.unique(np.concatenate([base, *(base ^ flips[:, k] ^ flips[:, (k + 1) % 3] for k in range(12))]))
    found = {(node, int(q)) for node, close in BKTree(prints).near(prints, 2) for q in close}
    assert found == {(a, b) for a in range(len(prints)) for b in range(len(prints)) if int(prints[a] ^ prints[b]).bit_count() <= 2}
    ours, plain = link_group(prints, 2), groups([int(p) for p in prints], 2)
    assert len({*zip(ours.tolist(), plain, strict=True)}) == len(set(plain)) == len(set(ours.tolist()))


def test_fingerprint_of_odd_texts():
    assert fingerprint(b"") == fingerprint(b" \n") == 0
    assert fingerprint(b"One  TWO") == defined("one two")


def test_empty_table(make_docs):
    assert near_duplicate_groups(make_docs([])).collect() == []
