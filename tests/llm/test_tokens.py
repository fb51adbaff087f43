"""Token counts and packed pieces against the tokenizer on whole texts."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest

from clusterlab.llm.packing import complete, pack_pieces, plan_sequences, token_pieces
from clusterlab.llm.token_counts import count_tokens, load_tokenizer

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")


def tokenizer(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return path, load_tokenizer(path)


ODD = ["a  b", " lead", "trail ", "x\n y\n\nz", "a<|endoftext|>b c <|endoftext|>", "'s it's 's", " ", "\x1c a \x1d b", "e ́x", "Σας ΣΑΣ", "a  b"]


def test_counts_match_whole_texts(make_docs, odd_texts):
    path, whole = tokenizer("word_bpe_49k.json")
    rows = odd_texts + [(100 + k, t) for k, t in enumerate(ODD)]
    got = sorted(tuple(r) for r in count_tokens(make_docs(rows), path).na.fill(-1).collect())
    size = [len(whole.encode(t or "", add_special_tokens=False).ids) for _, t in rows]
    assert got == sorted((-1 if i is None else i, len((t or "").encode()), n, n > 2048) for (i, t), n in zip(rows, size, strict=True))


def test_pieces_round_trip_and_fit(make_docs, odd_texts):
    path, whole = tokenizer("byte_bpe_50k.json")
    rows = [(i, t) for i, t in odd_texts if i is not None and i != 80] + [(100 + k, t) for k, t in enumerate(ODD)]
    packed = pack_pieces(token_pieces(make_docs(rows), path, keep_ids=True)).collect()
    docs, sequences = defaultdict(list), defaultdict(list)
    for r in packed:
        docs[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc, text in rows:
        pieces = sorted(docs[doc], key=lambda r: r.piece)
        assert [r.start for r in pieces] == np.cumsum([0, *(r.length for r in pieces[:-1])]).tolist()
        assert all(r.length == 2048 for r in pieces[1:])
        ids = np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist()
        assert ids == [*whole.encode(text or "", add_special_tokens=False).ids, 0]
        assert all(zlib.crc32(r.ids) == r.ids_crc32 for r in pieces)
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == np.cumsum([0, *(n for _, n in parts[:-1])]).tolist() and sum(n for _, n in parts) <= 2048


def test_repeated_rows_and_empty_table(make_docs, odd_texts):
    path, _ = tokenizer("byte_bpe_50k.json")
    packed = pack_pieces(token_pieces(make_docs(odd_texts), path)).collect()
    assert len({(r.sequence_id, r.offset) for r in packed}) == len(packed)
    assert pack_pieces(token_pieces(make_docs([]), path)).collect() == []


def test_plan_uses_every_piece_and_few_sequences():
    sizes = np.clip(np.random.default_rng(1).lognormal(3, 1, 3000).astype(int), 1, 100)
    counts = np.bincount(sizes, minlength=101)
    slots, sequences = plan_sequences(counts, 100)
    fill = np.zeros(sequences, dtype=int)
    for length, _, uses, sequence, _ in slots:
        fill[sequence : sequence + uses] += length
    assert fill.max() <= 100 and fill.sum() == sizes.sum()
    assert sequences <= 1.01 * max(sizes.sum() / 100, (sizes > 50).sum()) + 1


def test_completion_wastes_least():
    counts = np.bincount([3, 5, 5, 7, 11], minlength=30)
    every_room = np.arange(30)  # no bound on the waste: the search looks at every filling
    assert sorted(complete(10, counts, every_room)) in ([3, 7], [5, 5])
    assert sum(complete(9, counts, every_room)) == 8


def test_few_dominant_lengths_need_no_more_than_best_fit():
    for n in (12, 100_000):
        counts = np.bincount([1122, 816, *[714] * 4, *[306] * 4], minlength=2049) * n
        assert plan_sequences(counts, 2048)[1] == 3 * n


def test_search_finds_the_fewest_sequences():
    def fewest(sizes, rooms=()):  # every way to place the pieces one by one
        if not sizes:
            return len(rooms)
        ways = [fewest(sizes[1:], (*rooms[:k], room - sizes[0], *rooms[k + 1 :])) for k, room in enumerate(rooms) if room >= sizes[0]]
        return min([*ways, fewest(sizes[1:], (*rooms, 20 - sizes[0]))])

    chance = np.random.default_rng(5)
    for sizes in [[10, 7, 7, 6, 5, 5], *(chance.integers(3, 13, 8).tolist() for _ in range(40))]:
        slots, sequences = plan_sequences(np.bincount(sizes, minlength=21), 20)
        assert sequences == fewest(sizes)
        assert sorted(length for length, _, uses, _, _ in slots for _ in range(uses)) == sorted(sizes)
