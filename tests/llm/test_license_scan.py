"""License labels against a search of every block and template."""

from __future__ import annotations

import random

import pytest

from clusterlab.llm.license_scan import NOTICES, NoticeIndex, scan_licenses
from clusterlab.llm.texts import words


def test_places_and_labels(make_docs):
    rows = [
        (1, "MIT License. See the mit  LICENSE file"), (2, "Apache\nlicense and the GNU General Public License"), (3, None), (4, "mitlicense license"),
        (5, "x " * 500 + "permission is hereby granted free of charge to any person\nobtaining a copy of this software and associated documentation"),
        (6, "Licensed under CC BY-NC 4.0."), (1, "mit license"),
    ]
    got = {(r.doc_id, r.n_words): r for r in scan_licenses(make_docs(rows)).collect()}
    first = got[1, 7]
    assert (first.n_base, first.first_word, first.last_word, first.base_labels, first.score) == (2, 0, 4, "mit", 1.0)
    assert got[2, 8].base_labels == "apache,gpl" and got[2, 8].last_word == 5
    assert got[3, 0].labels == "" and got[3, 0].first_word is None
    assert got[4, 2].labels == ""
    long = next(r for r in got.values() if r.doc_id == 5)
    assert long.labels == "mit" and long.base_labels == "" and 0.8 <= long.score <= 1
    assert next(r for r in got.values() if r.doc_id == 6).labels == "cc-by-nc"
    assert got[1, 2].n_base == 1


def test_names_of_licenses_decide(make_docs):
    """Made-up sentences that hold most words of a short notice, but not the license's name."""
    texts = {
        "The film was released in May. Critics, under the impression that a license was needed, wrote to the studio.": "",
        "Released under the BSD License": "", "Released under the MIT and BSD licenses, a license each": "mit",
        "Licensed under CC BY 4.0": "cc-by", "Licensed under CC BY-NC 4.0": "cc-by-nc",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": "cc-by-nc",
        "mit " + "words in between " * 20 + "released under the license": "",
    }
    got = {r.doc_id: r.labels for r in scan_licenses(make_docs(list(enumerate(texts)))).collect()}
    assert got == dict(enumerate(texts.values()))


@pytest.mark.parametrize("threshold", [0.4, 0.6, 0.8, 1.0])
def test_filters_lose_no_match(threshold):
    """Prefix, length and positional filters against comparing every block with every template."""
    index = NoticeIndex(NOTICES, {b"the": 900, b"license": 40, b"software": 7, b"under": 90, b"mit": 1}, threshold)
    chance = random.Random(3)
    vocabulary = [w for notice in NOTICES for w in words(notice.text.encode())]
    matched = 0
    for round_ in range(120):
        text = [w for w in words((NOTICES[round_ % len(NOTICES)].text + " filler" * 9).encode()) if chance.random() < 0.9]
        text = chance.choices([*vocabulary, b"other"], k=chance.randint(0, 40)) + text + chance.choices(vocabulary, k=25)
        found = {}
        for notice in NOTICES:
            own, names, others = (words(part.encode()) for part in notice[1:])
            for start in range(0, len(text), len(own)):
                block = set(text[start : start + 2 * len(own)])
                share = len(block & set(own)) / len(set(own))
                if share >= threshold - 1e-9 and block.issuperset(names) and block.isdisjoint(others):
                    found[notice.label] = max(share, found.get(notice.label, 0))
        assert index.matches(text) == found
        matched += bool(found)
    assert matched > 10


def test_empty_table(make_docs):
    assert scan_licenses(make_docs([])).collect() == []
