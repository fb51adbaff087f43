"""Rows for the text operators, made up for these tests: odd values, copies, long texts, clashing columns."""

from __future__ import annotations

import random

import pytest

SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, "
    "doc long, row string, hits string, items int, n_words string, spans int, shard int, `print` int, kept int, _part int"
)


def made_up_text(seed: int, n_words: int = 80) -> str:
    chance = random.Random(seed)
    syllables = ["ta", "ri", "mon", "sel", "ku", "ver", "é", "ol", "ün", "da"]
    words = ["".join(chance.choices(syllables, k=chance.randint(1, 4))) for _ in range(n_words)]
    return "".join(w + chance.choice([" "] * 9 + [".\n", ", "]) for w in words)


@pytest.fixture(scope="session")
def odd_texts() -> list[tuple[int | None, str | None]]:
    shared = made_up_text(99, 40)
    rows: list[tuple[int | None, str | None]] = [(k, made_up_text(k)) for k in range(0, 40)]
    rows += [(50 + k, made_up_text(200 + k, 20) + shared + made_up_text(300 + k, 20)) for k in range(6)]
    rows += [(60 + k, made_up_text(1)) for k in range(5)]
    rows += [(70, None), (71, ""), (72, " \t\n \r\n"), (73, "a"), (74, "a b"), (75, "日本語 テスト x  y\n\nz"), (76, "ONE line here\n one LINE here \t\nshort")]
    rows += [(None, made_up_text(2)), (None, None), (80, made_up_text(3)), (80, made_up_text(3)), (81, made_up_text(4, 6000)), (82, "x" * 30000)]
    return rows


@pytest.fixture(scope="session")
def make_docs(spark):
    """A documents table with extra columns whose names operators use for their own."""

    def make(rows):
        return spark.createDataFrame([(i, t, "en", None, None, *[None] * 10) for i, t in rows], SCHEMA).repartition(3)

    return make
