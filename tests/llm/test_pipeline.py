"""The stages of the pipeline, one after the other, on rows made up for the test."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from tests.llm.conftest import made_up_text

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")


def test_stages_take_effect(spark, make_docs, odd_texts, tmp_path):
    passage = made_up_text(777, 40)
    rows = [*odd_texts, (500, passage + " " + made_up_text(778, 60)), (501, made_up_text(900, 300))]
    rows.append((502, rows[-1][1]))
    base = str(tmp_path)
    make_docs(rows).write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{base}/labels.parquet")
    spark.createDataFrame([("x", passage)], "item_id string, text string").write.parquet(f"{base}/benchmark.parquet")
    docs, ids = spark.read.parquet(f"{base}/documents.parquet"), []
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        columns = docs.columns
        stage(spark, docs, base).write.parquet(f"{base}/{k}")
        docs = spark.read.parquet(f"{base}/{k}")
        if k < 4:
            assert docs.columns == columns
        ids.append({r.doc_id for r in docs.select("doc_id").collect()})
    assert 73 not in ids[0] and 500 in ids[0] and set(range(40)) <= ids[0]
    assert ids[1] == ids[0]
    assert ids[2] >= {0, 1, 2, 500, 501}
    assert ids[3] == ids[2] - {500} and ids[4] == ids[3]


def test_run_returns_the_last_stage(spark, make_docs, tmp_path):
    base = str(tmp_path)
    make_docs([(k, made_up_text(k)) for k in range(5)]).write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{base}/labels.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{base}/benchmark.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, base).collect()} == set(range(5))


def test_rows_that_share_an_id_or_have_none(spark, make_docs, tmp_path):
    passage, base = made_up_text(777, 40), str(tmp_path)
    texts = [made_up_text(k, 120) for k in range(6)]
    rows = [(None, texts[0]), (None, texts[1]), (None, passage + " " + texts[2]), (7, texts[3]), (7, texts[4]), (7, passage + " " + texts[5]), (None, texts[3]), (None, "short")]
    spark.createDataFrame([(7, 1)], "doc_id long, quality int").write.parquet(f"{base}/labels.parquet")
    spark.createDataFrame([("x", passage)], "item_id string, text string").write.parquet(f"{base}/benchmark.parquet")
    docs = make_docs(rows)
    left = {}
    for name, stage in corpus_pipeline.STAGES:
        if name in ("quality rules", "near duplicates", "decontamination"):
            left[name] = sorted(((r.doc_id, r.text) for r in stage(spark, docs, base).collect()), key=str)
    assert left["quality rules"] == sorted(rows[:7], key=str)
    assert left["near duplicates"] == sorted(rows[:6] + rows[7:], key=str)  # the copy with an id stays
    assert left["decontamination"] == sorted([r for r in rows if passage not in r[1]], key=str)
