"""Streams take in new files, and start afresh when a file that they have read is replaced."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from clusterlab.session import stored_path
from clusterlab.streaming import jobs as streams


def write_titles(path, labels: dict[int, str]) -> None:
    at = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    titles = {"row_id": list(labels), "label": list(labels.values()), "title": ["made up"] * len(labels), "updated_at": [at] * len(labels)}
    pq.write_table(pa.table(titles), path)


def counts(spark, base_dir) -> dict[str, int]:
    return {r.label: r.n for r in streams.streaming_class_counts(spark, str(base_dir)).collect()}


def test_added_and_replaced_files(spark, tmp_path):
    folder = tmp_path / "title_labels.parquet"
    folder.mkdir()
    write_titles(folder / "a.parquet", {1: "horror", 2: "horror", 3: "comedy"})
    assert counts(spark, tmp_path) == {"horror": 2, "comedy": 1}
    write_titles(folder / "b.parquet", {4: "comedy"})
    assert counts(spark, tmp_path) == {"horror": 2, "comedy": 2} == counts(spark, tmp_path)
    write_titles(folder / "a.parquet", {7: "western"})
    assert counts(spark, tmp_path) == {"western": 1, "comedy": 1}
    write_titles(folder / "c.parquet", {7: "western", 8: "western"})
    assert counts(spark, tmp_path) == {"western": 2, "comedy": 1}


def test_small_files_share_a_batch(spark, tmp_path):
    folder = tmp_path / "title_labels.parquet"
    folder.mkdir()
    for k in range(6):
        write_titles(folder / f"{k}.parquet", {k: "horror"})
    assert counts(spark, tmp_path) == {"horror": 6}
    stored = stored_path(spark, str(tmp_path), "stream_held_labels").removeprefix("file:")
    assert [name for name in os.listdir(stored) if name.startswith("batch=")] == ["batch=0"]
