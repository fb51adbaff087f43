"""Helpers shared by the text operators: byte-bounded batches and word splitting.

The Arrow operators see a document as UTF-8 bytes. A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterlab.session import ship_package

#: Most text held at once by a Python worker, unless one document alone is longer.
SLICE_BYTES = 4 << 20

#: Lower-case ASCII letters, digits and every byte of a non-ASCII character; all else separates.
_WORD_TABLE = bytes(b if 48 <= b < 58 or 97 <= b < 123 or b > 127 else 32 for b in range(256))


def slices(batches: Iterator[pa.RecordBatch], limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that the ``text`` column of each part holds at most ``limit`` bytes."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(size, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def utf8(batch: pa.RecordBatch) -> list[bytes]:
    """The texts of a batch as bytes; null becomes empty."""
    return [text or b"" for text in batch.column("text").cast(pa.binary()).to_pylist()]


def words(text: bytes) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters, with A-Z lower-cased."""
    return text.lower().translate(_WORD_TABLE).split()


def ids_and_text(docs: DataFrame) -> DataFrame:
    """The two columns the operators read, whatever else ``docs`` has."""
    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def documents(spark, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/documents.parquet")
