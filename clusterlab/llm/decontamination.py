"""Find documents that hold verbatim passages of test items, with suffix arrays of the training text.

Every part of the training text (a shard of a few megabytes) becomes a suffix array over word numbers.
Suffixes are compared up to one window, and words that no test item has end a suffix, so only places
that could match are sorted. All suffixes of the test items are then binary-searched in each shard.
Their ranges give every place where a window occurs.

The test items travel to the tasks in blocks of bounded size; each block is searched against all rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterlab.llm.texts import ids_and_text, slices, utf8, words

#: Most test text sent to the tasks at once.
BLOCK_BYTES = 16 << 20


class Suffixes:
    """The window-long suffixes of one block of test items, as numbered words.

    An item of fewer words than ``window`` has one suffix, the whole item.
    """

    def __init__(self, items: list[tuple[str, str]], window: int) -> None:
        self.window = window
        self.numbers: dict[bytes, int] = {}
        holders: dict[tuple[int, ...], set[int]] = {}
        self.items = [item for item, _ in items]
        for item, (_, text) in enumerate(items):
            found = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words((text or "").encode())]
            size = min(window, len(found))
            for at in range(len(found) - size + 1 if size else 0):
                holders.setdefault(tuple(found[at : at + size]), set()).add(item)
        self.lengths = np.array([len(s) for s in holders], dtype=np.int64)
        self.holders = [np.array(sorted(h)) for h in holders.values()]
        low = np.zeros((len(holders), window), dtype=">u4")
        high = np.full((len(holders), window), 0xFFFFFFFF, dtype=">u4")
        for row, suffix in enumerate(holders):
            low[row, : len(suffix)] = high[row, : len(suffix)] = suffix
        self.low, self.high = sortable(low), sortable(high)


def sortable(rows: np.ndarray) -> np.ndarray:
    """Rows of big-endian numbers as byte strings, which sort in the same order."""
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1] * rows.itemsize}").ravel()


def suffix_array(numbers: np.ndarray, window: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of suffixes in sorted order, and the suffixes, cut at ``window`` words or at a 0.

    Suffixes of fewer than ``least`` words are left out.
    """
    zeros = np.flatnonzero(numbers == 0)
    run = zeros[np.searchsorted(zeros, np.arange(len(numbers)))] - np.arange(len(numbers))
    starts = np.flatnonzero(run >= least)
    padded = np.concatenate([numbers, np.zeros(window, dtype=numbers.dtype)])
    rows = np.lib.stride_tricks.sliding_window_view(padded, window)[starts].astype(">u4")
    rows[np.arange(window) >= run[starts, None]] = 0
    keys = sortable(rows)
    order = np.argsort(keys, kind="stable")
    return starts[order], keys[order]


def search(texts: list[list[bytes]], tests: Suffixes) -> tuple[np.ndarray, np.ndarray, list[set[int]]]:
    """Search one shard: which words are hit, where each text begins, and the items found in each text."""
    numbers = np.zeros(sum(map(len, texts)) + len(texts), dtype=np.uint32)
    begins = np.zeros(len(texts) + 1, dtype=np.int64)
    for k, text in enumerate(texts):
        begins[k + 1] = begins[k] + len(text) + 1  # a 0 ends each text
        numbers[begins[k] : begins[k + 1] - 1] = np.fromiter(map(tests.numbers.get, text, repeat(0)), np.uint32, len(text))
    found: list[set[int]] = [set() for _ in texts]
    edges = np.zeros(len(numbers) + 1, dtype=np.int64)
    if len(tests.lengths) and len(numbers):
        starts, keys = suffix_array(numbers, tests.window, int(tests.lengths.min()))
        first = np.searchsorted(keys, tests.low, side="left")
        last = np.searchsorted(keys, tests.high, side="right")
        for k in np.flatnonzero(first < last):
            places = starts[first[k] : last[k]]
            edges[places] += 1
            np.add.at(edges, places + tests.lengths[k], -1)
            for text in np.unique(np.searchsorted(begins, places, side="right") - 1):
                found[text].update(tests.holders[k].tolist())
    return np.cumsum(edges)[:-1] > 0, begins, found


def _search_block(docs: DataFrame, block, last: bool) -> DataFrame:
    """Add one block's hits to those that ``docs`` carries (``hits``: a bit per word)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tests: Suffixes = block.value
        for batch in slices(batches):
            texts = [words(text) for text in utf8(batch)]
            hit, begins, found = search(texts, tests)
            earlier, known = batch.column("hits").to_pylist(), batch.column("items").to_pylist()
            bits, counts, longest, items = [], [], [], []
            for k, text in enumerate(texts):
                own = hit[begins[k] : begins[k] + len(text)]
                if earlier[k]:
                    own = own | np.unpackbits(np.frombuffer(earlier[k], np.uint8), count=len(text)).astype(bool)
                turns = np.flatnonzero(np.diff(np.concatenate([[False], own, [False]])))
                bits.append(np.packbits(own).tobytes() if len(turns) else b"")
                counts.append(int(own.sum()))
                longest.append(int((turns[1::2] - turns[::2]).max(initial=0)))
                items.append(sorted({tests.items[i] for i in found[k]} | set(known[k] or ())))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), pa.nulls(len(texts), pa.string()) if last else batch.column("text"),
                    pa.array(list(map(len, texts)), pa.int64()), pa.array(counts, pa.int64()), pa.array(longest, pa.int64()),
                    pa.array(bits, pa.binary()), pa.array(items, pa.list_(pa.string())),
                ],
                names=["doc_id", "text", "n_words", "n_hit", "longest_hit", "hits", "items"],
            )

    return docs.mapInArrow(
        run, "doc_id long, text string, n_words long, n_hit long, longest_hit long, hits binary, items array<string>"
    )


def find_test_passages(docs: DataFrame, benchmark: DataFrame, window: int = 13, words_per_hit: int = 20) -> DataFrame:
    """Where documents hold ``window`` consecutive words of a test item (``item_id, text``).

    Returns one row per row of ``docs``: ``doc_id, n_words, n_hit`` (words inside a match), ``longest_hit``
    (longest unbroken run of such words), ``hits`` (a bit per word, highest bit first; empty without a
    match), ``items`` (ids of the items found, sorted as strings) and ``contaminated`` (at least one
    word in ``words_per_hit`` is hit). Null and empty texts have no words, match nothing and are
    clean. An item without words matches nothing; a null item id counts as an empty string. Repeated rows
    are each searched; other columns are ignored.
    """
    docs, spark = ids_and_text(docs), docs.sparkSession
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), F.col("text").cast("string").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    found = docs.select("doc_id", "text", F.lit(b"").alias("hits"), F.array().cast("array<string>").alias("items"))
    for k in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k)
        tests = spark.sparkContext.broadcast(Suffixes([tuple(row) for row in part.collect()], window))
        found = _search_block(found, tests, last=k == blocks - 1)
    return found.select(
        "doc_id", "n_words", "n_hit", "longest_hit", "hits", "items",
        ((F.col("n_hit") > 0) & (F.col("n_hit") * words_per_hit >= F.col("n_words"))).alias("contaminated"),
    )
