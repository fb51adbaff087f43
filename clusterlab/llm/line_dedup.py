"""Drop lines that an earlier document already has, without moving text through the search.

Every line becomes a row of numbers: a 128-bit hash of its key, its document and its place. The rows are
range-partitioned by hash and document and sorted by hash, document and place, so one pass over a partition sees the
first document of each key first and marks the rest. A very common line spreads over several partitions;
the key that ends a partition is passed on, one row per partition, so that later ones know its first document.
Only marked places come back, as one compressed bitmap per document, and are applied where the text is read.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterlab.llm.texts import ids_and_text, slices, utf8
from clusterlab.session import cut_lineage

#: Stands for a null document id; smaller than any other.
NO_ID = -(1 << 63)

_LINE = ["high", "low", "doc"]


def line_key(line: bytes) -> bytes:
    return line.strip(b" \t\n\r\x0b\x0c").lower()


def _code_points(key: bytes) -> int:
    return len(key) if key.isascii() else len(key.decode("utf-8", "replace"))


def _line_rows(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            digests, docs, texts, places = [], [], [], []
            ids = pc.fill_null(batch.column("doc_id"), NO_ID).to_pylist()
            for doc, text in zip(ids, utf8(batch), strict=True):
                own = xxhash.xxh64_intdigest(text, 42)
                for place, line in enumerate(text.split(b"\n")):
                    key = line_key(line)
                    if len(key) >= least and _code_points(key) >= least:
                        digests.append(xxhash.xxh3_128_digest(key))
                        docs.append(doc)
                        texts.append(own)
                        places.append(place)
            halves = np.frombuffer(b"".join(digests), dtype="<i8").reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(halves[:, 0].copy()), pa.array(halves[:, 1].copy()), pa.array(docs, pa.int64()),
                    pa.array(np.array(texts, dtype=np.uint64).view(np.int64)), pa.array(places, pa.int32()),
                ],
                names=["high", "low", "doc", "text_hash", "place"],
            )

    return run


def _last_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The key that ends a sorted partition and the first document that has it there."""
    key, first = None, None
    for batch in batches:
        high, low, doc = (batch.column(c).to_numpy() for c in _LINE)
        if len(high):
            last = (int(high[-1]), int(low[-1]))
            same = np.flatnonzero((high != last[0]) | (low != last[1]))
            begin = int(same[-1]) + 1 if len(same) else 0
            if begin or last != key:
                key, first = last, int(doc[begin])
    rows = [key + (first,)] if key else []
    yield pa.RecordBatch.from_pylist([dict(zip(_LINE, r, strict=True)) for r in rows], schema=pa.schema([(c, pa.int64()) for c in _LINE]))


def _later_occurrences(first_docs: dict[tuple[int, int], int]):
    """Stream sorted rows and pass on those whose key an earlier document has."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, first = None, 0
        for batch in batches:
            high, low, doc = (batch.column(c).to_numpy() for c in _LINE)
            if not len(high):
                continue
            begins = np.flatnonzero(np.concatenate([[True], (high[1:] != high[:-1]) | (low[1:] != low[:-1])]))
            firsts = doc[begins].copy()
            if (int(high[0]), int(low[0])) == key:
                firsts[0] = first
            for at in {0, len(begins) - 1}:  # only these can reach into other partitions
                own = (int(high[begins[at]]), int(low[begins[at]]))
                firsts[at] = min(firsts[at], first_docs.get(own, firsts[at]))
            key, first = (int(high[-1]), int(low[-1])), firsts[-1]
            later = doc > np.repeat(firsts, np.diff(np.append(begins, len(high))))
            yield batch.select(["doc", "text_hash", "place"]).filter(pa.array(later))

    return run


def repeated_lines(docs: DataFrame, least: int = 10) -> DataFrame:
    """Which lines to drop: ``doc, text_hash`` and ``dropped``, a compressed bitmap with a bit per line.

    Only documents that lose lines have a row. ``doc`` is the document's id (``NO_ID`` for null) and ``text_hash``
    tells rows apart that share an id.
    """
    lines = ids_and_text(docs).mapInArrow(_line_rows(least), "high long, low long, doc long, text_hash long, place int")
    dealt = cut_lineage(lines.repartitionByRange(*_LINE).sortWithinPartitions(*_LINE, "place"))
    ends = dealt.mapInArrow(_last_keys, "high long, low long, doc long").groupBy("high", "low").agg(F.min("doc").alias("doc"))
    first_docs = {(r["high"], r["low"]): r["doc"] for r in ends.collect()}  # at most one for each partition
    later = dealt.mapInArrow(_later_occurrences(first_docs), "doc long, text_hash long, place int")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            maps = []
            for places in batch.column("places").to_pylist():
                bits = np.zeros(max(places) + 1, dtype=bool)
                bits[places] = True
                maps.append(zlib.compress(np.packbits(bits).tobytes()))
            yield pa.RecordBatch.from_arrays([batch.column("doc"), batch.column("text_hash"), pa.array(maps, pa.binary())], names=["doc", "text_hash", "dropped"])

    grouped = later.groupBy("doc", "text_hash").agg(F.collect_set("place").alias("places"))
    return grouped.mapInArrow(pack, "doc long, text_hash long, dropped binary")


def drop_repeated_lines(docs: DataFrame, least: int = 10) -> DataFrame:
    """Remove lines that a document with a smaller ``doc_id`` also has.

    Lines are equal if their keys are: white space stripped at both ends, A-Z lower-cased. Keys of fewer than
    ``least`` characters are never dropped. All columns of ``docs`` stay, inside ``row``; beside it stand ``text``
    (the lines kept), ``n_lines`` and ``n_dropped``. A null or empty text is one empty line and becomes an empty
    text. A null ``doc_id`` counts as the smallest. Rows that share a ``doc_id`` are one document, so none of
    them takes a line from another.
    """
    marked = repeated_lines(docs, least)
    text = F.coalesce(F.col("row.text").cast("string"), F.lit(""))
    rows = docs.select(F.struct("*").alias("row")).select(
        "row", text.alias("text"), F.coalesce(F.col("row.doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), F.xxhash64(text).alias("text_hash")
    )
    joined = rows.join(marked, ["doc", "text_hash"], "left").select("row", "text", "dropped")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            kept, n_lines, n_dropped = [], [], []
            for text, dropped in zip(utf8(batch), batch.column("dropped").to_pylist(), strict=True):
                lines = text.split(b"\n")
                n_lines.append(len(lines))
                if dropped:
                    bits = np.unpackbits(np.frombuffer(zlib.decompress(dropped), np.uint8), count=None)[: len(lines)]
                    lines = [line for line, bit in zip(lines, [*bits.tolist(), *[0] * (len(lines) - len(bits))], strict=True) if not bit]
                kept.append(b"\n".join(lines).decode("utf-8", "replace"))
                n_dropped.append(n_lines[-1] - len(lines))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(kept, pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())],
                names=["row", "text", "n_lines", "n_dropped"],
            )

    schema = joined.select("row", "text", F.lit(0).cast("long").alias("n_lines"), F.lit(0).cast("long").alias("n_dropped")).schema
    return joined.mapInArrow(keep, schema)
