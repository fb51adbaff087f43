"""Remove passages that an earlier document already has, found on a Burrows-Wheeler transform.

A string of ``length`` bytes is filed under the least hash of its shorter substrings, which depends on the string alone.
Neighbouring strings mostly share that hash, so a text falls into stretches with one key each.

1. Equal copies of longer blocks (several stretches in a row) collapse to the first document that has the block. Each later
   copy is covered as a whole and needs no search.
2. Among the other stretches, keys that stand in one document only are set aside; nothing under them can repeat.
3. The rest go to the shard of their key, so that all places of a string meet in one shard.
4. A shard sorts the suffixes of its stretches and takes their transform. Starting from the interval of all suffixes
   (the empty string), every interval is extended backwards by one byte at a time, breadth first. A boundary that
   appears at step n parts suffixes that share n - 1 bytes. After ``length`` steps the intervals are the strings that
   count, and the search stops. In each, all places but those of the smallest document repeat.
5. The covered bytes go back to their documents as spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterlab.llm.line_dedup import NO_ID
from clusterlab.llm.texts import ids_and_text, slices, utf8

#: Length of the substrings whose least hash files a string.
GRAM = 20

#: Bytes of stretches that one transform covers, about.
SHARD_BYTES = 4 << 20

_ODD = [np.uint64(k) for k in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB)]
_BYTES = np.random.default_rng(11).integers(0, 1 << 63, 256, dtype=np.uint64)


def _gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from each place on."""
    level, span, out, covered = _BYTES[data], 1, None, 0
    for odd in _ODD:
        if size & span:
            out = level if out is None else out[: len(level) - covered] * odd + level[covered:][: len(out)]
            covered += span
        if 2 * span > size:
            break
        level = level[:-span] * odd + level[span:]
        span *= 2
    out = out[: len(data) - size + 1]
    out = (out ^ (out >> np.uint64(32))) * _ODD[0]
    return out ^ (out >> np.uint64(29))


def stretches(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of places whose ``length``-byte strings share a key: text number, first place, count, key."""
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    ends = np.cumsum(sizes)
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    least, span, window = _gram_hashes(data, min(GRAM, length)), 1, length - min(GRAM, length) + 1
    while 2 * span <= window:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[: len(data) - length + 1], least[window - span :][: len(data) - length + 1])
    whole = np.ones(len(least), dtype=bool)  # strings that end inside their text
    crossing = (ends[:, None] - np.arange(1, length)).ravel()
    whole[crossing[(crossing >= 0) & (crossing < len(least))]] = False
    change = np.concatenate([[True], (least[1:] != least[:-1]) | (whole[1:] != whole[:-1]), [True]])
    cuts = np.flatnonzero(change)
    first, count = cuts[:-1], np.diff(cuts)
    first, count = first[whole[first]], count[whole[first]]
    text = np.searchsorted(ends, first, side="right")
    return text, first - (ends - sizes)[text], count, least[first]


def blocks(text: np.ndarray, key: np.ndarray, n_texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Number the blocks of stretches: one begins with each text and at one key in eight. Also each text's first block."""
    begins = np.concatenate([[True], (text[1:] != text[:-1]) | (key[1:] & np.uint64(7) == 0)])[: len(text)]
    block = np.cumsum(begins) - 1
    return block, np.searchsorted(text[begins], np.arange(n_texts + 1))


def _copies(length: int):
    """A row for each block. Within a batch, the smallest document with a block speaks for all; the others are copies."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            batch = batch.take(pc.sort_indices(batch.column("doc")))
            texts, ids = utf8(batch), batch.column("doc").to_pylist()
            text, first, count, key = stretches(texts, length)
            block, firsts = blocks(text, key, len(texts))
            begins = np.flatnonzero(np.diff(block, prepend=-1))
            ends = np.append(begins[1:], len(block)) - 1
            seen: dict[bytes, int] = {}
            digests, docs, copy, of = [], [], [], batch.column("row").take(pa.array(text[begins]))
            for k, start, stop in zip(text[begins].tolist(), first[begins].tolist(), (first[ends] + count[ends] + length - 1).tolist(), strict=True):
                digest = xxhash.xxh3_128_digest(texts[k][start:stop])
                digests.append(digest)
                docs.append(ids[k])
                copy.append(seen.setdefault(digest, ids[k]) < ids[k])
            halves = np.frombuffer(b"".join(digests), dtype="<i8").reshape(-1, 2)
            place = np.arange(len(begins)) - firsts[text[begins]]
            docs, copy = np.array(docs, dtype=np.int64), np.array(copy, dtype=bool)
            route = np.where(copy, halves[:, 0] ^ docs, halves[:, 0])
            yield pa.RecordBatch.from_arrays(
                [pa.array(route), pa.array(halves[:, 1].copy()), pa.array(docs), of, pa.array(place, pa.int32()), pa.array(copy)],
                names=["route", "rest", "doc", "row", "place", "copy"],
            )

    return run


def _later_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pass on the blocks that a smaller document has too. Rows come sorted by block and document."""
    last, smallest = None, 0
    for batch in batches:
        asking = pc.invert(batch.column("copy"))
        yield batch.filter(batch.column("copy")).select(["doc", "row", "place"])
        batch = batch.filter(asking)
        if not batch.num_rows:
            continue
        route, rest, doc = (batch.column(c).to_numpy() for c in ("route", "rest", "doc"))
        begins = np.flatnonzero(np.concatenate([[True], (route[1:] != route[:-1]) | (rest[1:] != rest[:-1])]))
        firsts = doc[begins].copy()
        if (route[0], rest[0]) == last:
            firsts[0] = smallest
        last, smallest = (route[-1], rest[-1]), firsts[-1]
        yield batch.filter(pa.array(doc > np.repeat(firsts, np.diff(np.append(begins, len(doc)))))).select(["doc", "row", "place"])


def _copied(batch: pa.RecordBatch, block: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Which stretches lie in blocks that ``copied`` lists."""
    listed = batch.column("copied")
    sizes = pc.fill_null(pc.list_value_length(listed), 0).to_numpy(zero_copy_only=False)
    marks = np.zeros(firsts[-1] + 1, dtype=bool)
    marks[np.repeat(firsts[:-1], sizes) + pc.list_flatten(listed).to_numpy()] = True
    return marks[block]


def _ask(length: int):
    """Rows that tell which keys stand in which documents, outside copied blocks.

    Within a batch, a key of several documents is known to be shared; each of them gets its answer at once, and one row
    speaks for all in the exchange by key. A very common key thus has one row per batch there.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            text, _, _, key = stretches(utf8(batch), length)
            own = ~_copied(batch, *blocks(text, key, batch.num_rows))
            key, text = key[own], text[own]
            order = np.lexsort((text, key))
            key, text = key[order], text[order]
            fresh = np.concatenate([[True], (key[1:] != key[:-1]) | (text[1:] != text[:-1])])[: len(key)]
            key, text = key[fresh], text[fresh]
            row = batch.column("row").to_numpy()[text]
            first = np.concatenate([[True], key[1:] != key[:-1]])[: len(key)]
            shared = ~first | np.concatenate([~first[1:], [False]])[: len(key)]
            route = np.concatenate([key[first], key[shared] ^ _spread(row[shared])]).view(np.int64)
            of = pa.array(np.concatenate([text[first], text[shared]]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(route), batch.column("row").take(of), pa.array(np.arange(len(route)) >= first.sum())], names=["route", "row", "shared"]
            )

    return run


def _spread(row: np.ndarray) -> np.ndarray:
    return row.view(np.uint64) * _ODD[1]


def _answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pass on the rows whose key another row has too. Rows at the edge of a batch pass unseen; a later step decides."""
    for batch in batches:
        if not batch.num_rows:
            continue
        route, row = batch.column("route").to_numpy(), batch.column("row").to_numpy()
        shared = batch.column("shared").to_numpy(zero_copy_only=False)
        same = np.concatenate([[True], route[1:] == route[:-1], [True]])
        found = shared | same[:-1] | same[1:]
        key = np.where(shared, route.view(np.uint64) ^ _spread(row), route.view(np.uint64)).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(row[found]), pa.array(key[found])], names=["row", "key"])


_STRETCH = "shard long, doc long, row long, start long, stop long, bytes binary"


def _send(length: int):
    """Stretches under shared keys with their bytes, and copied blocks as spans without bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, ids = utf8(batch), batch.column("doc").to_numpy()
            text, first, count, key = stretches(texts, length)
            copied = _copied(batch, *blocks(text, key, len(texts)))
            stop = first + count + length - 1
            turns = np.flatnonzero(np.diff(np.concatenate([[0], np.where(copied, text + 1, 0), [0]])))
            begins, ends = turns[np.append(copied, False)[turns]], turns[np.append(False, copied)[turns]] - 1
            listed, begin = batch.column("keys"), np.searchsorted(text, np.arange(len(texts) + 1))
            asked = np.zeros(len(text), dtype=bool)
            for k in range(len(texts)):
                known = listed[k].values
                if known is not None and len(known):
                    mine = slice(begin[k], begin[k + 1])
                    asked[mine] = np.isin(key[mine], known.to_numpy().view(np.uint64))
            sent = np.flatnonzero(asked & ~copied)
            parts = [texts[k][a:b] for k, a, b in zip(text[sent].tolist(), first[sent].tolist(), stop[sent].tolist(), strict=True)]
            rows = np.concatenate([sent, begins])
            shard = np.concatenate([key[sent].view(np.int64), ids[text[begins]] ^ first[begins]])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(shard), pa.array(ids[text[rows]]), batch.column("row").take(pa.array(text[rows])), pa.array(first[rows]), pa.array(np.concatenate([stop[sent], stop[ends]])),
                    pa.array([*parts, *[None] * len(begins)], pa.binary()),
                ],
                names=["shard", "doc", "row", "start", "stop", "bytes"],
            )

    return run


def suffix_order(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes sorted by at least their first ``depth`` symbols (below 512), by doubling the length compared."""
    padded = np.concatenate([symbols, np.zeros(7, dtype=np.uint64)])
    rank = np.zeros(len(symbols), dtype=np.uint64)
    for k in range(7):
        rank = (rank << np.uint64(9)) | padded[k : k + len(symbols)]
    seen = 7
    while True:
        order = np.argsort(rank, kind="stable")
        if seen >= depth:
            return order
        ordered = rank[order]
        dense = np.empty(len(order), dtype=np.uint64)
        dense[order] = np.cumsum(np.concatenate([[1], ordered[1:] != ordered[:-1]]))
        later = np.zeros_like(dense)
        later[:-seen] = dense[seen:]
        rank = (dense << np.uint64(32)) | later
        seen *= 2


def string_intervals(symbols: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Number the intervals of suffixes that share ``length`` symbols, by backward extension on the transform."""
    transform = symbols[order - 1].astype(np.uint16)
    back = np.argsort(transform, kind="stable")  # where each suffix comes from when its interval is extended
    ordered = transform[back]
    boundary = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    interval = np.zeros(len(order), dtype=np.int32)
    for _ in range(length):
        source = interval[back]
        parted = boundary.copy()
        parted[1:] |= source[1:] != source[:-1]
        interval = np.cumsum(parted, dtype=np.int32)
    return interval


def repeated_places(parts: list[bytes], docs: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of ``parts`` covered by strings that a part of a smaller document has too: part number, start, stop."""
    sizes = np.array([len(p) + 1 for p in parts])
    ends = np.cumsum(sizes)
    symbols = np.frombuffer(b"\0".join(parts) + b"\0", dtype=np.uint8).astype(np.uint64) + np.uint64(1)
    symbols[ends - 1] = 0
    part = np.repeat(np.arange(len(parts)), sizes)
    order = suffix_order(symbols, length + 1)
    interval = string_intervals(symbols, order, length)
    whole = (ends[part] - 1 - np.arange(len(symbols)) >= length)[order]
    order, interval = order[whole], interval[whole]
    owner = docs[part[order]]
    begins = np.flatnonzero(np.concatenate([[True], interval[1:] != interval[:-1]]))
    smallest = np.minimum.reduceat(owner, begins) if len(owner) else owner
    again = np.zeros(len(symbols) + 1, dtype=np.int8)
    again[order[owner > np.repeat(smallest, np.diff(np.append(begins, len(owner))))]] = 1
    turns = np.flatnonzero(np.diff(again, prepend=0))
    start, last = turns[::2], turns[1::2]
    of = part[start]
    return of, start - (ends - sizes)[of], last - 1 + length - (ends - sizes)[of]


def _shard(length: int):
    """Read stretches sorted by shard and key, and return spans to remove."""

    def solve(rows: list[tuple[int, int, int, int, bytes]]) -> list[pa.Array]:
        firsts: dict[bytes, int] = {}
        for doc, *_, part in rows:
            firsts[part] = min(doc, firsts.get(part, doc))
        parts = list(firsts)
        of, start, stop = repeated_places(parts, np.fromiter(firsts.values(), np.int64, len(parts)), length)
        begins = dict(zip(parts, np.searchsorted(of, np.arange(len(parts))).tolist(), strict=True))
        stops = dict(zip(parts, np.searchsorted(of, np.arange(len(parts)), side="right").tolist(), strict=True))
        docs, rows_of, outs, ends = [], [], [], []
        starts_list, stops_list = start.tolist(), stop.tolist()
        for doc, row, at, end, part in rows:
            if doc > firsts[part]:  # an equal stretch of a smaller document covers all of it
                docs.append(doc), rows_of.append(row), outs.append(at), ends.append(end)
            else:
                for k in range(begins[part], stops[part]):
                    docs.append(doc), rows_of.append(row), outs.append(at + starts_list[k]), ends.append(at + stops_list[k])
        return [pa.array(docs, pa.int64()), pa.array(rows_of, pa.int64()), pa.array(outs, pa.int64()), pa.array(ends, pa.int64())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, int, int, int, bytes]] = []
        size, last = 0, None
        names = ["doc", "row", "start", "stop"]
        for batch in batches:
            settled = pc.is_null(batch.column("bytes"))
            yield batch.filter(settled).select(names)
            rest = batch.filter(pc.invert(settled))
            for key, *row in zip(*(rest.column(c).to_pylist() for c in ("shard", *names, "bytes")), strict=True):
                if key != last and size > SHARD_BYTES:
                    yield pa.RecordBatch.from_arrays(solve(held), names=names)
                    held, size = [], 0
                last = key
                held.append(tuple(row))
                size += len(row[-1])
        if held:
            yield pa.RecordBatch.from_arrays(solve(held), names=names)

    return run


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(stop, out[-1][1]))
        else:
            out.append((start, stop))
    return out


def remove_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove every byte inside a ``length``-byte string that a document with a smaller ``doc_id`` also has.

    Texts are UTF-8 bytes, and strings are judged on the texts as given. Returns ``doc_id, n_bytes, spans`` (start and
    stop of each removed run, in bytes) and ``kept`` (the other bytes in a row; a cut may fall inside a character).
    Null and empty texts have no bytes. A null ``doc_id`` counts as the smallest. Rows that share a ``doc_id`` are one
    document and keep what they share, also if their texts differ. Other columns are ignored.
    """
    # Tells texts apart that share an id, or have none; most of it is the id, which packs well in exchanges.
    mark = F.xxhash64("text")
    row = F.when(F.col("doc_id").isNull(), mark).otherwise(F.shiftleft("doc_id", 24).bitwiseXOR(mark.bitwiseAND(F.lit((1 << 24) - 1))))
    rows = ids_and_text(docs).select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc"), F.coalesce(row, F.lit(0)).alias("row"), "text")
    found = rows.mapInArrow(_copies(length), "route long, rest long, doc long, row long, place int, copy boolean")
    later = found.repartition("route").sortWithinPartitions("route", "rest", "doc").mapInArrow(_later_copies, "doc long, row long, place int")
    copied = later.groupBy("row").agg(F.collect_set("place").alias("copied"))
    known = rows.join(copied, "row", "left")
    asked = known.mapInArrow(_ask(length), "route long, row long, shared boolean")
    answered = asked.repartition("route").sortWithinPartitions("route").mapInArrow(_answer, "row long, key long")
    shared = answered.groupBy("row").agg(F.collect_list("key").alias("keys"))
    sent = known.join(shared, "row", "left").where("copied IS NOT NULL OR keys IS NOT NULL").mapInArrow(_send(length), _STRETCH)
    spans = sent.repartition("shard").sortWithinPartitions("shard").mapInArrow(_shard(length), "doc long, row long, start long, stop long")
    removed = spans.groupBy("row").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, merged, kept = utf8(batch), [], []
            for text, spans in zip(texts, batch.column("spans").to_pylist(), strict=True):
                merged.append(merge_spans([(s["start"], s["stop"]) for s in spans or ()]))
                edges = [0, *(edge for span in merged[-1] for edge in span), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc"), pa.array([len(t) for t in texts], pa.int64()),
                    pa.array([[{"start": a, "stop": b} for a, b in m] for m in merged], pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
                    pa.array(kept, pa.binary()),
                ],
                names=["doc", "n_bytes", "spans", "kept"],
            )

    kept = rows.join(removed, "row", "left").mapInArrow(
        cut, "doc long, n_bytes long, spans array<struct<start:long,stop:long>>, kept binary"
    )
    return kept.select(F.nullif("doc", F.lit(NO_ID)).alias("doc_id"), "n_bytes", "spans", "kept")
