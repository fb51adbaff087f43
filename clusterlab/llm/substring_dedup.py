"""Remove passages of words that also stand elsewhere, found in suffix trees that are split by prefix.

A window is ``length`` consecutive words. Every window is filed under a prefix: the eight words, of all that it holds, with
the least hash. Equal windows have equal prefixes, and neighbouring windows mostly share one, so they travel together.

1. Prefixes are counted over all documents. Windows under a prefix that stands in one place only cannot repeat.
2. Long copies are settled first: a text is cut at some of its prefixes into blocks, and every block that another place
   has too goes as a whole. One copy of it stays in the search, for windows elsewhere that reach into it.
3. All other windows under a repeated prefix go to the task of their prefix. Where a prefix is so frequent that its group
   would outgrow a task's memory, it is lengthened to the whole window, which splits the group.
4. A task builds the suffix tree of its groups, as sorted suffixes with the number of words that neighbours share. An
   inner node at least ``length`` words deep is a passage that stands in several places, and its leaves are the places.
5. The passages go back to their documents as spans.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterlab.llm.line_dedup import NO_ID
from clusterlab.llm.suffix_dedup import merge_spans
from clusterlab.llm.texts import ids_and_text, slices, utf8

#: Words of a prefix.
PREFIX = 8

#: Places of a prefix above which it is lengthened to whole windows.
FREQUENT = 1000

#: Bytes of text that one suffix tree covers, about.
TREE_BYTES = 2 << 20

_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)


class WordHashes(dict):
    """A 64-bit hash of every word asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


class SpanHashes:
    """Hashes of any spans of an array of words, from running sums of its words times powers of a base."""

    def __init__(self, words: np.ndarray, base: int) -> None:
        def powers(of: int) -> np.ndarray:
            factors = np.full(len(words) + 1, of, np.uint64)
            factors[0] = 1
            return np.cumprod(factors)

        self.sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * powers(base)[:-1], out=self.sums[1:])
        self.back = powers(pow(base, -1, 1 << 64))

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        value = (self.sums[stop] - self.sums[start]) * self.back[start]
        value = (value ^ (value >> np.uint64(32))) * np.uint64(_BASES[0])
        return value ^ (value >> np.uint64(29))


def slide(values: np.ndarray, width: int, pick: Callable) -> np.ndarray:
    """``pick`` (minimum or maximum) over the ``width`` values from each place on."""
    span, n = 1, len(values) - width + 1
    while 2 * span <= width:
        values = pick(values[:-span], values[span:])
        span *= 2
    return pick(values[:n], values[width - span :][:n])


class Filed:
    """The windows of some texts, in runs that share a prefix, and the blocks that these runs form."""

    def __init__(self, texts: list[bytes], length: int, hashes: WordHashes) -> None:
        self.words = [text.split() for text in texts]
        sizes = np.array([len(w) for w in self.words], dtype=np.int64)
        self.ends = np.cumsum(sizes)
        self.begins = self.ends - sizes
        total = int(sizes.sum())
        flat = np.fromiter((hashes[w] for found in self.words for w in found), np.uint64, total)
        self.spans = [SpanHashes(flat, base) for base in _BASES]
        self.text = self.first = self.count = self.block = self.places = np.zeros(0, np.int64)
        self.key = np.zeros(0, np.uint64)
        if total < length:
            return
        short = min(PREFIX, length)
        at = np.arange(total - short + 1)
        prefixes = self.spans[0].of(at, at + short)
        reach = length - short + 1
        least = slide(prefixes, reach, np.minimum)
        owner = np.repeat(np.arange(len(texts)), sizes)[: len(least)]
        inside = np.arange(len(least)) + length <= self.ends[owner]
        turns = np.concatenate([[True], (least[1:] != least[:-1]) | (owner[1:] != owner[:-1]) | (inside[1:] != inside[:-1]), [True]])
        cuts = np.flatnonzero(turns)
        run = inside[cuts[:-1]]
        self.first, self.count = cuts[:-1][run], np.diff(cuts)[run]
        self.text, self.key = owner[self.first], least[self.first]
        known = np.pad(np.where(inside, least, 0), reach - 1)
        self.places = np.flatnonzero(prefixes == slide(known, reach, np.maximum))  # where the prefixes of windows stand
        self.place_keys = prefixes[self.places]
        starts = np.diff(self.text, prepend=-1).astype(bool) | (self.key & np.uint64(7) == 0)
        self.block = np.cumsum(starts) - 1
        opening = np.flatnonzero(starts)
        closing = np.append(opening[1:], len(starts))[: len(opening)] - 1
        self.block_text, start, stop = self.text[opening], self.first[opening], self.first[closing] + self.count[closing] + length - 1
        self.block_keys = [s.of(start, stop) for s in self.spans]


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def _count(length: int):
    """A row for each prefix and block of each document, with its number of places there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            filed = Filed(utf8(batch), length, WordHashes())
            if not len(filed.key):
                continue
            text = np.concatenate([np.searchsorted(filed.ends, filed.places, side="right"), filed.block_text])
            key = np.concatenate([filed.place_keys, filed.block_keys[0]])
            more = np.concatenate([np.zeros(len(filed.places), np.uint64), filed.block_keys[1]])
            order = np.lexsort((more, key, text))
            text, key, more = text[order], key[order], more[order]
            begins = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (key[1:] != key[:-1]) | (more[1:] != more[:-1])]))
            ids = [batch.column(c).take(pa.array(text[begins])) for c in ("doc", "sum")]
            yield pa.RecordBatch.from_arrays(
                [_signed(key[begins]), _signed(more[begins]), *ids, pa.array(np.diff(np.append(begins, len(text))))], names=["key", "more", "doc", "sum", "n"]
            )

    return run


_SENT = "key long, more long, doc long, sum long, start long, stop long, words binary, settled boolean"


def _send(length: int):
    """Runs of windows under repeated prefixes, with their words; single windows where the prefix is frequent; and settled spans."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            filed = Filed(utf8(batch), length, WordHashes())
            asked, frequent = np.zeros(len(filed.key), bool), np.zeros(len(filed.key), bool)
            copied, speaks = np.zeros(len(filed.block_text), bool), np.zeros(len(filed.block_text), bool)
            for k, listed in enumerate(batch.column("repeated")):
                key, more, first, many = (listed.values.field(c).to_numpy(zero_copy_only=False) for c in ("key", "more", "first", "many"))
                mine = slice(*np.searchsorted(filed.text, [k, k + 1]))
                prefix = more == 0
                asked[mine] = np.isin(filed.key[mine], key[prefix].view(np.uint64))
                frequent[mine] = np.isin(filed.key[mine], key[prefix & many].view(np.uint64))
                mine = slice(*np.searchsorted(filed.block_text, [k, k + 1]))
                own = filed.block_keys[0][mine] ^ (filed.block_keys[1][mine] << np.uint64(1))
                whole = key.view(np.uint64) ^ (more.view(np.uint64) << np.uint64(1))
                copied[mine], speaks[mine] = np.isin(own, whole[~prefix]), np.isin(own, whole[~prefix & first])
            settled = copied[filed.block]
            searched = asked & (~settled | speaks[filed.block])
            text, first, stop = filed.text, filed.first, filed.first + filed.count + length - 1
            runs = np.flatnonzero(searched & ~frequent)
            parts = [b" ".join(filed.words[t][a:b]) for t, a, b in zip(text[runs].tolist(), (first - filed.begins[text])[runs].tolist(), (stop - filed.begins[text])[runs].tolist(), strict=True)]
            single = np.flatnonzero(searched & frequent)
            at = np.repeat(first[single] - np.cumsum(filed.count[single]) + filed.count[single], filed.count[single]) + np.arange(filed.count[single].sum())
            lengthened = [s.of(at, at + length) for s in filed.spans]
            order = np.lexsort(lengthened)
            same = np.all([s[order][1:] == s[order][:-1] for s in lengthened], axis=0)
            leads = order[np.concatenate([[True], ~same])[: len(order)]]  # equal windows of the batch send one for all
            equal = order[(np.append(same, False) | np.insert(same, 0, False))[: len(order)]]
            whole = np.flatnonzero(settled)
            start = np.concatenate([first[runs], at[leads], at[equal], first[whole]])
            end = np.concatenate([stop[runs], at[leads] + length, at[equal] + length, stop[whole]])
            of = np.searchsorted(filed.ends, start, side="right")
            n_open, n_settled = len(runs) + len(leads), len(equal) + len(whole)
            key = np.concatenate([filed.key[runs], lengthened[0][leads], start[n_open:].astype(np.uint64) * np.uint64(_BASES[0])])
            more = np.concatenate([np.zeros(len(runs), np.uint64), lengthened[1][leads], np.zeros(n_settled, np.uint64)])
            yield pa.RecordBatch.from_arrays(
                [
                    _signed(key), _signed(more), *(batch.column(c).take(pa.array(of)) for c in ("doc", "sum")), pa.array(start - filed.begins[of]),
                    pa.array(end - filed.begins[of]), pa.array([*parts, *[None] * (len(leads) + n_settled)], pa.binary()), pa.array(np.arange(len(of)) >= n_open),
                ],
                names=["key", "more", "doc", "sum", "start", "stop", "words", "settled"],
            )

    return run


def longest_repeats(parts: list[list[bytes]], depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Depth of the suffix tree's node above every suffix that shares at least ``depth`` words with another.

    Suffixes are compared over the next power of two of words. Returns the part, the place in it and the shared words of each.
    """
    numbers: dict[bytes, int] = {}
    symbols = np.array([s for part in parts for s in (*(numbers.setdefault(w, len(numbers) + 1) for w in part), 0)], dtype=np.uint64)
    sizes = np.array([len(p) + 1 for p in parts])
    ends = np.cumsum(sizes)
    part = np.repeat(np.arange(len(parts)), sizes)
    left = ends[part] - 1 - np.arange(len(symbols))
    ranks, span = [symbols], 1
    while True:
        later = np.zeros_like(symbols)
        later[: len(symbols) - span] = ranks[-1][span:]
        joined = (ranks[-1] << np.uint64(32)) | later
        order = np.argsort(joined, kind="stable")
        span *= 2
        ordered = joined[order]
        rank = np.empty_like(symbols)
        rank[order] = np.cumsum(np.concatenate([[1], ordered[1:] != ordered[:-1]])).astype(np.uint64)
        ranks.append(rank)
        if span >= depth:
            break
    above, below = order[:-1], order[1:]
    shared = np.zeros(len(above), dtype=np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        a, b = above + shared, below + shared
        inside = np.maximum(a, b) < len(symbols)
        same = inside & (ranks[level][np.where(inside, a, 0)] == ranks[level][np.where(inside, b, 0)])
        shared += same * (1 << level)
    shared = np.minimum(np.minimum(shared, span), np.minimum(left[above], left[below]))
    node = np.zeros(len(symbols), dtype=np.int64)
    node[above] = shared
    node[below] = np.maximum(node[below], shared)
    at = np.flatnonzero(node >= depth)
    return part[at], at - (ends - sizes)[part[at]], node[at]


def _search(length: int):
    """Read windows sorted by prefix and return the spans that stand in several places."""
    names = ["doc", "sum", "start", "stop"]

    def solve(rows: list[tuple]) -> pa.RecordBatch:
        runs = [r for r in rows if r[6] is not None]
        found = []
        if runs:
            part, place, shared = longest_repeats([r[6].split() for r in runs], length)
            found = [(*runs[p][2:4], runs[p][4] + a, runs[p][4] + a + n) for p, a, n in zip(part.tolist(), place.tolist(), shared.tolist(), strict=True)]
        windows = [r for r in rows if r[6] is None]
        for k, row in enumerate(windows):
            if row[:2] in (windows[k - 1][:2] if k else None, windows[k + 1][:2] if k + 1 < len(windows) else None):
                found.append(row[2:6])
        columns = zip(*found, strict=True) if found else [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(list(c), pa.int64()) for c in columns], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size, last = 0, None
        for batch in batches:
            settled = batch.column("settled")
            yield batch.filter(settled).select(names)
            rest = batch.filter(pa.compute.invert(settled))
            for row in zip(*(c.to_pylist() for c in rest.columns[:7]), strict=True):
                if row[:2] != last and size > TREE_BYTES:
                    yield solve(held)
                    held, size = [], 0
                last = row[:2]
                held.append(row)
                size += 50 + len(row[6] or b"")
        yield solve(held)

    return run


def remove_repeated_passages(docs: DataFrame, length: int = 35) -> DataFrame:
    """Remove every word inside a window of ``length`` words that also stands at any other place, in all places alike.

    Words are what stands between ASCII white space, unchanged. Windows never cross documents and are judged on the texts as
    given. Returns ``doc_id, n_words, spans`` (start and stop of each removed run, in words) and ``kept`` (the other words,
    joined by one space). Null and empty texts have no words. Repeated rows are places of their own, so both lose what they
    share; ids may repeat or be null. Other columns are ignored.
    """
    rows = ids_and_text(docs).select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("sum"), "text")
    places = rows.mapInArrow(_count(length), "key long, more long, doc long, sum long, n long")
    totals = places.groupBy("key", "more").agg(F.sum("n").alias("total"), F.min(F.struct("doc", "sum")).alias("lead")).where("total > 1")
    first, many = F.col("lead") == F.struct("doc", "sum"), F.col("total") > FREQUENT
    repeated = places.join(totals, ["key", "more"]).groupBy("doc", "sum").agg(
        F.collect_list(F.struct("key", "more", first.alias("first"), many.alias("many"))).alias("repeated")
    )
    sent = rows.join(repeated, ["doc", "sum"]).mapInArrow(_send(length), _SENT)
    spans = sent.repartition("key").sortWithinPartitions("key", "more").mapInArrow(_search(length), "doc long, sum long, start long, stop long")
    removed = spans.groupBy("doc", "sum").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sizes, merged, kept = [], [], []
            for text, spans in zip(utf8(batch), batch.column("spans").to_pylist(), strict=True):
                words = text.split()
                sizes.append(len(words))
                merged.append(merge_spans([(s["start"], s["stop"]) for s in spans or ()]))
                for start, stop in reversed(merged[-1]):
                    del words[start:stop]
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc"), pa.array(sizes, pa.int64()),
                    pa.array([[{"start": a, "stop": b} for a, b in m] for m in merged], pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
                    pa.array(kept, pa.binary()).cast(pa.string()),
                ],
                names=["doc", "n_words", "spans", "kept"],
            )

    kept = rows.join(removed, ["doc", "sum"], "left").mapInArrow(cut, "doc long, n_words long, spans array<struct<start:long,stop:long>>, kept string")
    return kept.select(F.nullif("doc", F.lit(NO_ID)).alias("doc_id"), "n_words", "spans", "kept")
