"""Group near-duplicate documents by their SimHash fingerprints, with BK-trees.

Documents with equal fingerprints form one class, so copies cost one entry. Two fingerprints that
differ in at most ``radius`` bits agree on all but ``radius`` of ``radius + 2`` bit blocks. A shard holds
the fingerprints that agree on two given blocks, so every close pair meets in some shard. Each shard's
BK-tree files a fingerprint under the child keyed by its Hamming distance to the parent, and a search
follows only the children whose key lies within the radius of the query's own distance. A shard returns
one link per fingerprint, never all pairs; components of these links join the shards' groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterlab.llm.texts import ids_and_text, slices, utf8
from clusterlab.operators.components import connected_components
from clusterlab.session import cut_lineage


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """64-bit SimHash of the word shingles of a text; 0 for a text without words."""
    found = text.lower().split()
    grams = zip(*(found[k:] for k in range(shingle)), strict=False) if len(found) >= shingle else [found] if found else []
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(g), 42) for g in grams), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


class BKTree:
    """A metric tree over distinct 64-bit fingerprints."""

    def __init__(self, prints: np.ndarray) -> None:
        self.prints = prints
        self.children: list[list[tuple[int, int]]] = [[] for _ in prints]
        todo = [np.arange(len(prints))] if len(prints) else []
        while todo:
            nodes = todo.pop()
            parent, rest = nodes[0], nodes[1:]
            apart = np.bitwise_count(prints[rest] ^ prints[parent])
            for distance in np.unique(apart):
                below = rest[apart == distance]
                self.children[parent].append((int(distance), int(below[0])))
                todo.append(below)

    def near(self, queries: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
        """For each entry that has any, the indices of the queries within ``radius`` of it."""
        todo = [(0, np.arange(len(queries)))] if len(self.prints) else []
        while todo:
            node, asking = todo.pop()
            apart = np.bitwise_count(queries[asking] ^ self.prints[node]).astype(np.int64)
            if len(close := asking[apart <= radius]):
                yield node, close
            for distance, child in self.children[node]:
                if len(below := asking[np.abs(apart - distance) <= radius]):
                    todo.append((child, below))


def link_group(prints: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint the index of a representative of its connected group."""
    group = np.arange(len(prints))
    for node, close in BKTree(prints).near(prints, radius):
        labels = np.unique(group[close])
        if len(labels) > 1 or labels[0] != group[node]:
            joined = np.union1d(labels, group[node])
            group[np.isin(group, joined)] = joined[0]
    return group


def _shard_links(radius: int):
    """Read rows sorted by shard and return the links found in each shard."""

    def link(shard: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        prints = np.concatenate(shard)
        roots = link_group(prints.view(np.uint64), radius)
        moved = roots != np.arange(len(roots))
        return prints[moved], prints[roots[moved]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        held_key = None

        def done(links: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
            src, dst = (np.concatenate(x) for x in zip(*links, strict=True)) if links else (np.zeros(0, np.int64),) * 2
            return pa.RecordBatch.from_arrays([pa.array(src), pa.array(dst)], names=["src", "dst"])

        for batch in batches:
            keys, prints = (batch.column(c).to_numpy() for c in ("shard", "print"))
            cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
            links = []
            for start, stop in zip(cuts, cuts[1:], strict=False):
                if start == stop:
                    continue
                if keys[start] != held_key:
                    if sum(map(len, held)) > 1:
                        links.append(link(held))
                    held, held_key = [], keys[start]
                held.append(prints[start:stop].copy())
            yield done(links)
        yield done([link(held)] if sum(map(len, held)) > 1 else [])

    return run


def shard_keys(prints, radius: int) -> list:
    """Columns naming the shards of a fingerprint column: one for every two of ``radius + 2`` bit blocks."""
    bounds = [round(64 * k / (radius + 2)) for k in range(radius + 3)]
    masks = [((1 << high) - 1) ^ ((1 << low) - 1) for low, high in zip(bounds, bounds[1:], strict=False)]
    signed = [m - (1 << 64) if m >> 63 else m for m in (a | b for a, b in combinations(masks, 2))]
    return [F.xxhash64(F.lit(k), prints.bitwiseAND(F.lit(m).cast("long"))) for k, m in enumerate(signed)]


def near_duplicate_groups(docs: DataFrame, radius: int = 2, shingle: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (16 hex digits) and ``component_id`` of every row of ``docs``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked. ``component_id`` is the smallest
    ``doc_id`` that links lead to, the document's own included. Null and empty texts have fingerprint zero and
    are linked like others, and so are rows without a ``doc_id``. A component is null only if no row in it has an id.
    Repeated rows share a component; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            prints = np.array([fingerprint(text, shingle) for text in utf8(batch)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))], names=["doc_id", "print"])

    printed = cut_lineage(ids_and_text(docs).mapInArrow(run, "doc_id long, print long"))
    classes = cut_lineage(printed.groupBy("print").agg(F.min("doc_id").alias("id")))
    sharded = classes.select(F.explode(F.array(*shard_keys(F.col("print"), radius))).alias("shard"), "print")
    links = cut_lineage(
        sharded.repartition("shard").sortWithinPartitions("shard", "print").mapInArrow(_shard_links(radius), "src long, dst long").distinct()
    )
    linked = links.select(F.col("src").alias("id")).union(links.select(F.col("dst").alias("id"))).distinct()
    components = connected_components(linked, links, []).withColumnRenamed("id", "print")
    smallest = components.join(classes, "print").groupBy("comp").agg(F.min("id").alias("component_id"))
    named = classes.join(components.join(smallest, "comp"), "print", "left").select("print", F.coalesce("component_id", "id").alias("component_id"))
    return printed.join(named, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )
