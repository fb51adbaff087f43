"""Group spelling variants: words of a corpus that differ by one letter from a far more frequent word.

1. Every word is filed once for each short stretch of its letters, under the letters around that stretch. Words that
   differ by one letter share such a key. A key leaves two letters open, so it holds few words, however large the corpus.
2. Words of many keys form one block with a bit-sliced index: for each position and letter, one bit per word of the block.
   A search goes through the letters of a word and keeps sets of words as bits: those equal so far, those with one letter
   replaced, and those with one letter more, whose positions are shifted by one. Each step is a few operations on whole
   bit rows, for all words of the block at once.
3. A word's form is its most frequent neighbour, if that is frequent enough. Following forms leads to the root.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clusterlab.llm.texts import ids_and_text, slices, utf8
from clusterlab.session import cut_lineage

#: Runs of Latin letters, accents included, in a text whose ASCII letters are lower-case.
_RUN = re.compile("[a-zÀ-ÿ]+")

#: Distinct words that a task counts before it passes the counts on.
HELD_WORDS = 200_000

#: Words in the index of one block, and letters of its longest word times words.
BLOCK_WORDS, BLOCK_LETTERS = 1024, 1 << 16

#: Words searched together, and the most stretches a word is cut into.
SEARCHED, MOST_STRETCHES = 1024, 16


def count_words(docs: DataFrame, min_length: int, min_count: int) -> DataFrame:
    """``word, n``: words of at least ``min_length`` letters that occur ``min_count`` times or more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()

        def found() -> pa.RecordBatch:
            counts = [(w, n) for w, n in held.items() if len(w) >= min_length]
            return pa.RecordBatch.from_arrays([pa.array([w for w, _ in counts], pa.string()), pa.array([n for _, n in counts], pa.int64())], names=["word", "n"])

        for batch in slices(batches):
            for text in utf8(batch):
                held.update(_RUN.findall(text.lower().decode()))
            if len(held) > HELD_WORDS:
                yield found()
                held.clear()
        yield found()

    return ids_and_text(docs).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def neighbour_keys(word: Column) -> Column:
    """Keys of a word. Two words one letter apart share one: either both as the longer, or one as the shorter of the two."""

    def keys(longer: Column, missing: int) -> Column:
        size = F.greatest(F.lit(2), F.ceil(longer / MOST_STRETCHES)).cast("int")
        starts = F.sequence(F.lit(0), longer - 1, size)
        return F.transform(starts, lambda at: F.xxhash64(longer, at, F.substring(word, F.lit(1), at), F.substring(word, at + size + 1 - missing, longer)))

    return F.array_distinct(F.concat(keys(F.length(word), 0), keys(F.length(word) + 1, 1)))


def one_letter_apart(vocabulary: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of words (by number, in both orders) that differ by one letter inserted, deleted or replaced."""
    sizes = np.array([len(w) for w in vocabulary])
    order = np.argsort(-sizes, kind="stable")
    sizes = sizes[order]
    text = np.frombuffer("".join(vocabulary[k] for k in order).encode("utf-32-le"), dtype=np.uint32)
    letters, letter = np.unique(text, return_inverse=True)
    n, longest = len(vocabulary), int(sizes[0])
    begins = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(n), sizes)
    place = np.arange(len(text)) - begins[owner]
    used, row = np.unique(place * len(letters) + letter, return_inverse=True)
    width = -(-n // 64)
    bits = np.zeros((len(used) + 1, 64 * width), dtype=bool)
    bits[row, owner] = True
    index = np.packbits(bits, axis=1, bitorder="little").view(np.uint64)
    rows = np.full((longest + 2) * len(letters), len(used))  # the last row is empty: no word has that letter there
    rows[used] = np.arange(len(used))

    def words_of(size: int) -> np.ndarray:
        return np.packbits(np.pad(sizes == size, (0, 64 * width - n)), bitorder="little").view(np.uint64)

    of_size = {int(s): (words_of(s), words_of(s + 1)) for s in np.unique(sizes)}
    lefts, rights = [], []
    for first in range(0, n, SEARCHED):
        asking = sizes[first : first + SEARCHED]
        equal = np.full((len(asking), width), ~np.uint64(0))
        replaced, longer = np.zeros_like(equal), np.zeros_like(equal)
        for at in range(int(asking[0])):
            open_ = int(np.searchsorted(-asking, -at, side="left"))  # words come longest first
            own = letter[begins[first : first + open_] + at]
            here, after = index[rows[at * len(letters) + own]], index[rows[(at + 1) * len(letters) + own]]
            replaced[:open_] = (replaced[:open_] & here) | (equal[:open_] & ~here)
            longer[:open_] = (longer[:open_] | equal[:open_]) & after
            equal[:open_] &= here
        same, more = (np.stack([of_size[int(s)][k] for s in asking]) for k in (0, 1))
        for found, mirrored in ((replaced & same, False), ((longer | equal) & more, True)):
            asks, word = np.nonzero(found)
            one = np.unpackbits(found[asks, word][:, None].view(np.uint8), axis=1, bitorder="little")
            which, bit = np.nonzero(one)
            a, b = order[first + asks[which]], order[word[which] * 64 + bit]
            lefts += [a, b] if mirrored else [a]
            rights += [b, a] if mirrored else [b]
    return np.concatenate(lefts), np.concatenate(rights)


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read the words of one key a row, gather them into blocks and pass on the pairs found in each."""

    def pairs(block: dict[str, int]) -> pa.RecordBatch:
        words, counts = pa.array(list(block), pa.string()), pa.array(list(block.values()), pa.int64())
        left, right = (pa.array(x) for x in one_letter_apart(list(block)))
        return pa.RecordBatch.from_arrays([words.take(left), counts.take(left), words.take(right), counts.take(right)], names=["word", "n", "near", "near_n"])

    block: dict[str, int] = {}
    longest = 0
    for batch in batches:
        for row in batch.column("words").to_pylist():
            block.update((w["word"], w["n"]) for w in row)
            longest = max(longest, *(len(w["word"]) for w in row))
            if len(block) >= BLOCK_WORDS or len(block) * longest >= BLOCK_LETTERS:
                yield pairs(block)
                block, longest = {}, 0
    if block:
        yield pairs(block)


def group_variants(docs: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """Spelling variants among the frequent words of ``docs``; one row per word.

    A word is a run of Latin letters (A-Z lower-cased) of at least ``min_length`` letters that occurs ``min_count`` times
    or more. Returns ``word``, ``n`` (occurrences), ``n_near`` (words one letter apart), ``form`` (the most frequent of
    these, if it occurs at least ``ratio`` times as often; of equally frequent ones the first in code-point order),
    ``form_n`` and ``root`` (where following forms ends; the word itself if it has none).

    Null and empty texts have no words. Repeated rows count each time. Other columns, ids included, are ignored. An
    empty table gives an empty one.
    """
    if ratio < 2:
        raise ValueError("a form must be at least twice as frequent as its variant")
    words = cut_lineage(count_words(docs, min_length, min_count))
    keyed = words.select(F.explode(neighbour_keys(F.col("word"))).alias("key"), F.struct("word", "n").alias("word"))
    shared = keyed.groupBy("key").agg(F.collect_list("word").alias("words")).where(F.size("words") > 1).select("words")
    near = shared.mapInArrow(_neighbours, "word string, n long, near string, near_n long").distinct()
    best = near.groupBy("word", "n").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    frequent = -F.col("best.less") >= ratio * F.col("n")
    best = cut_lineage(best.select("word", "n_near", F.when(frequent, F.col("best.near")).alias("form"), F.when(frequent, -F.col("best.less")).alias("form_n")))
    roots = best.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    # Counts grow by the ratio from form to form, so no chain is longer than a count has such factors. Each join doubles the steps.
    for _ in range(math.ceil(math.log2(63 / math.log2(ratio)))):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = cut_lineage(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return words.join(best, "word", "left").join(roots, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form", "form_n", F.coalesce("root", "word").alias("root")
    )
