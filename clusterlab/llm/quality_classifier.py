"""Score text quality with a factorisation machine.

A document's features are its hashed words, the ranges its structure statistics fall into, and the range of its
recorded length. The model adds, to one weight per feature, the products of all feature pairs through low-rank
factors. The sum over pairs is half of (sum of factors) squared less the sum of their squares, so a score takes
time linear in the features.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterlab.llm.texts import ids_and_text, slices, utf8, words

WORD_BUCKETS = 1 << 14
BINS = 16
_SYMBOLS, _CAPITALS, _DIGITS = b"#*$%&|<>!@~^=+{}[]\\/_", bytes(range(65, 91)), bytes(range(48, 58))
_STATISTICS = 8
WIDTH = WORD_BUCKETS + _STATISTICS * BINS
_SHARES = np.array([0.001, 0.003, 0.01, 0.02, 0.04, 0.07, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.65, 0.8, 0.95])


def _without(text: bytes, chars: bytes) -> int:
    return len(text) - len(text.translate(None, chars))


def _statistics(text: bytes, found: list[bytes], n_chars: int | None) -> list[int]:
    """The bin of each structure statistic."""
    size, n = max(1, len(text)), max(1, len(found))
    lines = text.split(b"\n")
    shares = [_without(text, _SYMBOLS) / size, _without(text, _CAPITALS) / size, _without(text, _DIGITS) / size, len(set(found)) / n, 1 - len(set(lines)) / len(lines)]
    sizes = [len(found), round(3 * sum(map(len, found)) / n), len(text) if n_chars is None else max(0, n_chars)]
    return [*np.searchsorted(_SHARES, shares).tolist(), *(min(BINS - 1, s.bit_length()) for s in sizes)]


def features(texts: list[bytes], n_chars: list[int | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers and values of all texts in a row, and where each text begins."""
    found = [words(text) for text in texts]
    sizes = np.array([len(f) for f in found])
    hashed = np.fromiter((zlib.crc32(w) & (WORD_BUCKETS - 1) for f in found for w in f), np.int64, int(sizes.sum()))
    keys, counts = np.unique(np.repeat(np.arange(len(texts)), sizes) * WIDTH + hashed, return_counts=True)
    values = np.log1p(counts)
    norms = np.sqrt(np.bincount(keys // WIDTH, values**2, minlength=len(texts)))
    values = values / norms[keys // WIDTH]
    bins = np.array([_statistics(t, f, n) for t, f, n in zip(texts, found, n_chars, strict=True)], dtype=np.int64).reshape(-1, _STATISTICS)
    of_bins = np.arange(len(texts))[:, None] * WIDTH + WORD_BUCKETS + np.arange(_STATISTICS) * BINS + bins
    keys = np.concatenate([keys, of_bins.ravel()])
    values = np.concatenate([values, np.full(of_bins.size, 0.5)])
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    return keys % WIDTH, values[order].astype(np.float32), np.searchsorted(keys, np.arange(len(texts) + 1) * WIDTH)


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def parts(self, index: np.ndarray, value: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Logits of the texts and the sums of their factors. Every text has features, so no part is empty."""
        scaled = self.factors[index] * value[:, None]
        sums = np.add.reduceat(scaled, begins[:-1], axis=0)
        squares = np.add.reduceat(scaled**2, begins[:-1], axis=0)
        linear = np.add.reduceat(self.weights[index] * value, begins[:-1])
        return self.bias + linear + 0.5 * (sums**2 - squares).sum(axis=1), sums

    def score(self, index: np.ndarray, value: np.ndarray, begins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.parts(index, value, begins)[0].astype(np.float64), -30, 30)))


def fit(index: np.ndarray, value: np.ndarray, begins: np.ndarray, labels: np.ndarray, rank: int = 4, epochs: int = 12, batch: int = 128, rate: float = 0.02, decay: float = 1e-4) -> FactorisationMachine:
    """Fit by logistic loss with Adam; the same rows give the same model."""
    random = np.random.default_rng(7)
    share = np.clip(labels.mean(), 0.01, 0.99)
    model = FactorisationMachine(float(np.log(share / (1 - share))), np.zeros(WIDTH, np.float32), random.normal(0, 0.01, (WIDTH, rank)).astype(np.float32))
    mean, square, step = np.zeros((WIDTH, rank + 1)), np.zeros((WIDTH, rank + 1)), 0
    for _ in range(epochs):
        for rows in np.array_split(random.permutation(len(labels)), max(1, len(labels) // batch)):
            sizes = begins[rows + 1] - begins[rows]
            ends = np.cumsum(sizes)
            take = np.repeat(begins[rows] - (ends - sizes), sizes) + np.arange(ends[-1])
            i, x, cuts = index[take], value[take], np.concatenate([[0], ends])
            logits, sums = model.parts(i, x, cuts)
            error = np.repeat((1 / (1 + np.exp(-np.clip(logits, -30, 30))) - labels[rows]) / len(rows), sizes)
            by_factor = error[:, None] * x[:, None] * (np.repeat(sums, sizes, axis=0) - model.factors[i] * x[:, None])
            slopes = np.stack([np.bincount(i, g, minlength=WIDTH) for g in (error * x, *by_factor.T)], axis=1)
            slopes += decay * np.column_stack([model.weights, model.factors])
            step += 1
            mean = 0.9 * mean + 0.1 * slopes
            square = 0.999 * square + 0.001 * slopes**2
            move = rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
            model.weights -= move[:, 0].astype(np.float32)
            model.factors -= move[:, 1:].astype(np.float32)
            model.bias -= rate * float(error[cuts[:-1]].sum())
    return model


def _with_length(docs: DataFrame) -> DataFrame:
    known = F.col("n_chars").cast("long") if "n_chars" in docs.columns else F.lit(None).cast("long")
    ids_and_text(docs)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), known.alias("n_chars"))


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = 6000) -> FactorisationMachine:
    """Fit a model to at most ``sample_rows`` labelled documents, chosen by a hash of their ids.

    ``labels`` has ``doc_id`` and ``quality`` (1: good). The driver receives the features of this sample only.
    """
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality"))
    chosen = known.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    rows = _with_length(docs).join(F.broadcast(chosen), "doc_id")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            index, value, begins = features(utf8(batch), batch.column("n_chars").to_pylist())
            cuts = pa.array(begins, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("quality"), pa.ListArray.from_arrays(cuts, pa.array(index, pa.int32())), pa.ListArray.from_arrays(cuts, pa.array(value, pa.float32()))],
                names=["doc_id", "quality", "index", "value"],
            )

    table = rows.mapInArrow(extract, "doc_id long, quality int, index array<int>, value array<float>").toArrow().sort_by("doc_id")
    if not table.num_rows:
        return FactorisationMachine(0.0, np.zeros(WIDTH, np.float32), np.zeros((WIDTH, 1), np.float32))
    index, value = (pc.list_flatten(table[c]).to_numpy() for c in ("index", "value"))
    begins = np.concatenate([[0], np.cumsum(pc.list_value_length(table["index"]).to_numpy())])
    return fit(index.astype(np.int64), value, begins, (table["quality"].to_numpy() == 1).astype(np.float32))


def score_quality(docs: DataFrame, model: FactorisationMachine, least: float = 0.3) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher: better) and ``predicted`` (1 from ``least`` on) of every row of ``docs``.

    Null and empty texts are scored by their statistics alone. Repeated rows get equal scores. Of the other columns
    only ``n_chars`` is read, where there is one; a null counts as the length of the text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            score = model.score(*features(utf8(batch), batch.column("n_chars").to_pylist()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score), pa.array((score >= least).astype(np.int32))], names=["doc_id", "score", "predicted"])

    return _with_length(docs).mapInArrow(run, "doc_id long, score double, predicted int")
