"""Whiten embeddings: centre them, turn them onto their principal axes and scale each axis to variance one.

1. Each task sums its vectors, and Spark adds up the sums. Entries are whole numbers (quantised embeddings), so the sums
   are exact.
2. Each task multiplies its centred vectors, and Spark adds up the products. Only the covariance, which is as large as
   the vectors are wide, comes to the Spark driver.
3. The covariance's eigenvectors are computed in single precision. Matrix products in double precision then correct all
   of them together (Ogita and Aishima, 2018), each round doubling the number of right digits. Eigenvalues that lie too
   close for that are told apart by a small eigenproblem of their own, taken inside the space they share.
4. Tasks project their vectors on the scaled axes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterlab.session import ship_package

#: Axes with less than this share of the largest eigenvalue hold rounding errors only; they are left out.
LEAST_SHARE = 1e-11

ROUNDS = 20

_WHITENED = "id {id}, n long, deviation long, whitened array<double>, explained array<double>, identity_error double"


def refine_eigenvectors(a: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors of a symmetric matrix, from approximate eigenvectors in the columns of ``x``.

    Values fall; vectors have length one.
    """
    x, norm = x.astype(np.float64), np.linalg.norm(a)
    last = np.inf
    for _ in range(ROUNDS):
        gram = np.eye(len(a)) - x.T @ x
        turned = x.T @ a @ x
        values = np.diag(turned) / (1 - np.diag(gram))
        blur = 2 * (np.linalg.norm(turned - np.diag(values), 2) + norm * np.linalg.norm(gram, 2))
        apart = values - values[:, None]
        close = np.abs(apart) <= blur
        fix = np.where(close, gram / 2, (turned + values * gram) / np.where(close, 1, apart))
        x = x + x @ fix
        x = _part_clusters(a, x, values, blur)
        size = np.abs(fix).max()
        if size <= 1e-15 or (size >= last and size < 1e-10):
            break
        last = size
    x = x @ (1.5 * np.eye(len(a)) - 0.5 * x.T @ x)  # small gaps blow up rounding errors; right angles come back here
    values = np.einsum("ij,ij->j", x, a @ x) / np.einsum("ij,ij->j", x, x)
    order = np.argsort(-values, kind="stable")
    return values[order], (x / np.linalg.norm(x, axis=0))[:, order]


def _part_clusters(a: np.ndarray, x: np.ndarray, values: np.ndarray, blur: float) -> np.ndarray:
    """Solve each run of eigenvalues closer than ``blur`` by itself, shifted by its mean so that small gaps keep their digits."""
    order = np.argsort(values)
    cuts = np.flatnonzero(np.diff(values[order]) > blur) + 1
    for cluster in np.split(order, cuts):
        if len(cluster) > 1:
            basis, _ = np.linalg.qr(x[:, cluster])
            inner = basis.T @ (a @ basis - values[cluster].mean() * basis)
            x[:, cluster] = basis @ np.linalg.eigh((inner + inner.T) / 2)[1]
    return x


def _matrix(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return pc.list_flatten(batch.column("vector")).to_numpy(zero_copy_only=False).reshape(-1, width).astype(np.int64)


def _sums(vectors: DataFrame, width: int) -> tuple[int, list[int]]:
    """Number of vectors and sum of every dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, np.zeros(width, np.int64)
        for batch in batches:
            n, total = n + batch.num_rows, total + _matrix(batch, width).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(range(width), pa.int32()), pa.array(total), pa.array([n] * width, pa.int64())], names=["i", "total", "n"])

    rows = vectors.mapInArrow(add, "i int, total long, n long").groupBy("i").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).orderBy("i").collect()
    return rows[0].n, [r.total for r in rows]


def _covariance(vectors: DataFrame, n: int, size: int, centred: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """Mean of the products of all ``size`` columns that ``centred`` makes of a batch."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((size, size))
        for batch in batches:
            x = centred(batch)
            products += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(list(products))], names=["i", "products"])

    rows = vectors.mapInArrow(add, "i int, products array<double>").groupBy("i").agg(vector_to_array(Summarizer.sum(array_to_vector("products"))).alias("products"))
    return np.array([r.products for r in rows.orderBy("i").collect()]) / n


def _squares(x: np.ndarray) -> list[int | None]:
    """Exact sum of squares of each row; null where it exceeds 64 bits."""
    if float(np.abs(x).max(initial=0)) ** 2 * x.shape[1] < 2**62:
        return np.einsum("ij,ij->i", x, x).tolist()
    sums = (sum(v * v for v in row) for row in x.tolist())
    return [s if s < 2**63 else None for s in sums]


def whiten(embeddings: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", components: int = 32) -> DataFrame:
    """Whitened form of every vector of whole numbers, on up to ``components`` principal axes.

    Returns the id column and, for each vector:

    - ``n``: the number of vectors
    - ``deviation``: the exact squared distance of ``n`` times the vector to the sum of all vectors; null above 64 bits
    - ``whitened``: its place on each axis, largest variance first. An axis may point either way, alike for all rows
    - ``explained``: each axis's share of the total variance
    - ``identity_error``: the largest entry of the whitened vectors' covariance minus the identity, measured on all of them

    Null vectors and those with null, infinite or NaN entries are left out, as are those of another length than most
    (of two equally common lengths, the longer counts). Digits after the point are cut off. Axes without variance are
    left out, so equal vectors have none. Repeated rows and ids, and null ids, are rows like others. An empty table
    gives an empty one.
    """
    ship_package(embeddings.sparkSession)
    source = embeddings.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda v: v.isNotNull() & (F.abs(v) < F.lit(float("inf"))))
    source = source.where(F.col("vector").isNotNull() & finite & (F.size("vector") > 0))
    schema = _WHITENED.format(id=source.schema["id"].dataType.simpleString())
    lengths = source.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if lengths is None:
        return embeddings.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_column)
    width = lengths.width
    source = source.where(F.size("vector") == width)
    n, total = _sums(source, width)
    total = np.array(total, dtype=np.int64)

    def centred(batch: pa.RecordBatch) -> np.ndarray:
        return (n * _matrix(batch, width) - total) / n

    covariance = _covariance(source, n, width, centred)
    values, vectors = refine_eigenvectors(covariance, np.linalg.eigh(covariance.astype(np.float32))[1])
    kept = int((values[:components] > LEAST_SHARE * values[0]).sum()) if values[0] > 0 else 0
    axes = vectors[:, :kept] / np.sqrt(values[:kept])
    explained = (values[:kept] / np.trace(covariance)).tolist() if kept else []
    error = float(np.abs(_covariance(source, n, kept, lambda batch: centred(batch) @ axes) - np.eye(kept)).max()) if kept else None

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scaled = n * _matrix(batch, width) - total
            size = batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"), pa.array([n] * size, pa.int64()), pa.array(_squares(scaled), pa.int64()),
                    pa.array(list(scaled / n @ axes), pa.list_(pa.float64())), pa.array([explained] * size, pa.list_(pa.float64())),
                    pa.array([error] * size, pa.float64()),
                ],
                names=["id", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return source.mapInArrow(project, schema).withColumnRenamed("id", id_column)
