"""Column expressions for labels, run identifiers and chart captions."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The five algorithms and four representations a sweep can name in a run key.
ALGORITHMS = ("minibatch_kmeans", "agglomerative", "gmm", "dbscan", "birch")
REPRESENTATIONS = ("svd_100", "svd_50", "svd_20", "full_sparse")
K_ALGORITHMS = ("minibatch_kmeans", "agglomerative", "gmm", "birch")

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"

RUN_KEY_PATTERN = r"^(" + "|".join(ALGORITHMS) + r")_(" + "|".join(REPRESENTATIONS) + r")(_|$)"


def normalize_label(col: Column | str) -> Column:
    """Trim surrounding white space and lower-case ASCII letters; an empty result is NULL."""
    c = F.col(col) if isinstance(col, str) else col
    trimmed = F.regexp_replace(c, r"^\s+|\s+$", "")
    lowered = F.translate(trimmed, _UPPER, _LOWER)
    return F.when(lowered == "", F.lit(None).cast("string")).otherwise(lowered)


def run_key_algorithm(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(F.regexp_extract(c, RUN_KEY_PATTERN, 1), F.lit(""))


def run_key_representation(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(F.regexp_extract(c, RUN_KEY_PATTERN, 2), F.lit(""))


def _int_text(c: Column) -> Column:
    return c.cast("long").cast("string")


def run_id(
    algorithm: Column,
    representation: Column,
    n_clusters: Column,
    random_state: Column,
    eps: Column,
    min_samples: Column,
    metric: Column,
) -> Column:
    """``{algorithm}_{representation}_`` then the passed parameters as ``name-value`` joined by ``_``.

    Parameters are taken in the order n_clusters, random_state, eps, min_samples, metric; NULL
    ones are skipped; integers print without decimals and eps as its shortest decimal (``1.0``).
    ``concat_ws`` skips NULL terms, which is exactly the rule for parameters not passed.
    """
    return F.concat_ws(
        "_",
        algorithm,
        representation,
        F.concat(F.lit("n_clusters-"), _int_text(n_clusters)),
        F.concat(F.lit("random_state-"), _int_text(random_state)),
        F.concat(F.lit("eps-"), eps.cast("double").cast("string")),
        F.concat(F.lit("min_samples-"), _int_text(min_samples)),
        F.concat(F.lit("metric-"), metric),
    )


def model_label(algorithm: Column, representation: Column) -> Column:
    """Two-line chart label: algorithm, a newline, representation."""
    return F.concat_ws("\n", algorithm, representation)


@F.pandas_udf(T.StringType())
def _fixed4(values: pd.Series) -> pd.Series:
    # Correctly rounded fixed notation of the exact binary value, as printf-style '%.4f' does.
    return values.map(lambda v: "nan" if pd.isna(v) else f"{v:.4f}")


def caption(algorithm: Column, representation: Column, ari: Column, n_clusters: Column, n_noise: Column) -> Column:
    """``{algorithm} on {representation} | ARI=0.1234 | clusters=3 | noise=41``; absent counts are left out."""
    return F.concat_ws(
        " | ",
        F.concat(algorithm, F.lit(" on "), representation),
        F.concat(F.lit("ARI="), _fixed4(ari)),
        F.concat(F.lit("clusters="), n_clusters.cast("string")),
        F.concat(F.lit("noise="), n_noise.cast("string")),
    )


def series_name(cluster: Column) -> Column:
    """Legend text of a cluster: ``noise (-1)`` for noise, else the number."""
    return F.when(cluster == -1, F.lit("noise (-1)")).otherwise(cluster.cast("string"))


def nan_to_null(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)
