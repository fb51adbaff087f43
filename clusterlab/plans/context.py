"""Lazily derived tables of one input folder, shared by the jobs of a single call.

Each property is a DataFrame built on first use (plans stay lazy); the few driver-side scalars
(dictionary width, kept columns) are computed once per context.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterlab.operators import matrix as mx
from clusterlab.operators import preprocess as pp
from clusterlab.operators import vectors as vx
from clusterlab.operators.metrics import distinct_assignments
from clusterlab.operators.runs import load_run_metrics
from clusterlab.session import cut_lineage, measure_before_broadcast
from clusterlab.sources import tables


class Inputs:
    """The raw tables of ``base_dir`` and what the jobs derive from them."""

    def __init__(self, spark: SparkSession, base_dir: str):
        measure_before_broadcast(spark)
        self.spark = spark
        self.base_dir = base_dir

    # raw inputs
    @cached_property
    def entries(self) -> DataFrame:
        return tables.term_entries(self.spark, self.base_dir)

    @cached_property
    def title_labels(self) -> DataFrame:
        return tables.title_labels(self.spark, self.base_dir)

    @cached_property
    def feature_terms(self) -> DataFrame:
        return tables.feature_terms(self.spark, self.base_dir)

    @cached_property
    def reduced_vectors(self) -> DataFrame:
        return tables.reduced_vectors(self.spark, self.base_dir)

    @cached_property
    def sweep_runs(self) -> DataFrame:
        return tables.sweep_runs(self.spark, self.base_dir)

    @cached_property
    def cluster_assignments(self) -> DataFrame:
        return tables.cluster_assignments(self.spark, self.base_dir)

    # the term matrix
    @cached_property
    def width(self) -> int:
        return mx.matrix_width(self.feature_terms)

    @cached_property
    def current(self) -> DataFrame:
        return mx.current_labels(self.title_labels)

    @cached_property
    def cells(self) -> DataFrame:
        return mx.cells(self.entries, self.width)

    @cached_property
    def row_ids(self) -> DataFrame:
        return mx.row_ids(self.entries, self.title_labels)

    @cached_property
    def row_labels(self) -> DataFrame:
        """``(row_id, label)`` of every matrix row."""
        return pp.matrix_labels(self.row_ids, self.current)

    @cached_property
    def matrix(self) -> DataFrame:
        return mx.load_term_matrix(self.entries, self.title_labels, self.width)

    @cached_property
    def n_rows(self) -> int:
        return int(self.row_ids.count())

    @cached_property
    def scales(self) -> DataFrame:
        """The fitted scaler, stored: it takes all entries to find, and jobs use it several times."""
        return cut_lineage(pp.column_scales(self.cells))

    @cached_property
    def n_kept(self) -> int:
        return int(self.scales.count())

    @cached_property
    def scaled(self) -> DataFrame:
        """The scaled matrix over kept columns, every row."""
        return pp.scale_term_matrix(self.cells, self.row_labels, self.scales, self.width, self.n_kept)

    @cached_property
    def scaled_cells(self) -> DataFrame:
        return pp.scaled_cells(self.cells, self.scales, self.width)

    def scaled_rows_of(self, ids: DataFrame) -> DataFrame:
        """Scaled rows ``(row_id, indices, values)`` of the matrix rows in ``ids`` (all-zero rows kept).

        Only the cells of the requested rows are grouped; the scales still come from every row.
        """
        wanted = ids.select("row_id").distinct().join(self.row_ids, "row_id", "left_semi")
        sub = self.scaled_cells.join(wanted, "row_id", "left_semi")
        rows = pp.rows_from_cells(sub, self.n_kept)
        return wanted.join(rows.drop("size"), "row_id", "left").select(
            "row_id",
            F.coalesce("indices", F.array().cast("array<int>")).alias("indices"),
            F.coalesce("values", F.array().cast("array<double>")).alias("values"),
        )

    # studies
    @cached_property
    def vector_status(self) -> DataFrame:
        return vx.validate_reduced_vectors(self.reduced_vectors)

    @cached_property
    def valid(self) -> DataFrame:
        return vx.valid_vectors(self.reduced_vectors)

    @cached_property
    def study_rows(self) -> DataFrame:
        """Distinct (study, row_id) of every stored vector, valid or not."""
        return self.reduced_vectors.select("study", "row_id").distinct()

    @cached_property
    def runs(self) -> DataFrame:
        return load_run_metrics(self.sweep_runs)

    @cached_property
    def assignments(self) -> DataFrame:
        return distinct_assignments(self.cluster_assignments)

    @cached_property
    def stored_runs(self) -> DataFrame:
        """Every (study, run_key) with a label file."""
        return self.assignments.select("study", "run_key").distinct()
