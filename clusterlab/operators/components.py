"""Connected components of an edge table, by min-label propagation with pointer jumping.

Each round every vertex takes the least label among itself and its neighbours, then jumps to the
label of its label. Labels converge to the smallest vertex id of each component in a number of
rounds that grows with the logarithm of the component diameter. Every round is checkpointed so
that the plan stays short and a lost executor only repeats the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterlab.session import cut_lineage


def connected_components(vertices: DataFrame, edges: DataFrame, key_cols: list[str]) -> DataFrame:
    """Label every vertex with the smallest id of its component.

    ``vertices``: ``key_cols + [id]``; ``edges``: ``key_cols + [src, dst]`` (undirected). Components
    never cross keys. Returns ``key_cols + [id, comp]``.
    """
    both = edges.select(*key_cols, "src", "dst").union(edges.select(*key_cols, F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = cut_lineage(both.distinct())
    labels = cut_lineage(vertices.select(*key_cols, "id", F.col("id").alias("comp")).distinct())
    while True:  # labels only fall, so every round but the last makes progress
        nbr = both.join(labels.withColumnRenamed("id", "dst").withColumnRenamed("comp", "c"), [*key_cols, "dst"])
        best = nbr.groupBy(*key_cols, F.col("src").alias("id")).agg(F.min("c").alias("m"))
        step = labels.join(best, [*key_cols, "id"], "left").select(
            *key_cols, "id", F.least("comp", F.coalesce("m", "comp")).alias("comp")
        )
        hop = step.alias("x").join(
            step.select(*key_cols, F.col("id").alias("comp"), F.col("comp").alias("c2")),
            [*key_cols, "comp"],
            "left",
        )
        jumped = hop.select(*key_cols, "id", F.least("comp", F.coalesce("c2", "comp")).alias("comp"))
        jumped = cut_lineage(jumped)
        changed = jumped.join(labels.withColumnRenamed("comp", "old"), [*key_cols, "id"]).where(
            F.col("comp") != F.col("old")
        ).limit(1).count()
        labels = jumped
        if changed == 0:
            return labels
