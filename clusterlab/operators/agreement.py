"""How well the stored runs of a study agree with each other, for choosing a clustering without true classes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clusterlab.operators.metrics import RUN, adjusted_rand
from clusterlab.session import cut_lineage


def run_pairs_table(assign: DataFrame) -> DataFrame:
    """Rows that two runs of a study put in a pair of clusters: ``study, run_key (first, second), label, cluster, n``.

    The runs of a row meet in one array, which is as long as the study has runs. Each pair of them is counted before
    anything is shuffled, so the shuffle grows with pairs of clusters, not with rows.
    """
    rows = assign.groupBy("study", "row_id").agg(F.sort_array(F.collect_list(F.struct("run_key", "cluster"))).alias("runs"))
    first = rows.select("study", "runs", F.posexplode("runs").alias("at", "first"))
    pairs = first.select("study", "first", F.explode(F.slice("runs", F.col("at") + 2, F.size("runs"))).alias("second"))
    key = F.struct(F.col("first.run_key").alias("first"), F.col("second.run_key").alias("second")).alias("run_key")
    return pairs.groupBy("study", key, F.col("second.cluster").alias("label"), F.col("first.cluster").alias("cluster")).agg(F.count("*").alias("n"))


def run_agreement(assign: DataFrame) -> DataFrame:
    """Mean adjusted Rand index of each run with the other runs of its study, its closest run, and its rank.

    ``assign`` has one row per study, run and row. Runs with fewer than two clusters are left out, noise not counted;
    in all others noise is one more cluster. Two runs are compared on the rows that both label, if there are two or
    more. A run that can't be compared has ``n_compared`` 0 and nulls.
    """
    clusters = F.count_distinct(F.when(F.col("cluster") != -1, F.col("cluster")))
    runs = assign.groupBy(*RUN).agg(clusters.alias("clusters")).where("clusters >= 2").drop("clusters")
    runs = cut_lineage(runs)
    table = cut_lineage(run_pairs_table(assign.join(runs, RUN, "left_semi")))
    compared = table.groupBy(*RUN).agg(F.sum("n").alias("n")).where("n >= 2").drop("n")
    scores = adjusted_rand(table, compared)
    sides = F.explode(F.array(
        F.struct(F.col("run_key.first").alias("run"), F.col("run_key.second").alias("other")),
        F.struct(F.col("run_key.second").alias("run"), F.col("run_key.first").alias("other")),
    )).alias("side")
    each = scores.select("study", "ari", sides).select("study", F.col("side.run").alias("run_key"), "side.other", "ari")
    closest = F.min(F.struct((-F.round("ari", 9)).alias("order"), F.col("other"), F.col("ari")))
    means = each.groupBy(*RUN).agg(F.count("*").alias("n_compared"), F.avg("ari").alias("mean_agreement"), closest.alias("closest"))
    rank = F.rank().over(Window.partitionBy("study").orderBy(F.round("mean_agreement", 9).desc_nulls_last()))
    return runs.join(means, RUN, "left").select(
        *RUN, F.coalesce("n_compared", F.lit(0).cast("long")).alias("n_compared"), "mean_agreement",
        F.col("closest.other").alias("closest_run"), F.col("closest.ari").alias("closest_agreement"),
        F.when(F.col("mean_agreement").isNotNull(), rank).alias("rank"),
    )
