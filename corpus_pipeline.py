"""Turn a documents table into packed training sequences.

The stages run one after the other; each reads what its predecessor wrote. All but the last keep the columns of
``documents`` (doc_id, text, lang, source, n_chars, and any others).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterlab.llm import decontamination, line_dedup, packing, quality_rules, simhash
from clusterlab.llm.queries import tokenizer_file
from clusterlab.session import fresh_path


def _key() -> Column:
    """An id that tells rows apart which share a ``doc_id`` or have none. Equal rows share it."""
    return F.xxhash64("doc_id", "text")


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumn("doc_id", _key())


def _rows_with(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Rows of ``docs`` whose key is (``left_semi``) or is not (``left_anti``) among the ids of ``keys``."""
    rows = docs.select(_key().alias("key"), F.struct("*").alias("row"))
    return rows.join(keys.select(F.col("doc_id").alias("key")), "key", how).select("row.*")


def reject_low_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    keys = docs.select("doc_id", _key().alias("key")).distinct()
    labels = labels.join(keys, "doc_id").withColumn("doc_id", F.col("key")).drop("key")
    verdicts = quality_rules.judge_quality(_keyed(docs), labels)
    return _rows_with(docs, verdicts.where("kept"), "left_semi")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, without the lines that an earlier one has. ``n_chars`` follows the text."""
    kept = line_dedup.drop_repeated_lines(docs)
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return kept.select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The document with the smallest id of each group; one without an id only where no other has one."""
    groups = simhash.near_duplicate_groups(_keyed(docs)).select(F.col("doc_id").alias("key"), "component_id").distinct()
    ids = docs.select(_key().alias("key"), F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", _key().alias("key")).alias("rank"))
    first = groups.join(ids, "key").groupBy("component_id").agg(F.min("rank")["key"].alias("key"))
    kept = docs.select(_key().alias("key"), F.struct("*").alias("row")).join(first, "key", "left_semi")
    return kept.dropDuplicates(["key"]).select("row.*")


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no, or hardly any, text of benchmark items."""
    found = decontamination.find_test_passages(_keyed(docs), spark.read.parquet(f"{base_dir}/benchmark.parquet"))
    return _rows_with(docs, found.where("contaminated"), "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pieces of documents with their place in sequences of 2,048 tokens."""
    return packing.pack_pieces(packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.json")))


STAGES = [
    ("quality rules", reject_low_quality),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply the stages to ``documents`` and return the last one's rows."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_path(spark, name.replace(" ", "-"))
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
