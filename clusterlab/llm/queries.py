"""Jobs over a folder of tables: each takes ``(spark, base_dir)`` and returns a DataFrame.

``documents`` has doc_id, text, lang, source and n_chars; ``labels`` has doc_id, quality and toxic; ``benchmark`` has
item_id and text. Tokenizer files come from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterlab.llm import decontamination, license_scan, line_dedup, packing, quality_classifier, quality_rules, secret_scan, simhash, substring_dedup, suffix_dedup, token_counts


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def line_dedup_digest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines that each document loses to an earlier one, and a digest of what stays."""
    kept = line_dedup.drop_repeated_lines(_table(spark, base_dir, "documents"))
    return kept.select(F.col("row.doc_id").alias("doc_id"), "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def license_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """License phrases and notices in each document."""
    return license_scan.scan_licenses(_table(spark, base_dir, "documents"))


def token_lengths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count of each document, and whether it exceeds 2,048."""
    return token_counts.count_tokens(_table(spark, base_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of each document. A fifth of the labels (by a hash of the id) is held out of training."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    documents, labels = _table(spark, base_dir, "documents"), _table(spark, base_dir, "labels")
    model = quality_classifier.train(documents, labels.where(~held_out))
    return quality_classifier.score_quality(documents, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in each document: counts of the base kinds, a digest of their places, and all places."""
    found = secret_scan.scan_secrets(_table(spark, base_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes that each document loses to 50-byte strings of earlier ones, and a digest of what stays."""
    found = suffix_dedup.remove_repeated_passages(_table(spark, base_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["stop"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of each document and whether the quality rules keep it."""
    return quality_rules.judge_quality(_table(spark, base_dir, "documents"), _table(spark, base_dir, "labels"))


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of each document that stand in verbatim passages of benchmark items."""
    found = decontamination.find_test_passages(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated", "longest_hit",
    )


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document cut into pieces of at most 2,048 tokens and packed into sequences of that length."""
    return packing.pack_pieces(packing.token_pieces(_table(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.json")))


def simhash_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the group of near duplicates it belongs to."""
    return simhash.near_duplicate_groups(_table(spark, base_dir, "documents"))


def repeated_word_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that each document loses to passages of 35 words that also stand elsewhere, and a digest of what stays."""
    found = substring_dedup.remove_repeated_passages(_table(spark, base_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["stop"] - s["start"])
    return found.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
