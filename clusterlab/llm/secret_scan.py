"""Scan texts for secrets, each distinct text and rule version once.

A text is a blob, named by the SHA-256 of its content. The ledger has a row for every blob and the rule versions
it was scanned with, findings or not. A scan takes the blobs and rule versions that the ledger lacks;
findings then go back to every document that holds the blob. Each finding names its rule version, so those of
replaced rules stay in the ledger but are no longer reported. Everything runs in DataFrame expressions.

Positions come from ``split``: the parts between matches and the matches add up to the start of each match.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clusterlab.session import cut_lineage


@dataclass(frozen=True)
class Rule:
    """A pattern whose ``group`` must have at least ``least`` characters; a shorter match is dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = [
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", group=2, least=6),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
]

LEDGER = "blob binary, rules array<string>, spans array<struct<start:long,rule:string,end:long>>"


def blob_of(text: Column) -> Column:
    return F.unhex(F.sha2(F.coalesce(text.cast("string"), F.lit("")), 256))


def scan_new_blobs(versions: DataFrame, ledger: DataFrame | None = None, rules: list[Rule] | None = None) -> DataFrame:
    """Ledger rows for every distinct ``text`` of ``versions`` and every rule version that ``ledger`` lacks.

    ``ledger`` has the columns of ``LEDGER``; append the result to it. A null text is an empty one. A text without
    matches gets a row with no spans.
    """
    rules = RULES if rules is None else rules
    blobs = versions.select(blob_of(F.col("text")).alias("blob"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    blobs = blobs.dropDuplicates(["blob"])
    if ledger is None:
        blobs = blobs.withColumn("seen", F.array().cast("array<string>"))
    else:
        seen = ledger.groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("seen"))
        blobs = blobs.join(seen, "blob", "left").withColumn("seen", F.coalesce("seen", F.array().cast("array<string>")))
    names = F.array(*(F.lit(rule.name) for rule in rules))
    unseen = blobs.withColumn("rules", F.array_except(names, "seen")).where(F.size("rules") > 0)

    def found(rule: Rule) -> Column:
        pattern = F.lit(rule.pattern)
        parts = F.arrays_zip(
            F.split("text", rule.pattern, -1).alias("between"),
            F.regexp_extract_all("text", pattern, F.lit(0)).alias("match"),
            F.regexp_extract_all("text", pattern, F.lit(rule.group)).alias("value"),
        )
        return F.when(
            F.array_contains("rules", rule.name) & F.col("text").rlike(rule.pattern),
            F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.least).alias("least"), parts.alias("parts")),
        )

    hits = F.filter(F.array(*map(found, rules)), lambda hit: hit.isNotNull())
    by_rule = unseen.select("blob", "rules", F.explode_outer(hits).alias("hit"))
    matches = by_rule.select("blob", "rules", "hit.rule", "hit.least", F.posexplode_outer("hit.parts").alias("at", "part"))
    earlier = Window.partitionBy("blob", "rule").orderBy("at")
    end = F.sum(F.length("part.between") + F.length("part.match")).over(earlier)
    placed = matches.withColumn("end", end).withColumn("start", F.col("end") - F.length("part.match"))
    span = F.when(F.length("part.value") >= F.col("least"), F.struct("start", "rule", "end"))
    return placed.groupBy("blob").agg(F.first("rules").alias("rules"), F.sort_array(F.collect_list(span)).alias("spans"))


def findings(versions: DataFrame, ledger: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """``doc_id`` and its ``spans`` (start, rank, kind, end; in code points, by start and rule) for every row of ``versions``.

    Only what the current ``rules`` found counts; ``rank`` is a rule's place among them.
    Repeated rows and texts that many documents share each get the spans of their blob.
    """
    rules = RULES if rules is None else rules
    names, kinds = (F.array(*map(F.lit, values)) for values in ([rule.name for rule in rules], [rule.kind for rule in rules]))

    def current(span: Column) -> Column:
        rank = (F.array_position(names, span["rule"]) - 1).cast("int")
        return F.struct(span["start"].alias("start"), rank.alias("rank"), F.get(kinds, rank).alias("kind"), span["end"].alias("end"))

    spans = F.filter(F.transform("spans", current), lambda span: span["rank"] >= 0)
    known = ledger.select("blob", spans.alias("spans")).where(F.size("spans") > 0)
    known = known.groupBy("blob").agg(F.sort_array(F.array_distinct(F.flatten(F.collect_list("spans")))).alias("spans"))
    paths = versions.select("doc_id", blob_of(F.col("text")).alias("blob"))
    none = F.array().cast("array<struct<start:long,rank:int,kind:string,end:long>>")
    return paths.join(known, "blob", "left").select("doc_id", F.coalesce("spans", none).alias("spans"))


def scan_secrets(docs: DataFrame, ledger: DataFrame | None = None, rules: list[Rule] | None = None) -> DataFrame:
    """Scan what the ledger lacks, and return ``doc_id, spans`` for every row of ``docs``.

    Null and empty texts have no spans; other columns are ignored.
    """
    fresh = cut_lineage(scan_new_blobs(docs, ledger, rules))
    return findings(docs, fresh if ledger is None else ledger.unionByName(fresh), rules)
