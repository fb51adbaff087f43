"""Reject low-quality documents by rules whose cutoffs bound the share of good documents lost.

Each rule measures a text (say, its share of symbols) and rejects it above a cutoff, a multiple of the rule's usual
limit. Labelled documents show how many good ones a multiple would reject. Multiples are tested in a fixed order,
loosest first, up to the first that is not safe: were the true share of false rejections ``risk`` or more, so few among
the labelled ones would have to be unlikely (an exact binomial tail). As the order is fixed, the number of multiples
tried costs nothing. This is done for all rules together, which needs few labels, and for each rule alone with its part
of ``risk``, which helps where one rule meets many good texts. Each stratum takes the way that rejects more.
Everything runs in DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clusterlab.session import cut_lineage

_SPACE = " \t\n\x0b\x0c\r"

#: Shares of a text that the rules look at, from the columns of ``measure``.
RULES = {
    "symbols": "try_divide(n_symbols, word_chars)",
    "repeated_words": "try_divide(n_repeat_words, n_words)",
    "repeated_lines": "try_divide(n_dup_lines, n_lines)",
    "capitals": "try_divide(n_capitals, word_chars)",
}

#: Shares that ordinary prose seldom exceeds.
USUAL = {"symbols": 0.02, "repeated_words": 0.2, "repeated_lines": 0.3, "capitals": 0.1}

#: Multiples of the usual shares that are tried as cutoffs, loosest first.
LEVELS = [40 * 0.75**k for k in range(24)]


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and use it in ``body``."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside runs of three that stand more than once in the text."""

    def covered(hashes: Column) -> Column:
        def starts(pairs: Column) -> Column:
            alike = F.transform(
                pairs,
                lambda pair, i: F.when(
                    (pair["hash"] == F.get(pairs, i - 1)["hash"]) | (pair["hash"] == F.get(pairs, i + 1)["hash"]), pair["at"]
                ),
            )
            return F.filter(alike, lambda at: at.isNotNull())

        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        inside = F.flatten(F.transform(_let(pairs, starts), lambda at: F.array(at, at + 1, at + 2)))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(F.size(F.array_distinct(inside)))

    runs = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    return F.when(F.size(words) < 3, 0).otherwise(_let(runs, covered))


def measure(text: Column) -> Column:
    """Counts of one text, as a struct of longs."""
    text = F.coalesce(text.cast("string"), F.lit(""))

    def counts(whole: Column) -> Column:
        trimmed = F.btrim(whole, F.lit(_SPACE))
        lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
        words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[\\x20\\x09-\\x0D]+"))
        of_words = _let(words, lambda w: F.struct(
            F.size(w).alias("n_words"), F.length(F.array_join(w, "")).alias("word_chars"), _repeated_words(w).alias("n_repeat_words"),
        ))
        of_lines = _let(lines, lambda x: F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")))
        return F.struct(
            of_words.alias("words"), of_lines.alias("lines"),
            F.length(F.regexp_replace(whole, "[^#*$%&|<>]+", "")).alias("n_symbols"),
            F.length(F.regexp_replace(whole, "[^A-Z]+", "")).alias("n_capitals"),
        )

    return _let(text, counts)


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``stratum`` (the language, if any) and the counts of every row."""
    stratum = F.coalesce(F.col("lang").cast("string"), F.lit("")) if "lang" in docs.columns else F.lit("")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), stratum.alias("stratum"), measure(F.col("text")).alias("m"))
    return rows.select(
        "doc_id", "stratum",
        *(F.col(f"m.{a}").cast("long").alias(a.split(".")[-1]) for a in (
            "words.n_words", "words.word_chars", "n_symbols", "lines.n_dup_lines", "words.n_repeat_words", "lines.n_lines", "n_capitals"
        )),
    )


def _chance(misses: Column, trials: Column, risk: float) -> Column:
    """P(at most ``misses`` of ``trials``) when each has the chance ``risk``; 1 if they exceed the mean."""
    start = F.struct((trials * F.log1p(F.lit(-risk))).alias("log"), F.exp(trials * F.log1p(F.lit(-risk))).alias("total"))

    def step(sum_so_far: Column, i: Column) -> Column:
        log = sum_so_far["log"] + F.log((trials - i + 1) / i) + F.log(F.lit(risk / (1 - risk)))
        return F.struct(log.alias("log"), (sum_so_far["total"] + F.exp(log)).alias("total"))

    terms = F.when(misses > 0, F.sequence(F.lit(1).cast("long"), misses)).otherwise(F.array().cast("array<bigint>"))
    return F.when(misses > trials * risk, 1.0).otherwise(F.aggregate(terms, start, step, lambda s: s["total"]))


def _excess(rule: str) -> Column:
    """The share that a rule looks at, as a multiple of its usual limit."""
    return F.coalesce(F.expr(RULES[rule]), F.lit(0.0)) / USUAL[rule]


def safe_levels(counts: DataFrame, labels: DataFrame, risk: float = 0.02, error: float = 0.05) -> DataFrame:
    """The lowest safe level of each rule alone and of all ``together`` in each stratum: ``stratum, rule, level``.

    ``counts`` comes from ``measured``, with ``base_failed``; ``labels`` has ``doc_id`` and ``quality`` (1: good). ``risk``
    bounds the share of good documents that the rules reject beyond the base rule, and ``error`` the chance that any such
    bound fails.
    """
    good = labels.where("quality = 1").select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    each = {name: _excess(name) for name in RULES}
    each["together"] = F.greatest(*each.values())
    found = F.array(*(F.struct(F.lit(name).alias("rule"), F.when(F.col("base_failed"), 0.0).otherwise(x).alias("excess")) for name, x in each.items()))
    held = counts.where("n_words > 0").join(good, "doc_id").select("stratum", F.inline(found))
    over = [F.count_if(F.col("excess") > level).alias(f"over_{k}") for k, level in enumerate(LEVELS)]
    tallies = held.groupBy("stratum", "rule").agg(F.count("*").alias("trials"), *over)
    tried = F.array(*(F.struct(F.lit(level).alias("level"), F.col(f"over_{k}").alias("misses")) for k, level in enumerate(LEVELS)))
    rows = tallies.select("stratum", "rule", "trials", F.inline(tried))
    strata = tallies.agg(F.count_distinct("stratum").alias("strata"))
    allowed = error / 2 / F.col("strata")  # one half for the rules together, one for each alone
    joint = _chance(F.col("misses"), F.col("trials"), risk) <= allowed
    alone = _chance(F.col("misses"), F.col("trials"), risk / len(RULES)) <= allowed / len(RULES)
    safe = rows.crossJoin(F.broadcast(strata)).where(F.when(F.col("rule") == "together", joint).otherwise(alone))
    return safe.groupBy("stratum", "rule").agg(F.min("level").alias("level"))  # lower levels never have fewer misses


def judge_quality(docs: DataFrame, labels: DataFrame, risk: float = 0.02, error: float = 0.05, least_words: int = 50) -> DataFrame:
    """Counts and verdict of every row of ``docs``.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed`` (fewer than
    ``least_words`` words, or more than half of them in repeated runs of three), ``failed_rules`` and ``kept``. Strata are
    the values of ``lang`` (null: one of its own; no such column: one stratum). Null and empty texts have no words and
    fail. Repeated rows are each judged; other columns are ignored. Only the base rule rejects in strata with too few good
    labels: with the defaults and four strata, fewer than 252.
    """
    base = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counts = cut_lineage(measured(docs).withColumn("base_failed", base))
    levels = cut_lineage(safe_levels(counts, labels, risk, error).groupBy("stratum").agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "level"))).alias("levels")
    ))

    def failed(level_of) -> Column:
        return F.filter(F.array(*(F.when(_excess(name) > level_of(name), F.lit(name)) for name in RULES)), lambda rule: rule.isNotNull())

    joint, alone = failed(lambda name: F.col("levels")["together"]), failed(lambda name: F.col("levels")[name])
    rejected = [F.count_if(F.size(rules) > 0) for rules in (joint, alone)]
    ways = counts.where("NOT base_failed").join(F.broadcast(levels), "stratum").groupBy("stratum").agg((rejected[0] >= rejected[1]).alias("jointly"))
    chosen = levels.join(ways, "stratum")
    judged = counts.join(F.broadcast(chosen), "stratum", "left").withColumn("failed_rules", F.when(F.col("jointly"), joint).otherwise(alone))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "failed_rules",
        (~F.col("base_failed") & (F.size("failed_rules") == 0)).alias("kept"),
    )
