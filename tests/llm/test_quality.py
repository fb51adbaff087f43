"""Quality counts against plain Python, cutoffs against the binomial tail, and held-out accuracy."""

from __future__ import annotations

import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from clusterlab.llm import quality_classifier as fm
from clusterlab.llm.quality_rules import _chance, judge_quality

LABELS = "doc_id long, quality int"


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    inside = {p for k, run in enumerate(runs) if runs.count(run) > 1 for p in (k, k + 1, k + 2)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def test_counts_match_plain_python(spark, make_docs, odd_texts):
    rows = [r for r in odd_texts if len(r[1] or "") < 9000] + [(90, "a b c a b c a b c # x\n\n a b\n\n a b\n"), (91, "a\n a\na\n\n a")]
    got = judge_quality(make_docs(rows), spark.createDataFrame([], LABELS)).collect()
    assert sorted(tuple(r)[1:6] for r in got) == sorted(counts(t) for _, t in rows)
    assert all(r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words) == (not r.kept) for r in got)


def test_chance_is_the_binomial_tail(spark):
    for misses, trials in [(0, 300), (3, 1000), (9, 1000), (40, 9000)]:
        exact = sum(math.comb(trials, i) * 0.01**i * 0.99 ** (trials - i) for i in range(misses + 1))
        got = spark.range(1).select(_chance(F.lit(misses).cast("long"), F.lit(trials).cast("long"), 0.01)).first()[0]
        assert got == pytest.approx(exact if misses <= trials * 0.01 else 1.0, rel=1e-9)


def test_cutoffs_reject_junk_and_keep_good(spark, make_docs):
    good = [(k, " ".join(f"w{k}x{j}" for j in range(60))) for k in range(3000)]
    junk = [(5000 + k, " ".join(f"w{k}$$$%%%{j}" for j in range(60))) for k in range(50)]
    labels = spark.createDataFrame([(k, 1) for k, _ in good] + [(k, 0) for k, _ in junk], LABELS)
    got = {r.doc_id: r.kept for r in judge_quality(make_docs(good + junk), labels).collect()}
    assert all(got[k] for k, _ in good) and not any(got[k] for k, _ in junk)


def test_few_labels_in_a_language_suffice(spark, make_docs):
    good = [(k, " ".join(f"w{k}x{j}" for j in range(60))) for k in range(1200)]
    junk = [(5000 + k, " ".join(f"w{k}$$$%%%{j}" for j in range(60))) for k in range(40)]  # made up for this test
    docs = make_docs(good + junk).withColumn("lang", F.element_at(F.array(*map(F.lit, ["de", "en", "es", "fr"])), (F.col("doc_id") % 4 + 1).cast("int")))
    labels = spark.createDataFrame([(k, 1) for k, _ in good], LABELS)
    got = {r.doc_id: r.kept for r in judge_quality(docs, labels).collect()}
    assert all(got[k] for k, _ in good) and not any(got[k] for k, _ in junk)


def test_a_rule_that_good_texts_break_does_not_hold_up_the_others(spark, make_docs):
    good = [(k, " ".join((f"W{k}X{j}" if k % 10 else f"ABCDEFGH{j}") for j in range(60))) for k in range(3000)]
    junk = [(5000 + k, " ".join(f"w{k}wordsandmore${j}" for j in range(60))) for k in range(50)]  # made up for this test
    labels = spark.createDataFrame([(k, 1) for k, _ in good], LABELS)
    got = {r.doc_id: r.kept for r in judge_quality(make_docs(good + junk), labels).collect()}
    assert all(got[k] for k, _ in good) and not any(got[k] for k, _ in junk)


def test_linear_time_score_equals_all_pairs():
    random = np.random.default_rng(3)
    model = fm.FactorisationMachine(0.3, random.normal(size=fm.WIDTH), random.normal(size=(fm.WIDTH, 3)))
    index, value, begins = fm.features([b"one two two three", b""], [None, 4])
    for k in range(2):
        i, x = index[begins[k] : begins[k + 1]], value[begins[k] : begins[k + 1]]
        pairs = sum(model.factors[i[a]] @ model.factors[i[b]] * x[a] * x[b] for a in range(len(i)) for b in range(a))
        assert model.parts(index, value, begins)[0][k] == pytest.approx(0.3 + model.weights[i] @ x + pairs)


def test_held_out_accuracy(spark, make_docs):
    rows = [(k, " ".join(f"{'##' * (k % 3 == 0)}w{(k * 31 + j * j) % 500}" for j in range(40))) for k in range(600)] + [(700, None), (None, "x")]
    docs = make_docs(rows).withColumn("n_chars", F.length("text"))
    labels = spark.createDataFrame([(k, int(k % 3 != 0)) for k in range(400)] + [(None, 1), (900, None)], LABELS)
    got = {r.doc_id: r for r in fm.score_quality(docs, fm.train(docs, labels)).collect()}
    assert np.mean([got[k].predicted == (k % 3 != 0) for k in range(400, 600)]) > 0.97
    assert all(0 <= r.score <= 1 for r in got.values()) and len(got) == 602


def test_no_labels_and_empty_table(spark, make_docs):
    model = fm.train(make_docs([(1, "a")]), spark.createDataFrame([], LABELS))
    assert fm.score_quality(make_docs([(1, "a")]), model).first().score == 0.5
    assert fm.score_quality(make_docs([]), model).collect() == []
    assert judge_quality(make_docs([]), spark.createDataFrame([], LABELS)).collect() == []
