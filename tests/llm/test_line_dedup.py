"""Line deduplication against a plain dictionary of lines."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from clusterlab.llm.line_dedup import drop_repeated_lines, line_key


def expected(rows):
    holders = defaultdict(set)
    order = lambda i: -1 if i is None else i
    for doc, text in rows:
        for line in (text or "").encode().split(b"\n"):
            holders[line_key(line)].add(order(doc))
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(line_key(x.encode()).decode()) < 10 or min(holders[line_key(x.encode())]) == order(doc)]
        out.append((doc, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return out


def rows_of(df):
    return [tuple(r) for r in df.select(F.col("row.doc_id"), "text", "n_lines", "n_dropped").collect()]


def order(rows):
    return sorted(rows, key=str)


def test_matches_dictionary(make_docs, odd_texts):
    assert order(rows_of(drop_repeated_lines(make_docs(odd_texts)))) == order(expected(odd_texts))


def test_common_line_over_many_partitions(spark, make_docs):
    rows = [(k, f"only in {k} here\nthis line is everywhere\nonly in {k} here") for k in range(400)]
    spark.conf.set("spark.sql.shuffle.partitions", "23")
    try:
        assert order(rows_of(drop_repeated_lines(make_docs(rows)))) == order(expected(rows))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_empty_table(make_docs):
    assert rows_of(drop_repeated_lines(make_docs([]))) == []
