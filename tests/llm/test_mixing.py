import re
from collections import defaultdict

import pytest

from brume.llm.mixing import mix_sources


def targets(sizes, weights=(5, 2, 1), budget=1.5, epochs=2):
    """Shares by weight; what exceeds a source's limit is shared again among the others."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_, due = budget * sum(sizes.values()), set(names), {}
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * unit > epochs * sizes[s]}
        for s in full or open_:
            due[s] = epochs * sizes[s] if full else weight[s] * unit
            left -= due[s]
        open_ -= full or open_
    return due


def check(docs):
    rows = {r["doc_id"]: r for r in docs.collect()}
    mixed = mix_sources(docs).collect()
    assert len(mixed) == len(rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in mixed:
        d = rows[r["doc_id"]]
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", d["text"] or ""))
        assert 0 <= r["taken"] <= 2 * r["size"]
        sizes[d["source"]] += r["size"]
        taken[d["source"]] += r["taken"]
    due = targets(sizes)
    for r in mixed:
        source = rows[r["doc_id"]]["source"]
        assert r["source_size"] == sizes[source]
        assert r["target"] == pytest.approx(due[source])
    for source, words in taken.items():
        assert abs(words - due[source]) <= 1
    assert sorted(mixed) == sorted(mix_sources(docs.repartition(5)).collect())


def test_odd_rows(spark):
    rows = [(1, "a b c", "x"), (2, None, "x"), (3, "", None), (4, "a b c" * 50, None), (5, "a " * 900, "é"), (6, "b " * 5, "z"), (7, "c " * 7, "Z"), (8, " ", "void")]
    check(spark.createDataFrame(rows, "doc_id long, text string, source string"))


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
    assert mix_sources(spark.createDataFrame([(1, None, None)], "doc_id long, text string, source string")).first()["taken"] == 0


def test_whole_table(spark, data_dir):
    check(spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet"))
