from itertools import product

import numpy as np
import pyarrow as pa

from brume.llm import toxicity
from brume.llm.chain_crf import marginals
from brume.llm.toxicity import THRESHOLD, held_out, score_toxicity, toxicity_report, train_toxicity


def test_marginals_equal_the_sum_over_all_taggings():
    draw = np.random.default_rng(0)
    trans = np.array([[0.0, -1.2], [-0.4, 1.5]])
    lengths = [1, 0, 5, 7, 0]
    emission = draw.normal(0, 2, sum(lengths))
    want, at = [], 0
    for n in lengths:
        e = emission[at : at + n]
        weight = {
            tags: np.exp(sum(e[i] for i in range(n) if tags[i]) + sum(trans[a][b] for a, b in zip(tags, tags[1:])))
            for tags in product((0, 1), repeat=n)
        }
        want += [sum(w for t, w in weight.items() if t[i]) / sum(weight.values()) for i in range(n)]
        at += n
    assert np.allclose(marginals(emission, lengths, trans)[0], want)


def test_marginals_do_not_depend_on_block_limits():
    draw = np.random.default_rng(1)
    trans = np.array([[0.0, -1.0], [-1.0, 2.0]])
    emission = draw.normal(-1, 2, 5000)
    both = marginals(np.r_[emission[:300], emission], [300, 5000], trans)[0]
    assert np.allclose(both[300:], marginals(emission, [5000], trans)[0])


def test_portions_keep_every_row_in_order(monkeypatch):
    monkeypatch.setattr(toxicity, "_PORTION", 10)
    texts = ["a" * 25, None, "", "bcd", "é" * 6, "e", "f" * 9]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(7)), "text": texts})
    parts = list(toxicity._portions(iter([batch, batch.slice(0, 0)]), 1))
    assert pa.Table.from_batches(parts).to_pydict() == batch.to_pydict()
    assert len(parts) > 3


def test_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    report = toxicity_report(docs, labels).cache()
    assert report.count() == docs.count()
    rows = report.where("held_out").join(labels, "doc_id").select("predicted", "toxic").collect()
    hit = sum(r["predicted"] and r["toxic"] for r in rows)
    assert hit / sum(r["toxic"] for r in rows) > 0.85
    assert hit / sum(r["predicted"] for r in rows) > 0.85


def test_odd_texts_spans_and_missing_labels(spark):
    """The insults are made up for the test."""
    toxic = [(i, f"calm words here grubnose{i % 3} and calm again {i}", 1) for i in range(60)]
    clean = [(i, f"calm words here and calm again {i}", 0) for i in range(60, 200)]
    rows = spark.createDataFrame(toxic + clean, "doc_id long, text string, toxic int")
    model = train_toxicity(rows.select("doc_id", "text"), rows.select("doc_id", "toxic"))
    texts = [None, "", "12 34", "calm words here", "you grubnose1 there", "calm " * 30000 + "grubnose2"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' AS score")
    got = {r["doc_id"]: r for r in score_toxicity(docs, model).collect()}
    assert all(0 <= got[i]["score"] < THRESHOLD and not got[i]["spans"] for i in range(4))
    assert got[4]["score"] >= THRESHOLD and [tuple(s) for s in got[4]["spans"]] == [(4, 12)]
    assert [tuple(s) for s in got[5]["spans"]] == [(150000, 150008)]
    assert train_toxicity(rows.select("doc_id", "text"), rows.where("toxic = 0")) is None
    assert score_toxicity(docs, None).count() == len(texts)
    assert toxicity_report(docs.limit(0), rows.limit(0)).count() == 0
    assert rows.where(held_out()).count() not in (0, rows.count())
