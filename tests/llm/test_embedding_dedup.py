import numpy as np
import pytest

from brume.llm import embedding_dedup
from brume.llm.components import connected_components
from brume.llm.embedding_dedup import link_near_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force(rows, threshold=0.93):
    """Links and the smallest reachable id from all pairs."""
    good = [r for r in rows if r[2] is not None and r[1] and all(x is not None and np.isfinite(x) for x in r[1]) and any(r[1])]
    unit = [np.array(r[1], dtype=np.float32).astype(float) for r in good]
    unit = [v / np.linalg.norm(v) for v in unit]
    near = {r[0]: set() for r in rows}
    for i, a in enumerate(good):
        for j in range(i):
            if a[2] == good[j][2] and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= threshold:
                near[a[0]].add(good[j][0])
                near[good[j][0]].add(a[0])
    return near, components(near)


def components(near):
    root = {}
    for start in sorted(near):
        todo = [start] if start not in root else []
        while todo:
            v = todo.pop()
            if v not in root:
                root[v] = start
                todo += near[v]
    return root


def test_components_of_random_graphs(spark):
    draw = np.random.default_rng(1)
    pairs = [(int(a), int(b)) for a, b in draw.integers(0, 300, (200, 2))] + [(i, i + 1) for i in range(1000, 1100)]
    near = {v: set() for p in pairs for v in p}
    for a, b in pairs:
        near[a].add(b)
        near[b].add(a)
    found = dict(connected_components(spark.createDataFrame(pairs, "a long, b long"), "a", "b").collect())
    assert {v: found.get(v, v) for v in near} == components(near)


@pytest.mark.parametrize("tile", [1000, 7])
def test_odd_vectors_and_cut_groups(spark, monkeypatch, tile):
    monkeypatch.setattr(embedding_dedup, "TILE", tile)
    draw = np.random.default_rng(2)
    base = draw.standard_normal((4, 16))
    rows = [(i, (base[i % 4] + 0.1 * draw.standard_normal(16)).tolist(), i % 3) for i in range(90)]
    nan, inf = float("nan"), float("inf")
    rows += [(100 + i, base[0].tolist(), 1) for i in range(20)]
    rows += [(200 + i, v, 1) for i, v in enumerate([None, [], [0.0] * 16, [nan] * 16, [inf] + [0.0] * 15, [None] * 16, [1.0], [2.0], [1e30] * 16])]
    rows += [(300, base[0].tolist(), None), (301, base[0].tolist(), None)]
    near, root = brute_force(rows)
    got = {r["vec_id"]: r for r in link_near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == len(rows)
    found = sum(r["n_links"] for r in got.values())
    assert 0.97 * sum(map(len, near.values())) <= found <= sum(map(len, near.values()))
    assert all(got[i]["n_links"] <= len(n) for i, n in near.items())
    assert {i: r["component_id"] for i, r in got.items()} == root
    assert all(r["kept"] == (i == r["component_id"]) for i, r in got.items())


def test_recall_on_the_whole_table(spark, data_dir):
    vectors = spark.read.parquet(f"{data_dir}/sf0.01/embeddings.parquet").select("vec_id", "embedding", "label")
    near, _ = brute_force([tuple(r) for r in vectors.collect()])
    got = {r["vec_id"]: r["n_links"] for r in link_near_vectors(vectors).collect()}
    assert all(got[i] <= len(n) for i, n in near.items())
    assert sum(got.values()) >= 0.95 * sum(map(len, near.values()))
    assert link_near_vectors(vectors.limit(0)).count() == 0
