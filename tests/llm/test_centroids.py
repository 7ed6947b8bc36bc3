import math
from hashlib import sha256

import numpy as np

from brume.llm.centroids import cluster_vectors

SCHEMA = "vec_id long, embedding array<float>"


def brute_force(rows, clusters, rounds, size):
    kept = {i: [math.floor(256 * float(x)) for x in v] for i, v in rows if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)}
    ids = sorted(kept, key=lambda i: sha256(f"2:{i}".encode()).hexdigest())
    centroids = [kept[i] for i in ids[:clusters]]

    def nearest(v):
        return min((sum((x - y) ** 2 for x, y in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for v in kept.values():
            groups.setdefault(nearest(v)[1], []).append(v)
        for n, group in groups.items():
            centroids[n] = [sum(column) // len(group) for column in zip(*group)]
    near = {i: nearest(v) for i, v in kept.items()}
    inertia = [sum(d for d, n in near.values() if n == c) for c in range(len(centroids))]
    digest = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, n, d, inertia[n], sum(inertia), digest[n]) for i, (d, n) in near.items())


def clustered(vectors, **options):
    return sorted(map(tuple, cluster_vectors(vectors, **options).collect()))


def test_odd_vectors_ties_and_few_rows(spark):
    good = [(i, [float(i % 7) / 3, -0.1 * (i % 4), 0.5]) for i in range(60)]
    odd = [(100, None), (101, []), (102, [1.0, 2.0]), (103, [1.0, None, 2.0]), (104, [1.0, float("nan"), 0.0]), (105, [float("inf")] * 3)]
    vectors = spark.createDataFrame(good + odd, SCHEMA).selectExpr("*", "'clash' AS point", "1 AS cluster")
    rows = list(map(tuple, vectors.select("vec_id", "embedding").collect()))
    for clusters in (5, 100):
        assert clustered(vectors, clusters=clusters, rounds=3, size=3) == brute_force(rows, clusters, 3, 3)
    assert cluster_vectors(vectors.limit(0)).count() == 0
    repeated = cluster_vectors(spark.createDataFrame([(1, [0.0]), (1, [0.0]), (None, [1.0])], SCHEMA), clusters=2, size=1)
    assert sorted((r["cluster"], r["distance"]) for r in repeated.collect()) == [(0, 0), (1, 0), (1, 0)]


def test_whole_table(spark, data_dir):
    vectors = spark.read.parquet(f"{data_dir}/sf0.01/embeddings.parquet")
    rows = [(i, np.asarray(v, np.float32).tolist()) for i, v in vectors.select("vec_id", "embedding").collect()]
    assert clustered(vectors, clusters=8, rounds=2) == brute_force(rows, 8, 2, 64)
