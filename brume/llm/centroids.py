"""Centroid clustering (k-means) in whole numbers, inside Spark's own expressions.

Components are scaled and cut to integers, so sums are exact and reruns agree on every bit,
however the rows are spread. The centroids are literals of the plan: ``zip_with`` and
``aggregate`` give a vector's squared distance to each, and the least (distance, number)
chooses. A round then needs only one row of sums per cluster back.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brume.llm.staging import materialize

CLUSTERS = 40
ROUNDS = 5
SIZE = 64
SCALE = 256
SEED = 2


def _usable(size: int) -> Column:
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (F.size("embedding") == size) & finite


def _nearest(centroids: list[list[int]]) -> Column:
    """``distance`` and ``cluster`` of the nearest centroid; the smaller number wins a tie."""

    def apart(centroid: list[int]) -> Column:
        there = F.array(*[F.lit(x).cast("long") for x in centroid])
        return F.aggregate(F.zip_with("point", there, lambda x, c: (x - c) * (x - c)), F.lit(0).cast("long"), lambda a, b: a + b)

    return F.array_min(F.array(*[F.struct(apart(c).alias("distance"), F.lit(i).alias("cluster")) for i, c in enumerate(centroids)]))


def cluster_vectors(
    vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, size: int = SIZE, scale: int = SCALE, seed: int = SEED
) -> DataFrame:
    """Assigns every vector of ``size`` finite components to one of ``clusters`` centroids.

    Reads ``vec_id`` and ``embedding``. Each component x becomes floor(scale * x). The first
    centroids are the vectors with the smallest SHA-256 digests of ``seed:vec_id``; each of
    the ``rounds`` moves a centroid to the floor of its vectors' mean, and one without
    vectors stays. Columns: ``vec_id``, ``cluster``, ``distance`` (squared, to the final
    centroid), ``cluster_inertia`` and ``inertia`` (distances added up over the cluster and
    over all) and ``centroid_sha256``, the digest of the centroid's comma-joined components.

    Vectors that are null, of another size, or that hold a null or non-finite component are
    left out. Fewer vectors than ``clusters`` make as many centroids as there are vectors.
    A repeated ``vec_id`` may start several centroids, its vectors in ascending order; a null
    one starts none unless ids run out. Distances must fit 64 bits, or the job stops.
    """
    point = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    points = materialize(vectors.where(_usable(size)).select("vec_id", point.alias("point")), "points")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    centroids = [list(r["point"]) for r in points.orderBy(drawn.asc_nulls_last(), "point").limit(clusters).collect()]
    nothing = "vec_id {}, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not centroids:
        return vectors.sparkSession.createDataFrame([], nothing.format(vectors.schema["vec_id"].dataType.simpleString()))

    sums = [F.sum(F.col("point")[i]).alias(f"s{i}") for i in range(size)]
    for _ in range(rounds):
        placed = points.select("point", _nearest(centroids)["cluster"].alias("cluster"))
        # One row per cluster comes back, however many vectors there are.
        for cluster, rows, *total in placed.groupBy("cluster").agg(F.count(F.lit(1)), *sums).collect():
            centroids[cluster] = [s // rows for s in total]

    final = materialize(points.select("vec_id", _nearest(centroids).alias("near")).select("vec_id", "near.*"), "clusters")
    inertia = dict(map(tuple, final.groupBy("cluster").agg(F.sum("distance")).collect()))
    digests = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return final.select(
        "vec_id", "cluster", "distance",
        F.get(F.array(*[F.lit(inertia.get(i, 0)).cast("long") for i in range(len(centroids))]), "cluster").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"),
        F.get(F.array(*map(F.lit, digests)), "cluster").alias("centroid_sha256"),
    )
