"""Near-duplicate vectors by Euclidean p-stable hashing.

A normalised vector is projected on random directions, shifted, and cut into steps of
``WIDTH``. ``BITS`` such steps make a bucket, and ``TABLES`` independent tables of buckets
catch what one misses. Vectors that share a bucket are compared by exact cosine.

At a cosine of 0.93 (distance 0.374) a step agrees with probability 0.80, a bucket with
0.17, and one of 24 tables with 0.988. Closer pairs are missed less.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brume.llm.blocks import blocks, comparison_blocks, list_matrix, smallest_connected
from brume.llm.components import connected_components
from brume.llm.staging import materialize

WIDTH = 1.5
BITS = 8
TABLES = 24
#: Most distinct vectors of a tile; a block compares two tiles.
TILE = 1000


def _hashes(vectors: np.ndarray, width: float, bits: int, tables: int, seed: int) -> np.ndarray:
    """One bucket number per vector and table."""
    draw = np.random.default_rng(seed)
    directions = draw.standard_normal((vectors.shape[1], tables * bits))
    steps = np.floor((vectors @ directions + draw.uniform(0, width, tables * bits)) / width).astype(np.int64)
    mix = draw.integers(1, 1 << 62, (tables, bits)) | 1
    return (steps.reshape(-1, tables, bits) * mix).sum(axis=2)


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Normalised in double precision; scaled first, so that no square overflows."""
    vectors = vectors.astype(float)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def link_near_vectors(
    vectors: DataFrame, threshold: float = 0.93, width: float = WIDTH, bits: int = BITS, tables: int = TABLES, seed: int = 11
) -> DataFrame:
    """Links vectors of equal label whose cosine reaches ``threshold``.

    Reads ``vec_id``, ``embedding`` and ``label``. Columns: ``vec_id``, ``n_links`` (other
    vectors linked directly), ``component_id`` (the smallest id reachable) and ``kept``
    (whether that is its own). A vector that is null, empty or zero, or that holds a null or
    non-finite component, or whose label is null, links with nothing.

    Copies of a vector are hashed and compared once and counted by their number. Links are
    counted where they are found, in the first table in which both share a bucket, so they
    are never listed.
    """
    good = F.coalesce(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0),
        F.lit(False),
    )
    usable = vectors.select("vec_id", "label", "embedding").where(good & F.col("label").isNotNull())
    copies = usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))

    def bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, codes = batch.column(0), [None] * batch.num_rows
            sizes = lists.value_lengths().to_numpy()
            for size in np.unique(sizes):  # vectors of different length never compare
                at = np.flatnonzero(sizes == size)
                same = list_matrix(pa.chunked_array([lists.take(pa.array(at))]))
                for i, row in zip(at, _hashes(_unit(same), width, bits, tables, seed + int(size))):
                    codes[i] = row
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes, pa.list_(pa.int64()))], names=[*batch.schema.names, "codes"])

    label_type = vectors.schema["label"].dataType.simpleString()
    item = vectors.schema["embedding"].dataType.simpleString()
    hashed = materialize(
        copies.select("embedding", "label", "id", "copies").mapInArrow(
            bucket, f"embedding {item}, label {label_type}, id long, copies long, codes array<long>"
        ),
        "hashed-vectors",
    )
    placed = hashed.select("*", F.posexplode("codes").alias("table", "code")).withColumn(
        "bucket", F.xxhash64("label", "code", F.size("embedding"))
    )
    keys = ["bucket", "table", "tile_a", "tile_b"]
    dealt = comparison_blocks(placed, ["table", "bucket"], "id", TILE).repartition(*keys).sortWithinPartitions(*keys)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, len(keys)):
            ids, copies, tile = (block.column(c).to_numpy() for c in ("id", "copies", "tile"))
            table, one_tile = block.column("table")[0].as_py(), block.column("tile_a")[0] == block.column("tile_b")[0]
            unit, codes = _unit(list_matrix(block.column("embedding"))), list_matrix(block.column("codes"))
            near = unit @ unit.T >= threshold
            np.fill_diagonal(near, False)
            root = smallest_connected(near, ids)
            new = near if one_tile else near & (tile[:, None] != tile)
            for earlier in range(table):
                new &= codes[:, earlier][:, None] != codes[:, earlier]
            found = near.any(axis=1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[found]), pa.array((new @ copies)[found]), pa.array(root[found])], names=["id", "links", "root"]
            )

    found = materialize(
        dealt.select(*keys, "id", "copies", "tile", "embedding", "codes").mapInArrow(compare, "id long, links long, root long"),
        "vector-links",
    )
    roots = connected_components(found, "id", "root").withColumnRenamed("node", "id")
    classes = (
        hashed.select("label", "embedding", "id", "copies")
        .join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(roots, "id", "left")
        .select(
            "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("root", "id").alias("component_id"),
        )
    )
    linked = usable.join(materialize(classes, "vector-classes"), ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    component = F.coalesce("component_id", "vec_id")
    return vectors.select("vec_id").join(linked, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"),
    )
