"""Joins documents whose sets of word shingles are similar, by count vectors in an R-tree.

1. Documents with equal sets are one from here on.
2. Sets that share a signature (``shingles.Signatures``) may be similar. They form
   families, the upper level of the index; no similar pair lies across two families.
3. Within a family, shingles are hashed into groups and a set's counts per group are a
   point. Near points are packed into leaves. The sum of coordinate minima between a point
   and a leaf's upper corner bounds the shared shingles, so most leaves and points are
   ruled out before the sets that are left are compared exactly.

A pair is compared only while its documents are not yet connected. Links are never listed:
each block of a family gives every document the smallest one that it is connected to there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from brume.llm.blocks import blocks, comparison_blocks
from brume.llm.components import connected_components
from brume.llm.shingles import Shingler, Signatures, mix
from brume.llm.sieve import sieve
from brume.llm.staging import materialize

WORDS = 5
PERCENT = 80
#: Most shingles, plus ``_PER_SET`` for each set, in a tile of a family.
TILE = 1_000_000
_PER_SET = 1000
_LEAF = 16


def _pack(points: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """Leaves of near points: halves along the widest coordinate until few are left."""
    if len(rows) <= _LEAF:
        return [rows]
    own = points[rows]
    order = rows[np.argsort(own[:, np.argmax(own.max(axis=0) - own.min(axis=0))], kind="stable")]
    return _pack(points, order[: len(order) // 2]) + _pack(points, order[len(order) // 2 :])


def connect_similar(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the position of the first set that it is connected to by similar ones."""
    sizes = np.array([len(s) for s in sets])
    groups = 1 << int(np.clip(np.log2(max(sizes.max() / 4, 8)), 3, 10))
    points = np.stack([np.bincount((mix(s) % np.uint64(groups)).astype(np.int64), minlength=groups) for s in sets]).astype(np.int32)
    leaves = _pack(points, np.arange(len(sets)))
    corners = np.stack([points[leaf].max(axis=0) for leaf in leaves])
    least = np.array([sizes[leaf].min() for leaf in leaves])
    # Local numbers for shingles, so that membership is a lookup.
    flat = np.unique(np.concatenate(sets), return_inverse=True)[1]
    starts = np.r_[0, np.cumsum(sizes)]
    member = np.zeros(flat.max() + 1, bool)
    root = np.arange(len(sets))
    for i in range(len(sets)):
        near = (100 + percent) * np.minimum(corners, points[i]).sum(axis=1) >= percent * (least + sizes[i])
        rows = np.concatenate([leaves[n] for n in np.flatnonzero(near)])
        rows = rows[(rows > i) & (root[rows] != root[i])]
        rows = rows[(100 + percent) * np.minimum(points[rows], points[i]).sum(axis=1) >= percent * (sizes[rows] + sizes[i])]
        if not len(rows):
            continue
        own = flat[starts[i] : starts[i + 1]]
        member[own] = True
        shared = np.array([np.count_nonzero(member[flat[starts[r] : starts[r + 1]]]) for r in rows])
        member[own] = False
        for r in rows[(100 + percent) * shared >= percent * (sizes[rows] + sizes[i])]:
            if root[r] != root[i]:
                low, high = sorted((root[r], root[i]))
                root[root == high] = low
    return root


def _families(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``set`` and ``family`` of the sets that share a signature with another."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, signatures = Shingler(words), Signatures(percent)
        for batch in batches:
            found = {}
            for text in batch.column(0).to_pylist():
                items = shingler.shingles(text or "")
                number = xxhash.xxh3_64_intdigest(items.tobytes())
                if number not in found:
                    found[number] = signatures.of(items)
            if not found:
                continue
            numbers = np.array(list(found), np.uint64).view(np.int64)
            sizes = [len(s) for s in found.values()]
            node, signature = np.repeat(numbers, sizes), np.concatenate(list(found.values())).view(np.int64)
            order = np.lexsort((node, signature))
            node, signature = node[order], signature[order]
            # One set speaks for all that share a signature here; the others are tied to it.
            first = np.r_[True, signature[1:] != signature[:-1]][: len(node)]
            head = node[np.flatnonzero(first)[np.cumsum(first) - 1]] if len(node) else node
            ties = np.unique(np.stack([node[~first], head[~first]], axis=1), axis=0)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.r_[signature[first], mix(ties[:, 0].view(np.uint64)).view(np.int64)]),
                    pa.array(np.r_[node[first], ties[:, 0]]),
                    pa.array(np.r_[node[first], ties[:, 1]]),
                ],
                names=["signature", "set", "near"],
            )

    signed = docs.select("text").mapInArrow(sign, "signature long, set long, near long")
    head = F.min("near").over(Window.partitionBy("signature"))
    ties = signed.withColumn("head", head).select("set", F.explode(F.array("near", "head")).alias("near"))
    links = connected_components(ties.where("set != near"), "set", "near")
    return links.unionByName(links.select(F.col("root").alias("node"), "root").distinct()).toDF("set", "family")


def join_similar_texts(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Groups documents that are connected by similar texts.

    Two documents link when their distinct shingles of ``words`` words have a Jaccard
    similarity of ``percent`` or more; every such link counts. Columns: ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest ``doc_id`` reachable. A null or blank
    text has no shingles and links with nothing.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(words)
        for batch in batches:
            sets = [shingler.shingles(t or "") for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                    pa.array(np.array([xxhash.xxh3_64_intdigest(s.tobytes()) for s in sets], np.uint64).view(np.int64)),
                ],
                names=["doc_id", "n_shingles", "digest", "set"],
            )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    measured = materialize(
        texts.mapInArrow(measure, "doc_id long, n_shingles long, digest binary, set long"), "shingle-sets"
    )
    equal = materialize(
        measured.where("n_shingles > 0")
        .groupBy("digest", "set")
        .agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies")),
        "equal-sets",
    )
    families = materialize(equal.join(_families(texts, words, percent), "set").select("doc_id", "family"), "families")

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, classes = Shingler(words), Signatures(percent)
        for batch in batches:
            rows = []
            for doc_id, family, text in zip(*(c.to_pylist() for c in batch.columns)):
                items = shingler.shingles(text)
                rows += [(family, number, doc_id, len(items), items.tobytes()) for number, _ in classes.size_classes(len(items))]
            yield pa.RecordBatch.from_pylist(
                [dict(zip(("family", "sizes", "doc_id", "size", "items"), r)) for r in rows],
                pa.schema([("family", pa.int64()), ("sizes", pa.int64()), ("doc_id", pa.int64()), ("size", pa.int64()), ("items", pa.binary())]),
            )

    members = sieve(texts, families, "doc_id").join(families, "doc_id").select("doc_id", "family", "text")
    sets = materialize(
        members.mapInArrow(reduce, "family long, sizes long, doc_id long, size long, items binary"), "family-sets"
    )
    keys = ["family", "sizes", "tile_a", "tile_b"]
    dealt = comparison_blocks(sets, ["family", "sizes"], "doc_id", TILE, F.col("size") + _PER_SET)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, len(keys)):
            ids = block.column("doc_id").to_numpy()
            order = np.argsort(ids)
            items = block.column("items").to_pylist()
            root = connect_similar([np.frombuffer(items[i], np.uint64) for i in order], percent)
            moved = root != np.arange(len(root))
            yield pa.RecordBatch.from_arrays([pa.array(ids[order][moved]), pa.array(ids[order][root[moved]])], names=["doc_id", "near"])

    found = dealt.select(*keys, "doc_id", "items").repartition(*keys).sortWithinPartitions(*keys)
    linked = connected_components(found.mapInArrow(compare, "doc_id long, near long"), "doc_id", "near")
    components = materialize(
        equal.join(linked, equal["doc_id"] == linked["node"], "left")
        .where("copies > 1 OR root IS NOT NULL")
        .select("digest", F.coalesce("root", "doc_id").alias("component_id")),
        "similar-texts",
    )
    return measured.join(components, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
