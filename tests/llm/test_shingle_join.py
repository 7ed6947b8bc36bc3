import re
from collections import defaultdict

import numpy as np
import pytest

from brume.llm import shingle_join
from brume.llm.shingle_join import join_similar_texts
from brume.llm.shingles import Signatures, mix


def shingle_set(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def brute_force(texts, width, percent):
    """Components over all pairs that share a shingle."""
    sets = {i: shingle_set(t, width) for i, t in texts.items()}
    holders, shared = defaultdict(list), defaultdict(int)
    for i in sorted(sets):
        for s in sets[i]:
            for j in holders[s]:
                shared[j, i] += 1
            holders[s].append(i)
    near = defaultdict(set)
    for (i, j), n in shared.items():
        if 100 * n >= percent * (len(sets[i]) + len(sets[j]) - n):
            near[i].add(j)
            near[j].add(i)
    root = {}
    for start in sorted(sets):
        todo = [start] if start not in root else []
        while todo:
            v = todo.pop()
            if v not in root:
                root[v] = start
                todo += near[v]
    return {i: (len(sets[i]), root[i]) for i in sets}


def joined(docs, width, percent):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in join_similar_texts(docs, width, percent).collect()}


@pytest.mark.parametrize("percent", [80, 85])
def test_similar_sets_share_a_signature(percent):
    """Random pairs exactly at the least similarity, of all sizes."""
    draw, signatures, checked = np.random.default_rng(3), Signatures(percent), 0
    for size in [*range(1, 60), *range(60, 900, 37)]:
        for _ in range(15):
            pool = mix(draw.integers(0, 1 << 62, 2 * size + 2).astype(np.uint64))
            first, drop = pool[:size], int(draw.integers(0, size // 5 + 1))
            add = next(
                (a for a in range(size // 4 + 2, -1, -1) if 100 * (size - drop) >= percent * (size + a)), None
            )
            if add is not None:
                second = np.sort(np.concatenate([first[drop:], pool[size : size + add]]))
                if drop + add:
                    assert np.intersect1d(signatures.of(np.sort(first)), signatures.of(second)).size, (size, drop, add)
                    checked += 1
    assert checked > 500


@pytest.mark.parametrize("tile", [1_000_000, 4_000])
def test_edited_copies_equal_brute_force(spark, monkeypatch, tile):
    """Made-up word lists, edited more and less, so that many pairs lie around the threshold."""
    monkeypatch.setattr(shingle_join, "TILE", tile)
    draw = np.random.default_rng(4)
    word = lambda: f"w{draw.integers(0, 5000)}"
    texts = {}
    for family, size in enumerate((3, 9, 30, 120, 121)):
        base = [word() for _ in range(size)]
        for _ in range(40):
            copy = list(base)
            for _ in range(int(draw.integers(0, max(2, size // 25)))):
                copy[int(draw.integers(0, size))] = word()
            texts[len(texts) + 10] = " ".join(copy[int(draw.integers(0, 3)) :])
    for i, t in enumerate([None, "", " \n", "One", "ONE", "one\ttwo", "a b c d", "A b\nc d", "É f g h", "é f g h", "x " * 9000, "x " * 50]):
        texts[1000 + i] = t
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").selectExpr("*", "1 AS family", "2 AS size")
    assert joined(docs, 4, 85) == brute_force(texts, 4, 85)
    assert join_similar_texts(docs.limit(0)).count() == 0


def test_whole_table(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    texts = dict(docs.select("doc_id", "text").collect())
    assert joined(docs, 4, 85) == brute_force(texts, 4, 85)
