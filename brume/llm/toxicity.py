"""Toxic spans and document scores from a conditional random field.

Documents carry labels, words don't. Words whose beginnings are much more common in toxic
documents than in clean ones are marked within the toxic documents, and a linear-chain
field learns to tag such words in context. A document's score comes from its words'
marginals: how many toxic words are expected, and how dense they are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brume.llm.chain_crf import SLOTS, Emissions, Vocabulary, marginals, train, word_emissions

#: The model is fitted on at most this many labelled documents of either label, drawn by
#: hash, and on at most so many words.
TRAINING_ROWS = 3000
TRAINING_WORDS = 2_500_000
#: Documents from this score on count as toxic.
THRESHOLD = 0.3
#: Words from this probability on are reported as spans.
SPAN_PROBABILITY = 0.5
#: Bytes of text that are split into words at once; words take many times the memory of their text.
_PORTION = 1 << 22
_SPANS = "array<struct<start:int,end:int>>"
_WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the tagger, and of the step from marginals to a document's score."""

    weights: np.ndarray
    transitions: np.ndarray
    score: np.ndarray


def _evidence(p: np.ndarray, lengths: list[int]) -> np.ndarray:
    """Per document: constant, log of expected toxic words, their density, and the surest word."""
    owner = np.repeat(np.arange(len(lengths)), lengths)
    count = np.bincount(owner, p, len(lengths))
    density = count / np.maximum(lengths, 1)
    surest = np.zeros(len(lengths))
    np.maximum.at(surest, owner, p)
    return np.stack([np.ones(len(lengths)), np.log(count + 0.05), np.log(density + 1e-3), surest], axis=1)


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.5) -> np.ndarray:
    """Logistic regression by Newton steps."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w += np.linalg.solve(hessian, x.T @ (y - p) - ridge * w)
    return w


def _telling_slots(chains: list[np.ndarray], toxic: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Marks features at least four times as frequent in toxic documents, and not by chance."""
    inside, outside = np.zeros(SLOTS + 1), np.zeros(SLOTS + 1)
    for chain, is_toxic in zip(chains, toxic):
        (inside if is_toxic else outside)[np.unique(slots[chain])] += 1
    n, m = toxic.sum(), (~toxic).sum()
    rate, base = inside / n, (outside + 0.5) / m
    telling = (inside >= 3) & (rate > 4 * base) & (inside - n * base > 3 * np.sqrt(n * base + 0.5))
    telling[SLOTS] = False
    return telling


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """Fits the model on documents labelled by ``toxic`` (0 or 1; null is no label).

    Where only one label, or none, occurs among the labelled documents there is nothing to
    learn, and the result is None.
    """
    draw = F.xxhash64("doc_id", F.lit(3))
    chosen = labels.where("toxic = 1").orderBy(draw).limit(TRAINING_ROWS).unionByName(
        labels.where("toxic = 0").orderBy(draw).limit(2 * TRAINING_ROWS)
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "toxic")), "doc_id")
    vocabulary, chains, toxic, seen, total = Vocabulary(), [], [], set(), 0
    for row in rows.orderBy(draw).select("text", "toxic").toLocalIterator():
        key = hash(row["text"])
        if row["text"] and key not in seen and total < TRAINING_WORDS:
            seen.add(key)
            chains.append(np.array([vocabulary[w] for w in _WORD.findall(row["text"])], np.int32))
            toxic.append(row["toxic"] == 1)
            total += len(chains[-1])
    slots = vocabulary.slots()
    del vocabulary
    label = np.array(toxic, dtype=bool)
    if not label.any() or label.all():
        return None
    # Two thirds teach the tagger; the rest, new to it, teaches the score.
    teach = np.arange(len(chains)) % 3 < 2
    if not (label & teach).any() or not (label & ~teach).any():
        teach[:] = True
    tagged = [c for c, t in zip(chains, teach) if t]
    telling = _telling_slots(tagged, label[teach], slots)
    marks = [telling[slots[c]].any(axis=1) & is_toxic for c, is_toxic in zip(tagged, label[teach])]
    weights, transitions = train(tagged, marks, slots)
    rest = np.flatnonzero(~teach) if not teach.all() else np.arange(len(chains))
    lengths = [len(chains[i]) for i in rest]
    p, _, _ = marginals(word_emissions(slots, weights)[np.concatenate([chains[i] for i in rest])], lengths, transitions)
    return ToxicityModel(weights, transitions, _logistic(_evidence(p, lengths), label[rest].astype(float)))


def _spans(text: str, p: np.ndarray) -> list[dict]:
    """Runs of words tagged toxic, as code-point offsets."""
    spans: list[dict] = []
    previous = -2
    for i, word in enumerate(_WORD.finditer(text)):
        if p[i] >= SPAN_PROBABILITY:
            if previous == i - 1:
                spans[-1]["end"] = word.end()
            else:
                spans.append({"start": word.start(), "end": word.end()})
            previous = i
    return spans


class _Scorer:
    """Scores texts; made once per task."""

    def __init__(self, model: ToxicityModel):
        self.model, self.emissions = model, Emissions(model.weights)

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, list[int]]:
        """Document scores, the words' probabilities one text after another, and words per text."""
        words = [_WORD.findall(t) for t in texts]
        lengths = [len(w) for w in words]
        chain = np.fromiter((e for w in words for e in map(self.emissions.__getitem__, w)), float, sum(lengths))
        p, _, _ = marginals(chain, lengths, self.model.transitions)
        return 1 / (1 + np.exp(-np.clip(_evidence(p, lengths) @ self.model.score, -30, 30))), p, lengths


def _portions(batches: Iterator[pa.RecordBatch], text: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``_PORTION`` bytes in the column number ``text``."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // _PORTION)) + 1
        for start, end in zip(np.r_[0, cuts], np.r_[cuts, batch.num_rows]):
            yield batch.slice(start, end - start)


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``spans`` (start, end) of every document.

    A null text scores as an empty one. Without a model every score is 0.
    """
    if model is None:
        return docs.select("doc_id", F.lit(0.0).alias("score"), F.array().cast(_SPANS).alias("spans"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer, kind = _Scorer(model), pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for batch in _portions(batches, 1):
            texts = [t or "" for t in batch.column(1).to_pylist()]
            scores, p, lengths = scorer(texts)
            parts = np.split(p, np.cumsum(lengths)[:-1]) if texts else []
            spans = [_spans(t, q) if (q >= SPAN_PROBABILITY).any() else [] for t, q in zip(texts, parts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores), pa.array(spans, kind)], names=["doc_id", "score", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, f"doc_id long, score double, spans {_SPANS}")


def drop_toxic(docs: DataFrame, model: ToxicityModel | None, threshold: float) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns, where they are read."""
    if model is None:
        return docs
    at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _Scorer(model)
        for batch in _portions(batches, at):
            scores, _, _ = scorer([t or "" for t in batch.column(at).to_pylist()])
            yield batch.filter(pa.array(scores < threshold))

    return docs.mapInArrow(keep, docs.schema)


def held_out(doc_id: str = "doc_id"):
    """Every fourth document by checksum of its id, kept from training."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores of all documents by a model that never saw the held-out labels."""
    model = train_toxicity(docs, labels.where(~held_out()))
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "spans"
    )
