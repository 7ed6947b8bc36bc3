"""SentencePiece ids of whole texts, and texts of ids."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brume.llm.piece_transducer import PieceTransducer

MODEL = "piece_bpe_32k.model"


def default_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def _read(path: str) -> bytes:
    """The model is read where the job is defined and travels with the tasks (under 2 MB)."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def _machine(model: bytes) -> PieceTransducer:
    """The compiled model; a Python worker keeps it, and the words it knows, from task to task."""
    return PieceTransducer(model)


def encode_texts(docs: DataFrame, model_path: str, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``piece_ids``, ``n_pieces`` and ``exact`` of every document.

    ``exact`` tells whether decoding gives the text back. It does for every text but those
    that hold the character ``▁``, which the model can't tell from a space. A null or empty
    text has no ids. Nothing is exchanged: texts are encoded where they are read.
    """
    model = _read(model_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = _machine(model)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            packed = [machine.encode(t) for t in texts]
            exact = [machine.decode(p) == t for p, t in zip(packed, texts)]
            sizes = np.array([len(p) // 4 for p in packed], dtype=np.int64)
            offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(packed), dtype=np.int32)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), ids, pa.array(sizes), pa.array(exact)], names=["id", "piece_ids", "n_pieces", "exact"]
            )

    kind = docs.schema[id_column].dataType.simpleString()
    out = docs.select(docs[id_column].alias("id"), text).mapInArrow(
        encode, f"id {kind}, piece_ids array<int>, n_pieces long, exact boolean"
    )
    return out.withColumnRenamed("id", id_column)


def decode_pieces(encoded: DataFrame, model_path: str, ids: str = "piece_ids", out: str = "text") -> DataFrame:
    """Replaces the column ``ids`` by the text it stands for. Null ids give a null text."""
    model = _read(model_path)
    rest = [c for c in encoded.columns if c != ids]
    fields = [encoded.schema[c] for c in rest]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = _machine(model)
        for batch in batches:
            *others, packed = batch.columns
            texts = [None if p is None else machine.decode(np.array(p, dtype=np.int32).tobytes()) for p in packed.to_pylist()]
            yield pa.RecordBatch.from_arrays([*others, pa.array(texts, pa.string())], names=[*rest, out])

    schema = encoded.select(*rest, F.lit("").alias(out)).schema if fields else f"{out} string"
    return encoded.select(*rest, ids).mapInArrow(decode, schema)
