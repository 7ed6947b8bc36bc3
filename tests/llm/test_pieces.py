import os
import random

import pytest
import sentencepiece

from brume.llm.piece_transducer import PieceTransducer
from brume.llm.pieces import decode_pieces, default_model, encode_texts

ODD = [None, "", " ", "  a ", "aaa   ", "a\tb\r\n", "日本語 🙂", "=" * 3000, "\x00x", "x\u200b", "Ａ", "word " * 5000]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=default_model())


def test_ids_equal_the_library_on_random_texts(library):
    """Made-up character salads, with spaces, digits, accents and characters without a piece."""
    with open(default_model(), "rb") as file:
        machine = PieceTransducer(file.read())
    draw = random.Random(5)
    for _ in range(3000):
        text = "".join(draw.choice("aeinrst  .,=-'\n\t0123éß日🙂\u200bＡ/>") for _ in range(draw.randint(0, 50)))
        assert list(memoryview(machine.encode(text)).cast("i")) == library.encode(text)


def test_documents_round_trip(spark, data_dir, library):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text")
    odd = spark.createDataFrame([(-1 - i, t) for i, t in enumerate(ODD)], docs.schema)
    both = docs.union(odd).cache()
    texts = {r["doc_id"]: r["text"] or "" for r in both.collect()}
    encoded = encode_texts(both, default_model()).cache()
    for row in encoded.collect():
        assert row["exact"] and row["n_pieces"] == len(row["piece_ids"])
        assert row["piece_ids"] == library.encode(texts[row["doc_id"]])
    back = decode_pieces(encoded.select("doc_id", "piece_ids"), default_model())
    assert {r["doc_id"]: r["text"] for r in back.collect()} == texts


def test_unigram_weights_take_the_cheapest_path(tmp_path):
    """A hand-made model: 'ab' + 'c' costs 3, 'a' + 'bc' costs 2.5."""
    from sentencepiece import sentencepiece_model_pb2 as pb

    model = pb.ModelProto()
    model.trainer_spec.model_type = 1
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    for piece, score in (("a", -1.0), ("b", -2.0), ("c", -2.0), ("ab", -1.0), ("bc", -1.5)):
        model.pieces.add(piece=piece, score=score)
    machine = PieceTransducer(model.SerializeToString())
    assert list(memoryview(machine.encode("abcb")).cast("i")) == [0, 4, 1]


def test_empty_table(spark):
    assert encode_texts(spark.createDataFrame([], "doc_id long, text string, id int"), default_model()).count() == 0
    assert os.path.exists(default_model())
