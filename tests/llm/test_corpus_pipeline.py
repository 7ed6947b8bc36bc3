import sentencepiece

import corpus_pipeline
from brume.llm.mixing import take_mix
from brume.llm.pieces import default_model


def test_stages_in_turn(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, texts = docs.columns, dict(docs.select("doc_id", "text").collect())
    before = set(texts)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, folder), "stage")
        assert docs.columns == columns
        rows = docs.select("doc_id", "text").collect()
        ids = {r["doc_id"] for r in rows}
        assert ids and ids <= before and all(texts[r["doc_id"]] == r["text"] for r in rows), name
        assert name == "mix sources" or len(rows) == len(ids) > 0.6 * len(before)
        before = ids
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    library = sentencepiece.SentencePieceProcessor(model_file=default_model())
    assert len(encoded) == len(rows)
    assert all(r["piece_ids"] == library.encode(texts[r["doc_id"]]) for r in encoded)


def test_places_keep_the_order_of_the_mix(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    served = [r["doc_id"] for r in take_mix(docs).select("doc_id").collect()]
    stored = corpus_pipeline.materialize(take_mix(docs), "mix")
    encoded = corpus_pipeline.encode(spark, stored, data_dir).orderBy("place").collect()
    assert [r["doc_id"] for r in encoded] == served and len({r["place"] for r in encoded}) == len(served)


def test_odd_documents(spark, tmp_path):
    """Nulls in every column, repeated rows, an extra column and an empty table."""
    schema = "doc_id long, text string, lang string, source string, n_chars long, score double"
    rows = [(None, None, None, None, None, None), (1, "a b c", "en", "x", 5, 1.0), (1, "a b c", "en", "x", 5, 1.0), (2, "", None, "y", 0, None)]
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for table in (rows, []):
        docs = spark.createDataFrame(table, schema)
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = corpus_pipeline.materialize(stage(spark, docs, str(tmp_path)), "stage")
            assert docs.columns == [f.split()[0] for f in schema.split(", ")]
        assert corpus_pipeline.encode(spark, docs, str(tmp_path)).count() == docs.count()
