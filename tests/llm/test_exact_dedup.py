import hashlib

from brume.llm.exact_dedup import chunks, group_equal_texts

LONG = "One sentence here. Another one! And a third?\n" * 400


def by_text(rows):
    groups = {}
    for i, t in rows:
        groups.setdefault(t or "", []).append(i)
    return {
        i: (max(ids), len(ids), i == max(ids), hashlib.sha256(t.encode()).hexdigest())
        for t, ids in groups.items()
        for i in ids
    }


def grouped(docs):
    return {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) for r in group_equal_texts(docs).collect()}


def test_equal_texts_and_near_misses(spark):
    rows = [(1, None), (2, ""), (3, " "), (4, LONG), (5, LONG), (6, LONG + " "), (7, LONG[1:]), (8, "é"), (9, "é"), (10, "x" * 9000), (11, "x" * 9000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'clash' AS keep_id", "0 AS recipe")
    assert grouped(docs) == by_text(rows)
    assert group_equal_texts(docs.limit(0)).count() == 0


def test_chunks_join_to_the_text_and_follow_the_content(spark):
    texts = [LONG, "x" * 10000, "a\r\nb", "🙂" * 5000, "A new start. " * 60 + LONG]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", chunks("text").alias("c")).collect()
    assert all("".join(r["c"]) == r["text"] for r in rows)


def test_whole_table(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    assert grouped(docs) == by_text(docs.select("doc_id", "text").collect())
