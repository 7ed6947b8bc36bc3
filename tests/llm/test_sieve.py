from brume.llm.sieve import sieve


def test_keeps_wanted_rows_and_drops_most_others(spark):
    rows = spark.range(20000).selectExpr("id AS doc_id", "'x' AS _bits").unionByName(spark.sql("SELECT CAST(NULL AS BIGINT) doc_id, 'x' _bits"))
    wanted = spark.range(0, 20000, 7).withColumnRenamed("id", "doc_id")
    found = {r["doc_id"] for r in sieve(rows, wanted, "doc_id").collect()}
    ids = {r["doc_id"] for r in wanted.collect()}
    assert ids <= found and len(found) < len(ids) + 100
    assert sieve(rows, wanted.limit(0), "doc_id").count() == 0
