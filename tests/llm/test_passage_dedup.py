from hashlib import sha256

from brume.llm.passage_dedup import remove_repeated_passages


def brute_force(rows, window):
    """Windows looked up one by one in corpus order; ``rows`` have distinct ids."""
    seen, found = set(), []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for start in range(len(words) - window + 1):
            key = tuple(words[start : start + window])
            if key in seen:
                gone[start : start + window] = [True] * window
            seen.add(key)
        kept = b" ".join(w for w, g in zip(words, gone) if not g)
        found.append((doc_id, len(words), sum(gone), sha256(kept).hexdigest()))
    return found


def stripped(docs, window=20):
    rows = remove_repeated_passages(docs, window, with_text=False).collect()
    return sorted(map(tuple, rows), key=lambda r: (r[0] is None, r[0]))


def numbered(start, count):
    return " ".join(f"w{i}" for i in range(start, start + count))


def test_odd_texts(spark):
    rows = [
        (1, None), (2, ""), (3, " \n\t"), (4, numbered(0, 30)), (5, numbered(10, 30)), (6, "x " * 50), (7, "x " * 21), (8, "y " * 19),
        (9, "y " * 19), (10, "a " * 4 + "b"), (11, numbered(5, 20)), (12, numbered(0, 10) + " é " + numbered(10, 20)),
        (13, numbered(1000, 40) + " " + numbered(1000, 40)), (None, numbered(0, 30)), (15, "long" * 5000 + " " + numbered(0, 5000)),
        (16, numbered(3000, 25)), (-3, numbered(12, 21)),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5).selectExpr("*", "'clash' AS twin", "0 AS windows")
    for window in (20, 5, 1):
        assert stripped(docs, window) == brute_force(rows, window)
    assert remove_repeated_passages(docs.limit(0)).count() == 0
    texts = {r["doc_id"]: r["text"] for r in remove_repeated_passages(docs).collect()}
    assert texts[5] == numbered(33, 7) and texts[7] == ""


def test_repeated_ids(spark):
    rows = [(1, numbered(0, 25)), (1, numbered(0, 25)), (2, numbered(0, 25)), (3, numbered(50, 25)), (3, numbered(50, 30))]
    removed = sorted((i, n, gone) for i, n, gone, _ in stripped(spark.createDataFrame(rows, "doc_id long, text string")))
    assert removed[:3] == [(1, 25, 0), (1, 25, 0), (2, 25, 25)]
    assert removed[3:] in ([(3, 25, 0), (3, 30, 25)], [(3, 25, 25), (3, 30, 0)])


def test_whole_table(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    assert stripped(docs) == brute_force([tuple(r) for r in docs.select("doc_id", "text").collect()], 20)
