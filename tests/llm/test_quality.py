import math
from collections import Counter, defaultdict

import numpy as np

from brume.llm.quality import judge_quality, language_limits, score_perplexity, train_model
from brume.llm.word_grams import ORDER

TEXTS = ["the cat sat on the mat.", "the dog sat on the log.", "a cat and a dog", "1 + 1 = 2"]


def plain_model(texts):
    """Interpolated modified Kneser-Ney by its textbook recursion, over lists of words."""
    grams = Counter()
    for t in texts:
        words = ["<s>"] * (ORDER - 1) + t + ["</s>"]
        grams.update(tuple(words[i : i + ORDER]) for i in range(len(t) + 1))
    levels = {ORDER: grams}
    for n in range(ORDER - 1, 0, -1):
        levels[n] = Counter(g[1:] for g in levels[n + 1])

    def discount(n, count):
        seen = Counter(min(c, 5) for c in levels[n].values())
        y = seen[1] / (seen[1] + 2 * seen[2]) if seen[1] else 0.5
        k = min(count, 3)
        return min(max(k - (k + 1) * y * seen[k + 1] / seen[k], 0), k) if seen[k] else 0.5

    followers = defaultdict(list)
    for n in levels:
        for g, c in levels[n].items():
            followers[g[:-1]].append(c)

    def chance(gram):
        if not gram:
            return 1 / (len(levels[1]) + 1)
        n, counts = len(gram), followers.get(gram[:-1])
        if not counts:
            return chance(gram[1:])
        c = levels[n][gram]
        own = (c - discount(n, c)) / sum(counts) if c else 0
        return own + max(sum(discount(n, c) for c in counts) / sum(counts), 1e-6) * chance(gram[1:])

    return chance


def split(text):
    return text.replace(".", " .").split()


def test_perplexity_equals_the_recursion(spark):
    model = train_model(spark.createDataFrame([(t,) for t in TEXTS], "text string").repartition(3))
    chance = plain_model([split(t) for t in TEXTS])
    texts = [*TEXTS, "the bat", "zzz", "the the cat sat on a log. the cat sat", "Ünïcode 🙂 9 9"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    got = {r["doc_id"]: r for r in score_perplexity(docs.repartition(3), *model).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = ["<s>"] * (ORDER - 1) + split(text) + ["</s>"]
        logs = [math.log(chance(tuple(words[j : j + ORDER]))) for j in range(len(words) - ORDER + 1)]
        assert got[i]["words"] == len(split(text))
        assert math.isclose(got[i]["perplexity"], math.exp(-np.mean(logs)), rel_tol=1e-4)


def test_gibberish_is_told_from_text_in_any_script(spark):
    """Made-up texts: the second of each language has the first one's word lengths, the third its words in another order."""
    texts = {
        "ru": ["мама мыла раму, а папа читал газету.", "ьъщъ ыэщъ ъьыщ, ъ щщыъ ьыъщэ ъыщьэю.", "газету мыла а, папа раму мама читал."],
        "el": ["η γάτα κοιμάται στο χαλί, όχι έξω.", "ψ ξψζξ ζψξζψξζψ ψξζ ζξψζ, ξψζ ζξψ.", "χαλί η στο, έξω γάτα όχι κοιμάται."],
        "zh": ["我们今天去公园看花。", "龘靐齉爩鱻麤灪龖厵。", "花园去看公天们今我。"],
    }
    rows = [(10 * i + j, t, lang) for i, (lang, kinds) in enumerate(texts.items()) for j, t in enumerate([kinds[0], *kinds])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r["doc_id"]: r["perplexity"] for r in judge_quality(docs, docs.where("doc_id % 10 = 0")).collect()}
    for i in (0, 10, 20):
        assert got[i + 1] * 1.5 < got[i + 3] < got[i + 2]


def test_odd_texts(spark):
    docs = spark.createDataFrame(
        [(i, t, None) for i, t in enumerate([None, "", *TEXTS, "a\0b", "#$%^&*#$%^&*" * 50])], "doc_id long, text string, lang string"
    ).selectExpr("*", "0 AS perplexity", "'x' AS limit")
    got = {r["doc_id"]: r for r in judge_quality(docs, docs.where("doc_id BETWEEN 2 AND 5")).collect()}
    assert [got[i]["kept"] for i in (0, 1, 2, 3, 4, 5, 7)] == [False, False, True, True, True, True, False]
    assert got[0]["perplexity"] is None and got[7]["perplexity"] > 20
    assert judge_quality(docs, docs.limit(0)).where("kept").count() == 6
    assert judge_quality(docs.limit(0), docs).count() == 0
    assert score_perplexity(docs, *train_model(docs.limit(0))).where("perplexity = 1").count() == 6


def test_limit_of_a_rare_language_moves_gradually(spark):
    def limit(texts):
        rows = spark.range(2000 + texts).selectExpr("IF(id < 2000, 'en', 'is') AS lang", "IF(id < 2000, 100D, 400D) AS perplexity", "10000L AS words")
        limits, common = language_limits(rows)
        return {r["lang"]: r["own"] / common for r in limits.collect()}["is"]

    # 19 texts are under the share that the common limit leaves out, and 21 would be over it.
    few, some, more = limit(1), limit(10), limit(19)
    assert 1 < few < some < more < 4
    assert few < 1.05 and some > 1.2


def test_good_texts_stay_and_junk_goes(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    half = labels.where("quality = 1 AND doc_id % 2 = 0")
    rows = judge_quality(docs, half).join(labels.where("doc_id % 2 = 1"), "doc_id").select("kept", "quality").collect()
    share = lambda q: np.mean([r["kept"] for r in rows if r["quality"] == q])
    assert share(1) > 0.98 and share(0) < 0.2
