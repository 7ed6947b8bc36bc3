from urllib.parse import urlsplit

from brume.llm.url_filter import RULES, judge_urls

URLS = [
    None, "", "no scheme", "http://ORG/", "http://org", "https://a.example.org/en/12?x=/es/", "http://example.org/es/1",
    "http://badexample.org/es/", "https://x.com/fr/#a", "http://x.com/de/", "http://x.net/a://b/c", "http://É.Com/fr/",
    "http://a\nb.com/fr/\nx", "http://y.com?q=/fr/", "http://z.net/" + "a/" * 2000,
]


def plain(url):
    if url is None or "://" not in url:
        return "", "", None, None
    rest = url.split("://", 1)[1]
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, path = rest[:cut], rest[cut:].split("?")[0].split("#")[0]
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host)
    fits = [r for r in RULES if ("." + host).endswith("." + r[1].split("/")[0]) and path.startswith(r[1][r[1].index("/") :])]
    verdict, rule = max(fits, key=lambda r: len(r[1]), default=(None, None))
    return host, path, rule, verdict


def check(pages, urls):
    rows = judge_urls(pages).collect()
    assert len(rows) == len(urls)
    for r in rows:
        host, path, rule, verdict = plain(urls[r["page_id"]])
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule), urls[r["page_id"]]
        assert r["verdict"] == verdict or verdict is None and r["verdict"] in ("allow", "block")


def test_odd_urls(spark):
    pages = spark.createDataFrame(list(enumerate(URLS)), "page_id long, url string").selectExpr("*", "0 AS host", "1 AS label")
    check(pages, dict(enumerate(URLS)))
    assert judge_urls(pages.limit(0)).count() == 0
    assert {r["verdict"] for r in judge_urls(pages.where("page_id < 3")).collect()} == {"allow"}


def test_whole_table_and_scores_of_labelled_urls(spark, data_dir):
    """The trees, asked about the URLs that rules label, mostly agree with the rules."""
    pages = spark.read.parquet(f"{data_dir}/sf0.1/pages.parquet")
    check(pages, dict(pages.select("page_id", "url").collect()))
    labelled = [r for r in judge_urls(pages).collect() if r["rule"]]
    right = sum((r["blocked_score"] >= 0.5) == (r["verdict"] == "block") for r in labelled)
    assert right > 0.9 * len(labelled)
    assert urlsplit(pages.first()["url"]).hostname
