"""Verdicts on URLs: explicit rules first, boosted trees on lexical features for the rest.

The rules label the URLs they fit. Gradient-boosted trees learn from a bounded sample of
those and judge the URLs that no rule fits. Features come from the URL text alone, and
from how often its host suffix and its first folder are seen and blocked in all URLs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brume.llm.staging import materialize

#: (verdict, host and path prefix). The longest fitting rule decides.
RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
#: The trees learn from at most this many labelled URLs, drawn by hash.
TRAINING_ROWS = 20_000
FEATURES = (
    "length", "host_length", "depth", "digit_ratio", "entropy", "parameters", "labels_in_host", "hyphens",
    "suffix_seen", "suffix_blocked", "section_seen", "section_blocked",
)


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``; A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(host, upper, lower), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]], value: int) -> Column:
    """Entry ``value`` (0 verdict, 1 rule text) of the longest rule that fits, else null.

    A rule fits its host and all subdomains, where the path starts with the rule's.
    """
    found = []
    for rule in sorted(rules, key=lambda r: -len(r[1])):
        domain, slash, rest = rule[1].partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        found.append(F.when(fits, F.lit(rule[value])))
    return F.coalesce(*found, F.lit(None).cast("string"))


def _lexical(pages: DataFrame) -> DataFrame:
    """Adds the lexical features of ``url``, ``host`` and ``path``."""
    url = F.coalesce("url", F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))
    share = lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / size
    entropy = F.aggregate(
        F.array_distinct(F.filter(F.split(url, ""), lambda c: c != "")),
        F.lit(0.0),
        lambda total, c: total - share(c) * F.log2(share(c)),
    )
    return pages.withColumns(
        {
            "length": F.length(url).cast("double"),
            "host_length": F.length("host").cast("double"),
            "depth": F.regexp_count("path", F.lit("/[^/]")).cast("double"),
            "digit_ratio": F.regexp_count(url, F.lit("[0-9]")) / size,
            "entropy": entropy,
            "parameters": F.regexp_count(url, F.lit("[?&][^=&#]+=")).cast("double"),
            "labels_in_host": F.regexp_count("host", F.lit("[^.]+")).cast("double"),
            "hyphens": F.regexp_count("host", F.lit("-")).cast("double"),
            "suffix": F.substring_index("host", ".", -1),
            "section": F.regexp_extract("path", "^/([^/]*)/", 1),
        }
    )


def judge_urls(
    pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, trees: int = 10, training_rows: int = TRAINING_ROWS
) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_score`` of every page.

    A null URL, or one without ``://``, has an empty host and path; the trees judge it like
    any other. Where the rules label no URL, or all of them alike, there is nothing to
    learn, and URLs without a rule get the one verdict seen, or ``allow``.
    """
    urls = (
        pages.select("page_id", "url")
        .withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
        .withColumns({"rule": fitting_rule(F.col("host"), F.col("path"), rules, 1),
                      "label": fitting_rule(F.col("host"), F.col("path"), rules, 0)})
    )
    lexical = _lexical(urls)
    blocked = (F.col("label") == "block").cast("double")
    ready = lexical
    for part in ("suffix", "section"):
        shares = lexical.groupBy(part).agg(
            F.log1p(F.count(F.lit(1))).alias(f"{part}_seen"),
            ((F.coalesce(F.sum(blocked), F.lit(0.0)) + 1) / (F.count("label") + 2)).alias(f"{part}_blocked"),
        )
        ready = ready.join(materialize(shares, part), part)
    ready = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(ready)
    sample = (
        ready.where("label IS NOT NULL")
        .select("features", blocked.alias("blocked"), F.xxhash64("url").alias("draw"))
        .orderBy("draw")
        .limit(training_rows)
        .select("features", "blocked")
        .cache()
    )
    try:
        seen = [r[0] for r in sample.select("blocked").distinct().collect()]
        if len(seen) < 2:
            score = F.lit(seen[0] if seen else 0.0)
        else:
            booster = GBTClassifier(labelCol="blocked", maxIter=trees, maxDepth=4, maxBins=32, seed=7)
            ready = booster.fit(sample).transform(ready)
            score = vector_to_array("probability")[1]
    finally:
        sample.unpersist()
    learned = F.when(score >= 0.5, "block").otherwise("allow")
    return ready.select(
        "page_id", "host", "path", "rule", F.coalesce("label", learned).alias("verdict"), score.alias("blocked_score")
    )
