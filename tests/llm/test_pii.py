"""Personal-data spans against a plain re-statement of the patterns. All contact data is made up."""

import hashlib
import re

import pytest

from brume.llm.pii import find_personal_data, personal_data_report

TEXTS = [
    None,
    "",
    "write to a.b+c@mail1.example.com or x@y.z_q@r.s, not to a@b",
    "hosts 10.0.0.1, 1.2.3.4.5.6.7.8, 999.1.1.1, 000255.1.1.01 and 1.2.3",
    "cards 4111 1111 1111 1111, 4111-1111-1111-1112, 4111111111111111 4 and 12",
    "call +1 (603) 555-8791 or +49 30 1234; +1 +2 3",
    "é🙂 a@b.example 🙂 10.1.1.1",
    "my bank account is GB82 WEST 1234 5698 7654 32, not GB83 WEST 1234 5698 7654 32",
    "phone 603-555-8791, part no 603-555-8791 of a list that goes on and on without any such word",
    "9" * 3000 + " " + "a" * 20000 + "@",
    "1 " * 3000,
]


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def plain(text):
    """Base kinds by re.finditer on the plain patterns; long runs are skipped by the caller."""
    digits = lambda s: re.sub("[^0-9]", "", s)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(digits(s)) <= 19 and luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(digits(s)) <= 15),
    }
    return [f"{k}:{m.start()}:{m.end()}" for k, (p, ok) in rules.items() for m in re.finditer(p, text) if ok(m[0])]


@pytest.fixture(scope="module")
def report(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    return {r["doc_id"]: r for r in personal_data_report(docs).collect()}


def test_base_spans_equal_the_plain_patterns(report):
    for i, text in enumerate(TEXTS):
        want = plain(text or "") if len(text or "") < 10000 else []
        row = report[i]
        firm = [s for s in row["spans"].split(",") if s and s.split(":")[0] in ("email", "ip", "card", "phone")]
        assert firm == want, text
        assert row["base_sha256"] == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert row["n_email"] == sum(s.startswith("email") for s in want)


def test_weak_kinds_need_checksum_and_context(report):
    assert report[7]["spans"] == "iban:19:46"
    assert report[8]["spans"] == "national_phone:6:18"


def test_whole_table_equals_the_plain_patterns(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    texts = dict(docs.select("doc_id", "text").collect())
    got = {r["doc_id"]: r["base_sha256"] for r in personal_data_report(docs).collect()}
    assert got == {i: hashlib.sha256(",".join(plain(t or "")).encode()).hexdigest() for i, t in texts.items()}


def test_empty_table_and_clashing_columns(spark):
    odd = spark.createDataFrame([("a@b.example", 1, "x")], "text string, pii int, start string")
    assert find_personal_data(odd).first()["pii"][0]["end"] == 11
    assert find_personal_data(odd.limit(0)).count() == 0
