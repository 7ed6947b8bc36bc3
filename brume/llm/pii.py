"""Personal data in texts: patterns propose spans, checksums confirm them, context adjusts.

Everything is a column expression, so the scan stays in the JVM and needs no exchange.
A kind's matches are the leftmost non-overlapping ones. Their positions follow from the
lengths of the text pieces between them, since ``split`` and ``regexp_extract_all`` walk
the same matches.

Two sorts of kinds exist. *Firm* kinds (email, ip, card, phone) are decided by their
pattern and checksum alone. *Weak* kinds need more evidence: their score starts from the
pattern, and rises with a valid checksum and with a telling word near the span; only
spans of at least ``MIN_SCORE`` are reported.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A weak span counts from this score on.
MIN_SCORE = 0.7
#: Characters on either side of a span in which context words count.
NEARBY = 40

SPAN = "struct<kind:string,start:int,end:int,score:double>"


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _ip_parts(hit: Column) -> Column:
    part = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
    return hit.rlike(rf"^{part}(?:\.{part}){{3}}$")


def _luhn(hit: Column) -> Column:
    digits = _digits(hit)
    return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)


def _phone_length(hit: Column) -> Column:
    return F.length(_digits(hit)).between(8, 15)


def _mod97(hit: Column) -> Column:
    """Account numbers: the first four characters move to the end, letters count from A = 10."""
    plain = F.regexp_replace(hit, " ", "")
    moved = F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4)))

    def step(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code < 58, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

    return F.aggregate(F.split(moved, ""), F.lit(0), lambda r, c: F.when(c == "", r).otherwise(step(r, c))) == 1


@dataclass(frozen=True)
class Kind:
    """A sort of personal data: its pattern, its check, and for weak kinds the evidence."""

    name: str
    pattern: str
    #: A plain text without which the pattern can't match; saves the scan.
    needs: str
    valid: Callable[[Column], Column]
    score: float = 1.0
    context: str | None = None


#: Guards in front of the patterns let a match begin only where a run of its characters
#: begins, or right behind the last match. They drop no match, and they keep the scan of a
#: very long run linear.
KINDS = (
    Kind(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda hit: F.lit(True),
    ),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", ".", _ip_parts),
    Kind("card", r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9])++", "", _luhn),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", _phone_length),
    Kind(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9])",
        "",
        _mod97,
        score=0.75,
        context="iban|account|konto|compte|cuenta|bank",
    ),
    Kind(
        "national_phone",
        r"(?<![0-9(+])(?<!\+[0-9]{1,3}[\x20.-]{0,2})\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
        "",
        lambda hit: F.lit(True),
        score=0.4,
        context="phone|tel|call|mobile|fax|anruf|appel|llam",
    ),
)
FIRM = tuple(k.name for k in KINDS if k.context is None)


def _spans(kind: Kind, text: Column, pieces: Column) -> Column:
    """The accepted spans of one kind, in order, as an array of ``SPAN``."""
    hits = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))

    def proposal(before: Column, hit: Column) -> Column:
        score = F.lit(kind.score)
        if kind.context:
            near = F.lower(F.right(before, F.lit(NEARBY))).rlike(kind.context)
            score = score + F.when(near, 0.4).otherwise(0.0)
        ok = kind.valid(hit) & (score >= MIN_SCORE)
        return F.struct(F.length(before).alias("gap"), F.length(hit).alias("size"), ok.alias("ok"), score.alias("score"))

    found = F.zip_with(F.slice(pieces, F.lit(1), F.size(pieces) - 1), hits, proposal)
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def place(state: Column, hit: Column) -> Column:
        at = state["at"] + hit["gap"]
        span = F.struct(
            F.lit(kind.name).alias("kind"), at.alias("start"), (at + hit["size"]).alias("end"),
            F.least(hit["score"], F.lit(1.0)).alias("score"),
        )
        spans = F.when(hit["ok"], F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct((at + hit["size"]).alias("at"), spans.alias("spans"))

    return F.when(F.size(pieces) > 1, F.aggregate(found, start, place, lambda s: s["spans"])).otherwise(
        start["spans"]
    )


def find_personal_data(docs: DataFrame, text: str = "text", out: str = "pii") -> DataFrame:
    """Adds ``out``: an array of (kind, start, end, score), by kind as listed, then by start.

    Positions count code points from 0 and the end is exclusive. A null or empty text has
    an empty array. Other columns pass through; a column named ``out`` is replaced.
    """
    whole = F.coalesce(docs[text], F.lit(""))
    pieces = {}
    for kind in KINDS:
        cut = F.split(whole, kind.pattern, -1)
        has = whole.contains(kind.needs) if kind.needs else whole.rlike("[0-9]{2}|[0-9][ -][0-9]")
        pieces[f"_pii_{kind.name}"] = F.when(has, cut).otherwise(F.array(F.lit("")))
    return (
        docs.withColumns(pieces)
        .withColumn(out, F.concat(*(_spans(k, whole, F.col(f"_pii_{k.name}")) for k in KINDS)))
        .drop(*pieces)
    )


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document: counts of the firm kinds, a digest of their spans, and all spans as text."""
    found = find_personal_data(docs.select("doc_id", "text"))
    firm = F.filter("pii", lambda s: s["kind"].isin(*FIRM))
    kinds = F.transform("pii", lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in FIRM
    ]
    return found.select(
        "doc_id", *counts, F.sha2(span_text(firm), 256).alias("base_sha256"), span_text(F.col("pii")).alias("spans")
    )
