"""From landed documents to the clean reading table.

The cleaning path is one lazy plan: parse every copy where it is read, keep the
typed values of the latest copy per path, reject broken documents whole, explode
the ``list`` entries, keep timed entries, flatten to the fourteen clean columns,
and keep the last reading per (city, second).

Shuffles: picking the latest copy moves typed values, never the JSON text;
keep-last moves the flat readings by their key. Every aggregation combines
map-side, so a hot path or a hot city is reduced before it crosses the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brume.functions.json_rules import rejection_reason, typed_entries
from brume.functions.timefmt import epoch_to_iso
from brume.schemas import CLEAN_COLUMNS, MEASURES

FLAT_COLUMNS = ["source_path", "pos", *CLEAN_COLUMNS]


def latest_copies(raw: DataFrame) -> DataFrame:
    """One row per ``source_path``: the copy with the greatest ``landed_at``.

    Copies equal in path and landing time are identical; ties are broken by the
    body text so the result never depends on row order.
    """
    latest = F.max(F.struct("landed_at", "body")).alias("_latest")
    return raw.groupBy("source_path").agg(latest).select(
        "source_path", F.col("_latest.landed_at").alias("landed_at"), F.col("_latest.body").alias("body")
    )


def _with_verdict(docs: DataFrame) -> DataFrame:
    """Adds the ``_meta`` and ``list`` variants, the typed entries and the verdict to ``doc``."""
    entries = F.struct(F.try_variant_get("doc", "$.list", "array<variant>").alias("list"))
    typed = F.struct(typed_entries("raw.list").alias("entries"))
    return (
        docs.select("*", F.variant_get("doc", "$._meta", "variant").alias("meta"),
                    F.variant_get("doc", "$.list", "variant").alias("lst"), entries.alias("raw"))
        .select("*", F.inline(F.array(typed)))
        .withColumn("codes", F.col("entries.code"))
        .withColumn("reason", rejection_reason())
    )


_META = {"ville": ("ville", "string"), "pays": ("pays", "string"), "latitude": ("lat", "double"),
         "longitude": ("lon", "double"), "collected_at": ("collected_at", "string")}


def judge_copies(docs: DataFrame) -> DataFrame:
    """Every landed copy typed and judged by itself, row by row, so it also serves a stream.

    Columns: ``source_path``, ``landed_at``, ``content`` (a hash of the body), ``reason`` (NULL
    when accepted), the ``_meta`` values and ``entries``, the typed ``list``.

    The parse and the typed entries are outputs of one-row generators: the optimizer treats
    them as cheap and would otherwise copy them into every rule that reads the document.
    """
    one = F.array(F.struct(F.try_parse_json("body").alias("doc")))
    parsed = _with_verdict(docs.select("source_path", "landed_at", "body", F.inline(one)))
    return parsed.select(
        "source_path", "landed_at", F.xxhash64("body").alias("content"), "reason",
        *[F.try_variant_get("meta", f"$.{field}", kind).alias(name) for name, (field, kind) in _META.items()],
        "entries",
    )


def parse_variant(docs: DataFrame, keys: tuple[str, ...] = ("source_path",)) -> DataFrame:
    """Typed documents with their verdict, one per ``keys`` (the latest copy).

    Accepts landed copies ``(source_path, landed_at, body)``; without ``landed_at``
    every row must be a distinct path. Columns: those of ``judge_copies`` but
    ``content``, and ``accepted``.
    """
    if "landed_at" not in docs.columns:
        docs = docs.withColumn("landed_at", F.lit(None).cast("timestamp"))
    typed = judge_copies(docs)
    latest = F.max(F.struct(*[c for c in typed.columns if c not in keys])).alias("_latest")
    return typed.groupBy(*keys).agg(latest).select(*keys, "_latest.*").drop("content").withColumn(
        "accepted", F.col("reason").isNull())


def parse_documents(docs: DataFrame) -> DataFrame:
    """Typed summary of each document and whether it is accepted whole.

    Input: landed copies ``(source_path, [landed_at,] body)``; the latest copy of a path counts.
    """
    return parsed_summary(parse_variant(docs))


def parsed_summary(parsed: DataFrame) -> DataFrame:
    """``parse_documents`` over documents already parsed by ``parse_variant``."""
    return parsed.select(
        "source_path",
        "accepted",
        *[F.when(F.col("accepted"), F.col(name)).alias(name) for name in _META],
        F.when(F.col("accepted"), F.coalesce(F.size("entries"), F.lit(0))).cast("int").alias("n_entries"),
    )


def rejects_of(parsed: DataFrame) -> DataFrame:
    """``(source_path, reason)`` of the rejected documents of a parsed frame."""
    return parsed.filter(~F.col("accepted")).select("source_path", "reason")


def reject_documents(docs: DataFrame) -> DataFrame:
    """``(source_path, reason)`` of every document set aside whole."""
    return rejects_of(parse_variant(docs))


def explode_measurements(docs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per ``list`` entry of each accepted document, numbered from 0.

    Entries without ``dt`` are included; an absent or empty list gives no rows.
    Values pass unchanged; a missing value, ``main`` or ``components`` is NULL.
    """
    return explode_parsed(parse_variant(docs), carry)


def explode_parsed(parsed: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """``explode_measurements`` over documents already parsed by ``parse_variant``."""
    return parsed.select(
        "source_path", *carry, "ville", "pays", "latitude", "longitude",
        F.posexplode(F.when(F.col("accepted"), F.col("entries"))).alias("pos", "e"),
    ).select("source_path", *carry, "pos", "ville", "pays", "latitude", "longitude", "e.dt", "e.aqi", *[f"e.{m}" for m in MEASURES])


def outcomes(parsed: DataFrame) -> DataFrame:
    """Both results of the cleaning path in one pass over parsed documents.

    One row per rejected document (``reason`` set, reading columns NULL) and one
    row per timed entry of an accepted document (``reason`` NULL), flattened to
    the clean columns with ``source_path`` and ``pos``. The rows are plain
    columns, so a job that needs both rejects and readings can cache this
    instead of the much wider parsed documents.
    """
    nothing = F.array(F.lit(None).cast(parsed.schema["entries"].dataType.elementType))
    items = F.when(F.col("accepted"), F.col("entries")).otherwise(nothing)
    located = [F.when(F.col("accepted"), F.col(c)).alias(c) for c in ("ville", "pays", "latitude", "longitude")]
    exploded = parsed.select("source_path", "reason", *located, F.posexplode(items).alias("pos", "e"))
    rejected = F.col("reason").isNotNull()
    return exploded.filter(rejected | F.col("e.dt").isNotNull()).select(
        "source_path", "reason", F.when(~rejected, F.col("pos")).alias("pos"),
        "ville", "pays", "latitude", "longitude", epoch_to_iso("e.dt").alias("timestamp_utc"),
        "e.aqi", *[f"e.{m}" for m in MEASURES],
    )


def filter_timed(entries: DataFrame) -> DataFrame:
    """Entries that carry a time; ``dt = 0`` stays and values are never range-checked."""
    return entries.filter(F.col("dt").isNotNull())


def flatten_measurements(timed: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """The fourteen clean columns plus ``source_path`` and ``pos``, time as UTC text."""
    return timed.select(
        "source_path", *carry, "pos", "ville", "pays", "latitude", "longitude",
        epoch_to_iso("dt").alias("timestamp_utc"), "aqi", *MEASURES,
    )


def readings(docs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Flat timed readings of every accepted document: parse, explode, filter, flatten."""
    return readings_of(parse_variant(docs), carry)


def readings_of(parsed: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """``readings`` over documents already parsed by ``parse_variant``."""
    return flatten_measurements(filter_timed(explode_parsed(parsed, carry)), carry)


def union_feeds(flat: DataFrame) -> DataFrame:
    """Readings of snapshot and history documents as one bag; duplicates stay for keep-last."""
    return flat.filter(F.col("source_path").rlike("_(current|history)_"))


def dedup_keep_last(flat: DataFrame, keys: tuple[str, ...] = ("ville", "timestamp_utc"),
                    order: tuple[str, ...] = ("source_path", "pos"),
                    columns: list[str] | None = None) -> DataFrame:
    """Keeps the whole row with the greatest ``order`` per key; null keys are equal.

    A max over a struct led by the order columns: it aggregates partially before
    the shuffle, so a key repeated across many files costs one row per task.
    """
    cols = columns or CLEAN_COLUMNS
    payload = [c for c in cols if c not in keys]
    winner = F.max(F.struct(*order, *payload)).alias("_w")
    return flat.groupBy(*keys).agg(winner).select(
        *[F.col(c) if c in keys else F.col(f"_w.{c}").alias(c) for c in cols]
    )


def clean_table(raw: DataFrame, keys: tuple[str, ...] = ("ville", "timestamp_utc")) -> DataFrame:
    """The clean table from landed document copies: one row per key."""
    return dedup_keep_last(readings_of(parse_variant(raw)), keys=keys)


def sort_chronological(clean: DataFrame) -> DataFrame:
    """Export order: instant text, then city in code-point order with nulls last."""
    return clean.orderBy(F.col("timestamp_utc").asc(), F.col("ville").asc_nulls_last())


def coverage_summary(clean: DataFrame) -> DataFrame:
    """Readings, distinct non-null cities, first and last instant text."""
    return clean.agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("ville").alias("cities"),
        F.min("timestamp_utc").alias("first"),
        F.max("timestamp_utc").alias("last"),
    )


def epoch_iso_pairs(timed: DataFrame) -> DataFrame:
    """One row per distinct ``dt`` with its UTC text."""
    return timed.select("dt").distinct().select("dt", epoch_to_iso("dt").alias("iso"))
