"""Document rules as variant expressions.

A body is parsed once into a VARIANT (``try_parse_json``, which reads the first
complete value and ignores trailing text). Every rule is then a lookup in that
binary value: an explicit JSON null is a variant null, a missing key is SQL NULL,
and ``schema_of_variant`` names the JSON kind of a value, so integer tokens
(BIGINT) are told apart from fractional ones (DECIMAL, DOUBLE).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from brume.functions.timefmt import MAX_EPOCH_SECONDS, MIN_EPOCH_SECONDS
from brume.schemas import MEASURES


def _present_null(x: str) -> str:
    return f"({x} IS NOT NULL AND is_variant_null({x}))"


def _is_object(x: str) -> str:
    # Casting to an empty struct succeeds exactly for objects and reads no field.
    return f"(try_variant_get({x}, '$', 'struct<>') IS NOT NULL)"


def _kind_ok(x: str, kinds: tuple[str, ...]) -> str:
    """A leaf is fine when absent, null, or of one of the JSON kinds (named by their first three letters)."""
    return f"coalesce(substring(schema_of_variant({x}), 1, 3) IN ('VOI', {str(kinds)[1:-1].rstrip(',')}), true)"


_TEXT, _INTEGER, _NUMBER = ("STR",), ("BIG",), ("BIG", "DOU", "FLO", "DEC")


def _container_bad(x: str) -> str:
    """main or components of a timed entry: present but null or not an object."""
    return f"({x} IS NOT NULL AND (is_variant_null({x}) OR NOT {_is_object(x)}))"


def _meta_types_bad(meta: str) -> str:
    checks = [_kind_ok(f"variant_get({meta}, '$.{k}')", _TEXT) for k in ("ville", "pays", "collected_at")]
    checks += [_kind_ok(f"variant_get({meta}, '$.{k}')", _NUMBER) for k in ("lat", "lon")]
    return "NOT (" + " AND ".join(checks) + ")"


# Per-entry verdicts, worst first: 1 null or not an object, 2 a timed entry's
# main or components null or not an object, 3 a bad dt, 4 a mistyped value.
_ENTRY_REASONS = {
    1: "list entry is null or not an object",
    2: "timed entry has null or non-object main or components",
    3: "dt is not integer epoch seconds within years 1 to 9999",
    4: "timed entry value has the wrong type",
}


#: Mark of a timed entry whose containers are fine and whose values are still to be judged.
_OPEN = 9


#: Schema of a ``list`` whose entries have no mistyped value. Nulls don't show in it.
_SOUND = (r"ARRAY<OBJECT<components: OBJECT<((" + "|".join(MEASURES) + r"): (BIGINT|DOUBLE|FLOAT|DECIMAL\(\d+,\d+\))(, )?)+>, "
          r"dt: BIGINT, main: OBJECT<aqi: BIGINT>>>")
_ENTRY = f"struct<dt: bigint, main: struct<aqi: int>, components: struct<{', '.join(f'{m}: double' for m in MEASURES)}>>"


def typed_entries(entries: str = "entries", lst: str = "lst", body: str = "body") -> Column:
    """The ``list`` entries as structs: their typed values and a verdict ``code`` (0 when fine).

    Most lists are sound: their schema as a whole shows it, and one cast types them. The
    entries of any other list are judged one by one.
    """
    cast = f"try_variant_get({lst}, '$', 'array<{_ENTRY}>')"
    flat = "".join(f", '{m}', e.components.{m}" for m in MEASURES)
    sound = F.expr(f"transform({cast}, e -> named_struct('code', 0, 'dt', e.dt, 'aqi', e.main.aqi{flat}))")
    times = F.expr(f"try_variant_get({lst}, '$', 'array<struct<dt: bigint>>').dt")
    in_range = (F.array_min(times) >= MIN_EPOCH_SECONDS) & (F.array_max(times) <= MAX_EPOCH_SECONDS)
    is_sound = ~F.contains(F.col(body), F.lit("null")) & F.schema_of_variant(F.col(lst)).rlike(f"^{_SOUND}$") & in_range
    return F.when(is_sound, sound).otherwise(_judged_entries(entries))


def _judged_entries(entries: str) -> Column:
    """``typed_entries`` entry by entry.

    Every value is looked up once, as a variant; judging and typing then read that value.
    """
    values = "".join(f", '{m}', variant_get(variant_get(e, '$.components'), '$.{m}')" for m in MEASURES)
    state = f"""CASE
      WHEN is_variant_null(e) OR NOT {_is_object('e')} THEN 1
      WHEN variant_get(e, '$.dt') IS NULL OR is_variant_null(variant_get(e, '$.dt')) THEN 0
      WHEN {_container_bad("variant_get(e, '$.main')")} OR {_container_bad("variant_get(e, '$.components')")} THEN 2
      ELSE {_OPEN} END"""
    taken = f"named_struct('state', {state}, 'dt', variant_get(e, '$.dt'), 'aqi', variant_get(e, '$.main.aqi'){values})"
    seconds = "coalesce(try_variant_get(r.dt, '$', 'bigint'), 0)"
    code = f"""CASE
      WHEN r.state <> {_OPEN} THEN r.state
      WHEN schema_of_variant(r.dt) <> 'BIGINT' OR {seconds} NOT BETWEEN {MIN_EPOCH_SECONDS} AND {MAX_EPOCH_SECONDS} THEN 3
      WHEN {_kind_ok('r.aqi', _INTEGER)} AND {' AND '.join(_kind_ok(f'r.{m}', _NUMBER) for m in MEASURES)} THEN 0
      ELSE 4 END"""
    typed = "".join(f", '{m}', try_variant_get(r.{m}, '$', 'double')" for m in MEASURES)
    judged = f"named_struct('code', {code}, 'dt', try_variant_get(r.dt, '$', 'bigint'), 'aqi', try_variant_get(r.aqi, '$', 'int'){typed})"
    return F.expr(f"transform(transform({entries}, e -> {taken}), r -> {judged})")


def rejection_reason(body: str = "body", doc: str = "doc", meta: str = "meta",
                     lst: str = "lst", codes: str = "codes") -> Column:
    """Name of the first broken rule, or NULL for an accepted document.

    Expects columns: the raw ``body`` text, ``doc`` = try_parse_json(body),
    ``meta`` and ``lst`` = the ``_meta`` and ``list`` variants, and ``codes`` = the
    codes of its ``typed_entries`` (NULL when ``list`` is not an array).
    """
    when_codes = "\n".join(
        f"      WHEN array_contains({codes}, {k}) THEN '{v}'" for k, v in _ENTRY_REASONS.items() if k < 4)
    sql = f"""
    CASE
      WHEN {doc} IS NULL THEN 'not complete JSON text'
      WHEN NOT ({body} RLIKE '^\\\\s*\\\\{{') THEN 'root is not a JSON object'
      WHEN {_present_null(meta)} THEN '_meta is null'
      WHEN {meta} IS NOT NULL AND NOT {_is_object(meta)} THEN '_meta is not an object'
      WHEN {_present_null(lst)} THEN 'list is null'
      WHEN {lst} IS NOT NULL AND {codes} IS NULL THEN 'list is not an array'
{when_codes}
      WHEN {meta} IS NOT NULL AND {_meta_types_bad(meta)} THEN '_meta value has the wrong type'
      WHEN array_contains({codes}, 4) THEN '{_ENTRY_REASONS[4]}'
    END
    """
    return F.expr(sql)


def is_json_object(body: Column | str) -> Column:
    """True when the text parses and its first value is a JSON object."""
    b = F.col(body) if isinstance(body, str) else body
    return F.try_parse_json(b).isNotNull() & b.rlike(r"^\s*\{")
