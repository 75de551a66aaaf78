"""Strict-JSON field extraction as JVM-side column expressions.

``get_json_object`` and ``from_json`` are lenient (single quotes, trailing
text, silent type conversion).  These helpers parse with
``try_parse_json`` into a VARIANT, which rejects single quotes, truncation,
non-finite numbers and repeated keys, additionally refuse text after the
object, and read members only when their JSON type is the one asked for.  Each text is
parsed as few times as that takes; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Variant type names that come from JSON numbers; integers without fraction
# or exponent parse as BIGINT when in range.
_NUMERIC_TYPES = ("BIGINT", "DOUBLE", "FLOAT")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _once(value: Column, use) -> Column:
    """``use(value)``, where ``value`` is computed once however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def parse_object(col: Column | str) -> Column:
    """VARIANT of the text when it is exactly one strict JSON object, else null.

    The parser stops after the first value and overlooks what follows.  Text
    that holds more than one object isn't a value inside a larger JSON text
    either: as the only element of an array, and as a member of an object.
    """
    t = F.trim(_c(col), F.lit("\t\n\r "))
    elements = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), t, F.lit("]"))), "$", "array<variant>")
    member = F.try_parse_json(F.concat(F.lit('{"v":'), t, F.lit("}")))
    return F.when(t.startswith("{") & member.isNotNull(), _once(elements, lambda e: F.when(F.size(e) == 1, e[0])))


def _member(v: Column, path: str, good, kind: str) -> Column:
    """Member at ``path`` as ``kind`` when ``good`` holds for its variant type, else null."""
    return _once(F.variant_get(v, path, "variant"), lambda m: F.when(good(F.schema_of_variant(m)), F.try_variant_get(m, "$", kind)))


def json_int(v: Column, path: str) -> Column:
    """Member at ``path`` as bigint when it is a JSON integer in range, else null."""
    return _member(v, path, lambda t: t == "BIGINT", "bigint")


def json_string(v: Column, path: str) -> Column:
    """Member at ``path`` when it is a JSON string, else null."""
    return _member(v, path, lambda t: t == "STRING", "string")


def json_number(v: Column, path: str) -> Column:
    """Member at ``path`` as double when it is any JSON number, else null."""
    return _member(v, path, lambda t: t.isin(*_NUMERIC_TYPES) | t.startswith("DECIMAL"), "double")


def json_array_size(v: Column, path: str) -> Column:
    """Number of elements of the member at ``path`` when it is a JSON array, else null."""
    return F.array_size(F.try_variant_get(v, path, "array<variant>"))


def json_int_member(col: Column | str, key: str) -> Column:
    """Top-level member ``key`` of a JSON object text as bigint (integers only)."""
    return json_int(parse_object(col), f"$.{key}")


def json_object_size(col: Column | str) -> Column:
    """Number of top-level members when the text is a strict JSON object, else null."""
    v = parse_object(col)
    return F.when(v.isNotNull(), F.size(F.json_object_keys(F.trim(_c(col), F.lit("\t\n\r ")))))
