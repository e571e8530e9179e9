"""JSON inspection on Spark's VARIANT type.

Provider payloads are parsed once into VARIANT, which keeps each value's JSON
type. That lets validation tell a JSON number from numeric-looking text, an
absent key from an explicit ``null``, and ``false`` from ``null`` -- all of
which a typed ``from_json`` collapses into NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_json_text(c: Column | str) -> Column:
    """Text to VARIANT; NULL when the text is NULL or not valid JSON."""
    return F.try_parse_json(_col(c))


def json_kind(v: Column | str) -> Column:
    """JSON type of a VARIANT value: ``object``, ``array``, ``string``,
    ``number``, ``boolean`` or ``null``; SQL NULL when the value is absent."""
    return kind_of_schema(F.schema_of_variant(_col(v)))


_KIND_NAMES = (("STRING", "string"), ("BOOLEAN", "boolean"), ("VOID", "null"), ("OBJECT", "object"),
               ("ARRAY", "array"))


def kind_of_schema(s: Column) -> Column:
    """JSON type named by a ``schema_of_variant`` result (see ``json_kind``):
    one literal-map lookup on the leading type word; numeric types (BIGINT,
    DECIMAL, DOUBLE) map to ``number``."""
    names = F.create_map(*[F.lit(x) for pair in _KIND_NAMES for x in pair])
    word = F.substring_index(s, "<", 1)
    return F.when(s.isNotNull(), F.coalesce(F.try_element_at(names, word), F.lit("number")))


def is_json_number(v: Column | str) -> Column:
    """True when the VARIANT value is a JSON number."""
    return json_kind(v) == "number"


def is_truthy(v: Column | str) -> Column:
    """Truth of a JSON value as a flag: ``true``, a non-zero number, or a
    non-empty string, array or object. Absent and ``null`` are false."""
    v = _col(v)
    kind = json_kind(v)
    return (
        F.when(kind == "boolean", F.try_variant_get(v, "$", "boolean"))
        .when(kind == "number", F.try_variant_get(v, "$", "double") != 0)
        .when(kind == "string", F.length(F.try_variant_get(v, "$", "string")) > 0)
        .when(kind == "array", F.size(F.try_variant_get(v, "$", "array<variant>")) > 0)
        .when(kind == "object", F.size(F.try_variant_get(v, "$", "map<string,variant>")) > 0)
        .otherwise(F.lit(False))
    )
