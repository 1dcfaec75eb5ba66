"""Type-exact access to JSON text held in a column, kept inside the JVM.

Messages and export lines are parsed once into Spark's ``VARIANT`` and then
read field by field. Every accessor checks the JSON type first, so a number
written as a string, or a string where a number is expected, yields null
instead of being coerced.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_FLOAT_TYPES = ("DOUBLE", "FLOAT")


def _in_array(text: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))


def _in_object(text: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit("}")))


# The parser stops after the first JSON value and ignores what follows. Text that
# parses both between brackets and as the value of a key is exactly one value:
# whatever could end one of the two early is an error in the other.

def parse_object(text: Column) -> Column:
    """Parse text as JSON; null unless the whole text is one JSON object.

    Of a repeated key the last value counts (see :func:`contrail.session.pin_settings`).
    """
    is_object = text.rlike(r"^[ \t\r\n]*\{") & _in_object(text).isNotNull()
    return F.when(is_object, F.variant_get(_in_array(text), "$[0]", "variant"))


def is_json(text: Column) -> Column:
    """True when the whole text is one JSON document (object, array, string, number, literal)."""
    return F.coalesce(_in_object(text).isNotNull() & _in_array(text).isNotNull(), F.lit(False))


def _path(key: str | tuple[str, ...]) -> str:
    """JSON path of a key, or of a tuple of nested keys."""
    keys = (key,) if isinstance(key, str) else key
    return "$" + "".join(f"['{k}']" for k in keys)


def json_kind(obj: Column, key: str) -> Column:
    """Variant type name of ``key``: STRING, BIGINT, DECIMAL(p,s), VOID (JSON null) ...; null if absent."""
    return F.schema_of_variant(F.variant_get(obj, _path(key), "variant"))


def json_string(obj: Column, key: str) -> Column:
    """The key's value if it is a JSON string, else null."""
    return F.when(json_kind(obj, key) == "STRING", F.variant_get(obj, _path(key), "string"))


def is_json_number(obj: Column, key: str) -> Column:
    kind = json_kind(obj, key)
    return kind.isin(*_INTEGER_TYPES, *_FLOAT_TYPES) | kind.startswith("DECIMAL")


def json_double(obj: Column, key: str) -> Column:
    """The key's value as a double if it is a JSON number, else null."""
    return F.when(is_json_number(obj, key), F.try_variant_get(obj, _path(key), "double"))


def json_int(obj: Column, key: str) -> Column:
    """The key's value as an int if it is a JSON integer, else null."""
    kind = json_kind(obj, key)
    return F.when(kind.isin(*_INTEGER_TYPES), F.try_variant_get(obj, _path(key), "int"))


def non_empty_string(obj: Column, key: str) -> Column:
    """The key's value if it is a non-empty JSON string, else null."""
    value = json_string(obj, key)
    return F.when(F.length(value) > 0, value)


def message_text(value: Column) -> Column:
    """UTF-8 text of a binary message value; invalid byte sequences become U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))
