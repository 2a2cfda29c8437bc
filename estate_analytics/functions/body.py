"""Reading JSON request bodies without losing the difference between absent,
null, text and number.

A typed JSON read turns an absent field and an explicit null into the same
null, and turns ``"45.5"`` into a number. Patches need the first distinction
and validation the second, so bodies are parsed into a VARIANT, and keys and
values both come from it. A body must be one whole JSON value: text after it,
single quotes or a repeated key make it unreadable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def body_keys(body: Column | str = "body") -> Column:
    """Top-level keys of a JSON object body (null values included); null if not an object."""
    return F.map_keys(F.try_variant_get(parsed(body), "$", "map<string,variant>"))


def is_object(body: Column | str = "body") -> Column:
    return F.coalesce(body_keys(body).isNotNull(), F.lit(False))


def parsed(body: Column | str = "body") -> Column:
    """The body as a VARIANT; null unless the whole text is one JSON value.

    The parser ignores what follows a value. No text but a single value is
    complete both inside brackets and as a member of an object.
    """
    b = F.col(body) if isinstance(body, str) else body
    listed = F.try_parse_json(F.concat(F.lit("["), b, F.lit("]")))
    member = F.try_parse_json(F.concat(F.lit('{"body":'), b, F.lit("}")))
    return F.when(listed.isNotNull(), F.try_variant_get(member, "$.body", "variant"))


def has_key(keys: Column, field: str) -> Column:
    return F.coalesce(F.array_contains(keys, F.lit(field)), F.lit(False))


def json_type(v: Column, field: str) -> Column:
    """Variant type name of a field: 'STRING', 'BIGINT', 'DECIMAL(3,1)', 'VOID' (null)...

    Null when the field is absent.
    """
    return F.schema_of_variant(F.try_variant_get(v, f"$.{field}", "variant"))


def is_number(v: Column, field: str) -> Column:
    return F.coalesce(json_type(v, field).rlike(NUMBER_TYPES), F.lit(False))


def is_text(v: Column, field: str) -> Column:
    return F.coalesce(json_type(v, field) == "STRING", F.lit(False))


def is_json_null(v: Column, field: str) -> Column:
    return F.coalesce(json_type(v, field) == "VOID", F.lit(False))


def get_as(v: Column, field: str, dtype: str) -> Column:
    """The field cast to ``dtype``; null when absent, null or not castable."""
    return F.try_variant_get(v, f"$.{field}", dtype)


def text_value(v: Column, field: str) -> Column:
    """The field as text: strings as is, numbers as their JSON text."""
    return F.try_variant_get(v, f"$.{field}", "string")
