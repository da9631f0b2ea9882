"""JSON payloads of the audit log.

A payload is usable when it is a valid JSON object whose ``id`` is an
integer. ``json_object_keys`` returns null for anything but a complete JSON
object (truncated text included), and the variant type of ``$.id`` tells an
integer from a string or a decimal. Field presence is read from the key list,
so a present JSON null can be told from an absent field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def is_json(payload: Column) -> Column:
    """Whether the payload is one complete JSON value.

    The parser stops after the value, so text behind it only shows when the
    payload is read as a field with another field after it.
    """
    inside = F.concat(F.lit('{"payload":'), payload, F.lit(',"end":0}'))
    return F.coalesce(F.json_object_keys(inside) == F.array(F.lit("payload"), F.lit("end")), F.lit(False))


def keys(payload: Column) -> Column:
    """Top-level keys of a complete JSON object; null for anything else."""
    return F.when(is_json(payload), F.json_object_keys(payload))


def parsed(payload: Column) -> Column:
    """The payload as a variant (null when it is not valid JSON)."""
    return F.try_parse_json(payload)


def id_of(v: Column, key_list: Column) -> Column:
    """The integer id of a parsed payload, or null when the payload is unusable."""
    id_type = F.schema_of_variant(F.try_variant_get(v, "$.id", "variant"))
    usable = key_list.isNotNull() & id_type.isin(*INTEGER_TYPES)
    return F.when(usable, F.try_variant_get(v, "$.id", "bigint"))


def has_key(key_list: Column, name: str) -> Column:
    return F.coalesce(F.array_contains(key_list, F.lit(name)), F.lit(False))


def value_of(v: Column, name: str, dtype: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", dtype)
