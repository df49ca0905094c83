"""Typed access to fields of JSON text lines.

Lines are parsed once into a VARIANT (``try_parse_json``: null for text
that is not valid JSON), so field tests and typed reads stay JVM-side and
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def parse_json(line: Column) -> Column:
    """A variant of the line, or null when it is not valid JSON."""
    return F.try_parse_json(line)


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def field_type(v: Column, name: str) -> Column:
    """The variant type name of a top-level field ('STRING', 'BIGINT', ...), null when absent."""
    return F.schema_of_variant(F.variant_get(v, _path(name), "variant"))


def string_field(v: Column, name: str) -> Column:
    """A top-level field when it is a JSON string, else null."""
    return F.when(field_type(v, name) == "STRING", F.try_variant_get(v, _path(name), "string"))


def is_number(v: Column, name: str) -> Column:
    t = field_type(v, name)
    return F.coalesce(t.isin(*NUMERIC_TYPES) | t.startswith("DECIMAL"), F.lit(False))


def typed_field(v: Column, name: str, type_: str) -> Column:
    """A field cast to ``type_``, null when absent or not castable."""
    return F.try_variant_get(v, _path(name), type_)


def _path(name: str) -> str:
    return "$['" + name.replace("'", "\\'") + "']"
