"""Typed fields out of JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_int(col: Column, field: str) -> Column:
    """Integer field of a JSON object held as text.

    JSON integers and integer text both read; a missing field or JSON null is
    NULL; a fractional or non-numeric value fails the job (ANSI cast)."""
    return F.get_json_object(col, f"$.{field}").cast("int")


def json_text(col: Column, field: str) -> Column:
    """Scalar field of a JSON object as text (strings unquoted)."""
    return F.get_json_object(col, f"$.{field}")


def json_fragment(variant: Column, path: str) -> Column:
    """JSON text of the value at ``path`` of a variant; the text ``null`` when
    it is missing or JSON null, never SQL NULL."""
    return F.coalesce(F.to_json(F.try_variant_get(variant, path, "variant")), F.lit("null"))
