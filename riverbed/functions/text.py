"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space at either end, as Python's str.strip removes it.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip(col: Column) -> Column:
    """Remove white space (tabs and newlines included) from both ends."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def blank_to_null(col: Column) -> Column:
    """Stripped text, NULL when nothing is left."""
    return F.nullif(strip(col), F.lit(""))


def clean_text(col: Column, fallback: str) -> Column:
    """Stripped text, or ``fallback`` when the value is NULL or blank."""
    return F.coalesce(blank_to_null(col), F.lit(fallback))


def slug(col: Column) -> Column:
    """File-name-safe id: stripped, lower-cased, each run of characters outside
    ``[a-zA-Z0-9_-]`` replaced by ``-``, ``-`` trimmed from both ends, and
    ``unknown`` when nothing is left. NULL counts as empty text."""
    lowered = F.lower(strip(F.coalesce(col, F.lit(""))))
    dashed = F.regexp_replace(lowered, r"[^a-zA-Z0-9_-]+", "-")
    trimmed = F.regexp_replace(dashed, r"^-+|-+$", "")
    return F.when(trimmed == "", F.lit("unknown")).otherwise(trimmed)


def code_points(col: Column) -> Column:
    """Length in Unicode code points (Spark's ``char_length``)."""
    return F.char_length(col)
