"""Flag parsing, threshold tiers, ratio dominance and label expressions."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from riverbed.functions.text import strip

# Words read as booleans, as PostgreSQL reads boolean text: these exact words,
# plus any non-empty prefix of the words in the second list of each pair.
TRUE_WORDS = ("true", "yes", "on", "1")
TRUE_PREFIX_OF = ("true", "yes")
FALSE_WORDS = ("false", "no", "off", "0")
FALSE_PREFIX_OF = ("false", "no")


def _is_prefix_of(text: Column, words: Sequence[str]) -> Column:
    checks = [F.startswith(F.lit(w), text) for w in words]
    result = checks[0]
    for check in checks[1:]:
        result = result | check
    return (F.length(text) > 0) & result


def parse_bool_text(col: Column) -> Column:
    """Boolean from text, ignoring case and surrounding white space.

    NULL stays NULL; text that is neither true nor false fails the job."""
    text = F.lower(strip(col))
    is_true = text.isin(*TRUE_WORDS) | _is_prefix_of(text, TRUE_PREFIX_OF)
    is_false = text.isin(*FALSE_WORDS) | _is_prefix_of(text, FALSE_PREFIX_OF)
    return (
        F.when(col.isNull(), F.lit(None).cast("boolean"))
        .when(is_true, F.lit(True))
        .when(is_false, F.lit(False))
        .otherwise(F.raise_error(F.concat(F.lit("invalid boolean text: "), col)).cast("boolean"))
    )


def tier(col: Column, cutoffs: Sequence[tuple[float, str]], default: str) -> Column:
    """Label of the first cutoff with ``col >= cutoff``; NULL falls to ``default``."""
    expr = None
    for cutoff, label in cutoffs:
        expr = (F.when(col >= cutoff, label) if expr is None else expr.when(col >= cutoff, label))
    return expr.otherwise(default)


# Power tiers by total base stats, and speed tiers by speed (first match wins).
POWER_TIERS = ((600, "Legendary"), (500, "Strong"), (400, "Average"))
POWER_DEFAULT = "Weak"
SPEED_TIERS = ((100, "Very Fast"), (70, "Fast"), (50, "Average"))
SPEED_DEFAULT = "Slow"
DOMINANCE_RATIO = Decimal("1.2")


def dominance(a: Column, b: Column, labels: tuple[str, str, str], ratio: Decimal = DOMINANCE_RATIO) -> Column:
    """``labels[0]`` when a > b*ratio, ``labels[1]`` when b > a*ratio, else ``labels[2]``.

    The ratio is an exact decimal, so a ratio of exactly 1.2 is balanced."""
    r = F.lit(ratio).cast("decimal(2,1)")
    return (
        F.when(a > b * r, labels[0])
        .when(b > a * r, labels[1])
        .otherwise(labels[2])
    )


def combine_labels(a: Column, b: Column, sep: str = "/") -> Column:
    """``a/b`` when b is present, else a (NULL a with a present b gives NULL)."""
    return F.when(b.isNotNull(), F.concat(a, F.lit(sep), b)).otherwise(a)


def row_total(cols: Sequence[Column]) -> Column:
    """Sum of the columns; NULL when any is NULL."""
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return total
