"""Small column helpers shared by many jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def norm_lower(c: Column | str) -> Column:
    """Trimmed, lower-cased text (codes with stray case and spaces)."""
    return F.lower(F.trim(F.col(c) if isinstance(c, str) else c))


def norm_upper(c: Column | str) -> Column:
    """Trimmed, upper-cased text (country codes)."""
    return F.upper(F.trim(F.col(c) if isinstance(c, str) else c))


def round_half_up(c: Column, scale: int) -> Column:
    """Round a double half-up at ``scale`` places, as a decimal would.

    The value is first taken as a decimal with ten places (its shortest
    decimal form for everyday magnitudes), so 1.005 rounds to 1.01 rather
    than to the nearest binary neighbour.
    """
    return F.round(c.cast("decimal(38,10)"), scale).cast("double")


def fixed2_text(c: Column) -> Column:
    """A number as text with exactly two decimals, rounded half-up."""
    return F.round(c.cast("decimal(38,10)"), 2).cast("decimal(38,2)").cast("string")
