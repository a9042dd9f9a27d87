"""Sentinel handling for feed codes.

The feed writes the text 'N/A' for a missing value more often than NULL.
Matching is exact: case and spaces count, and '' is a value of its own
unless a rule says otherwise.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING = "N/A"
# Squawk codes that declare an emergency: hijack, radio failure, general.
EMERGENCY_SQUAWKS = ("7500", "7600", "7700")


def known(col) -> Column:
    """Non-NULL and not exactly 'N/A' ('' counts as known)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & (c != F.lit(MISSING))


def present(col) -> Column:
    """Non-NULL, not '' and not 'N/A'."""
    c = F.col(col) if isinstance(col, str) else col
    return known(c) & (c != F.lit(""))
