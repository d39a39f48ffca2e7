"""Comparison of status texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The eight order statuses of the marketplace, in their canonical lower-case form.
CANONICAL_STATUSES = (
    "delivered",
    "shipped",
    "canceled",
    "unavailable",
    "invoiced",
    "processing",
    "created",
    "approved",
)

# Status text is compared ignoring case and accents, but not white space.
STATUS_COLLATION = "UNICODE_CI_AI"


def is_status(col: Column, status: str) -> Column:
    """True when ``col`` equals ``status`` ignoring case and accents.

    The exact-text test comes first so that the common, already canonical
    value never pays for the collation-aware comparison (``Or`` short-circuits
    in generated code).
    """
    return (col == F.lit(status)) | (F.collate(col, STATUS_COLLATION) == F.lit(status))


def canonical_status(col: Column) -> Column:
    """The canonical status that ``col`` spells, ignoring case and accents; else NULL."""
    branches = None
    for status in CANONICAL_STATUSES:
        cond = is_status(col, status)
        branches = F.when(cond, F.lit(status)) if branches is None else branches.when(cond, F.lit(status))
    return branches
