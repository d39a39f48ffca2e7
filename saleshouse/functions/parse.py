"""Strict text-to-type parsing rules used by the loaders and the type audit.

A field is accepted only if it matches the whole pattern; the cast that
follows then validates ranges and calendar dates.  Java's ``\\z`` anchors at
the true end of text, so a trailing newline never slips through.
"""

from __future__ import annotations

# A whole number: optional sign and digits.
INT_PATTERN = r"^[+-]?[0-9]+\z"
# A plain decimal number: optional sign, digits, optional point and fraction.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# A wall-clock time written as YYYY-MM-DD HH:MM:SS.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

MONEY_TYPE = "decimal(11,2)"
