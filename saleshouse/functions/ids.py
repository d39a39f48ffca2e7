"""Deterministic ids and values minted for placed orders.

Placement must give the same ids when a batch is retried, so every value is a
hash of the request id rather than a random draw.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def minted_id(prefix: str, request_id: Column) -> Column:
    """Lower-case hex MD5 of ``prefix:`` followed by the request id in decimal."""
    return F.md5(F.concat(F.lit(prefix + ":"), request_id.cast("string")))


def freight_from_request(request_id: Column) -> Column:
    """Whole-number freight from 5 to 15, drawn uniformly from the request's hash.

    ``u`` is the first eight hex digits of ``md5('freight:' || id)`` read as an
    unsigned integer over 2^32; freight is ``round(u * 10 + 5)`` half up, so the
    two ends are half as likely as the inner values.
    """
    # Doubles are exact here: u * 2^32 is a 32-bit integer, so u * 10 + 5 has
    # no rounding error and a true half rounds up.
    digest = minted_id("freight", request_id)
    u = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)
    return F.round(u * F.lit(10.0) + F.lit(5.0), 0).cast("decimal(11,2)")
