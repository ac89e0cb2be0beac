"""Parsing of timestamp strings from sensors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-ddTHH:mm:ss followed by Z, +hh:mm or -hh:mm.
_ISO_INSTANT_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)\z"


def parse_iso_instant(timestamp_col: str) -> Column:
    """Parse an ISO-8601 timestamp with a zone offset, returning null for any other input.

    Leading and trailing spaces are ignored. The format is validated first, because a cast alone
    would accept a truncated string and interpret it in the session time zone.
    """
    trimmed = F.trim(timestamp_col)
    return F.when(
        trimmed.rlike(_ISO_INSTANT_PATTERN), trimmed.try_cast("timestamp_ltz")
    )
