"""Audit timestamps for writes. The lake stores all timestamps in UTC as ``timestamp_ntz``."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import lit


def timestamp_literal(timestamp: datetime | None = None) -> Column:
    """Return ``timestamp`` (default: now) as a UTC literal, regardless of the session time zone.

    A naive ``timestamp`` is assumed to be in UTC.
    """
    ts = timestamp or datetime.now(UTC)
    if ts.tzinfo:
        ts = ts.astimezone(UTC).replace(tzinfo=None)
    return lit(ts.isoformat()).cast("timestamp_ntz")
