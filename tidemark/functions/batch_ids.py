"""Batch identifiers and time text, always in UTC whatever the session time zone."""

from __future__ import annotations

import re
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# A batch id is the batch time written yyyyMMddHHmmss (UTC).
BATCH_ID_FORMAT = "yyyyMMddHHmmss"
_BATCH_ID_RE = re.compile(r"\A[0-9]{14}\Z")


def is_batch_id(c: Column | str) -> Column:
    """True for a 14-digit folder name (string order then equals time order)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.rlike(r"\A[0-9]{14}\z"), F.lit(False))


def batch_time(c: Column | str) -> Column:
    """The UTC instant a batch id names, or null when it is not a valid time."""
    c = F.col(c) if isinstance(c, str) else c
    parsed = F.try_to_timestamp(F.concat(c, F.lit("+0000")), F.lit(BATCH_ID_FORMAT + "Z"))
    return F.when(is_batch_id(c), parsed)


def utc_text(c: Column | str, fmt: str = BATCH_ID_FORMAT) -> Column:
    """Format a timestamp as UTC wall-clock text."""
    c = F.col(c) if isinstance(c, str) else c
    return F.date_format(F.to_utc_timestamp(c, F.current_timezone()), fmt)


def check_batch_id(batch_id: str) -> datetime:
    """Validate a batch id on the driver and return its UTC time."""
    if not isinstance(batch_id, str) or not _BATCH_ID_RE.match(batch_id):
        raise ValueError(f"batch id must be 14 digits yyyyMMddHHmmss, got {batch_id!r}")
    try:
        return datetime.strptime(batch_id, "%Y%m%d%H%M%S").replace(tzinfo=timezone.utc)
    except ValueError as exc:
        raise ValueError(f"batch id {batch_id!r} is not a valid time") from exc


def is_batch_text(name: str) -> bool:
    return bool(_BATCH_ID_RE.match(name))
