"""Version stamps and time parsing.

Export runs are stamped ``yyyyMMddHHmmss`` or ``yyMMddHHmmss``; snapshot
versions are minute stamps ``yyyy-MM-dd-HH-mm`` or ``yy-MM-dd-HH-mm``. Names
that are not stamps (``latest``, ``tmp``, impossible dates) read as null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXPORT_STAMP_FORMATS = [("^[0-9]{14}$", "yyyyMMddHHmmss"), ("^[0-9]{12}$", "yyMMddHHmmss")]
SNAPSHOT_STAMP_FORMATS = [("^[0-9]{4}(-[0-9]{2}){4}$", "yyyy-MM-dd-HH-mm"),
                          ("^[0-9]{2}(-[0-9]{2}){4}$", "yy-MM-dd-HH-mm")]
# ISO-8601 date and time: 'T' or space, optional fraction, optional Z or +-HH:MM.
ISO_DATETIME = ("^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\\.[0-9]+)?)?"
                "(Z|[+-][0-9]{2}:[0-9]{2})?$")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_stamp(c: Column | str, formats: list[tuple[str, str]]) -> Column:
    """First format whose shape matches; null for anything else."""
    c = _col(c)
    expr = None
    for shape, fmt in formats:
        parsed = F.try_to_timestamp(c, F.lit(fmt))
        expr = F.when(c.rlike(shape), parsed) if expr is None else expr.when(c.rlike(shape), parsed)
    return expr


def export_version_time(c: Column | str) -> Column:
    return parse_stamp(c, EXPORT_STAMP_FORMATS)


def snapshot_version_time(c: Column | str) -> Column:
    return parse_stamp(c, SNAPSHOT_STAMP_FORMATS)


def parse_iso_time(c: Column | str) -> Column:
    """ISO-8601 text to a UTC timestamp; no zone means UTC; other text gives null."""
    c = F.trim(_col(c))
    return F.when(c.rlike(ISO_DATETIME), c.try_cast("timestamp"))
