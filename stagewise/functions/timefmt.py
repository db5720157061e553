"""Calendar helpers; the session runs in UTC (see ``stagewise.session``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts) -> Column:
    return F.to_date(_col(ts))


def week_start(date) -> Column:
    """The Monday on or before ``date``."""
    return F.trunc(_col(date), "week")


def month_start(date) -> Column:
    return F.trunc(_col(date), "month")


# Text forms of a UTC time accepted from the candidate list: ISO with 'T' or a
# space, optional fraction, optional 'Z' or '+00:00', or a bare date.
_ISO_RE = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|\+00:00)?$"
_DATE_RE = r"^\d{4}-\d{2}-\d{2}$"


def parse_utc_text(text) -> Column:
    """Read list-style hire-time text as a UTC timestamp; other text gives null."""
    t = _col(text)
    body = F.regexp_replace(F.regexp_replace(t, "(Z|\\+00:00)$", ""), "T", " ")
    return (F.when(t.rlike(_ISO_RE), F.try_to_timestamp(body, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSSSSS]")))
            .when(t.rlike(_DATE_RE), F.try_to_timestamp(t, F.lit("yyyy-MM-dd"))))


def parse_iso_text(text) -> Column:
    """Read API ISO-8601 text (any offset) as a timestamp; unreadable gives null."""
    t = _col(text)
    return F.when(t.rlike(r"^\s*\d{4}-\d{2}-\d{2}"), F.try_to_timestamp(t)).cast("timestamp")
