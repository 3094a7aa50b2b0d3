"""Date parsing and month formatting for sale date strings."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions import ColumnOrName, as_column

UNKNOWN_MONTH = "unknown"


def parse_day(text: ColumnOrName = "date") -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, returning null for invalid input."""
    text = as_column(text)
    return F.when(
        text.rlike(r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def parse_day_lenient(text: ColumnOrName = "date") -> Column:
    """Parse like ``parse_day``, also accepting surrounding spaces, a trailing time and ``dd/MM/yyyy``."""
    without_time = F.regexp_replace(
        F.trim(text), r"[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2})?\z", ""
    )
    return parse_day(
        F.regexp_replace(
            without_time, r"^([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$2-$1"
        )
    )


def format_month(day: ColumnOrName) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.substring(as_column(day).cast("string"), 1, 7)


def month_or_unknown(text: ColumnOrName = "date") -> Column:
    """Return the ``yyyy-MM`` month of a date string, or 'unknown' if ``parse_day`` rejects it."""
    return F.when(parse_day(text).isNotNull(), format_month(text)).otherwise(
        UNKNOWN_MONTH
    )


def status_timestamp(now: datetime | None = None) -> Column:
    """Return ``now`` or the current time as an ISO 8601 literal, fixed at call time rather than at execution."""
    return F.lit((now or datetime.now(timezone.utc)).isoformat())
