"""Local time conversion and day-first date handling, independent of the session time zone."""

from datetime import date, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerwatch.functions.base import ColumnOrName, as_column
from ledgerwatch.functions.text import null_if_empty, trimmed

LOCAL_TIMEZONE = "America/Sao_Paulo"
DATE_FORMAT = "dd/MM/yyyy"
TIMESTAMP_FORMAT = "dd/MM/yyyy HH:mm:ss"


def to_local_date(timestamp: datetime) -> date:
    """Convert a timezone-aware datetime to the local date."""
    if timestamp.tzinfo is None:
        raise ValueError(f"the clock {timestamp} needs a time zone")
    return timestamp.astimezone(ZoneInfo(LOCAL_TIMEZONE)).date()


def get_fiscal_period(timestamp: datetime) -> tuple[str, str]:
    """Return a timestamp's local year and two-digit month in the format the API expects."""
    local_date = to_local_date(timestamp)
    return f"{local_date:%Y}", f"{local_date:%m}"


def format_date(day: date) -> str:
    """Format a date as dd/MM/yyyy for reports."""
    return f"{day:%d/%m/%Y}"


def to_local_time(instant: ColumnOrName) -> Column:
    """Convert a timestamp to local wall-clock time, truncated to seconds."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    utc_time = F.timestamp_add("SECOND", F.unix_seconds(instant), epoch)
    return F.convert_timezone(F.lit("UTC"), F.lit(LOCAL_TIMEZONE), utc_time)


def local_day(instant: ColumnOrName) -> Column:
    """Convert a timestamp to the local date."""
    return to_local_time(instant).cast("date")


def local_time_text(instant: ColumnOrName) -> Column:
    """Format a timestamp in local time for reports."""
    return F.date_format(to_local_time(instant), TIMESTAMP_FORMAT)


def _parse_date_with_regex(text: Column, pattern: str) -> Column:
    """Parse a date that fully matches `pattern` (named groups d, m and y); null if invalid."""
    iso_date = F.regexp_replace(text, pattern, "${y}-${m}-${d}")
    return F.when(
        text.rlike(rf"\A{pattern}\z") & ~text.contains("0000"),
        iso_date.try_cast("date"),
    )


def parse_day(text: ColumnOrName) -> Column:
    """Parse a date in strict dd/MM/yyyy format, returning null if it is invalid."""
    return _parse_date_with_regex(as_column(text), r"(?<d>\d\d)/(?<m>\d\d)/(?<y>\d{4})")


def report_day(stamp: ColumnOrName) -> Column:
    """Extract the date from a report timestamp and format it as dd/MM/yyyy.

    Accepts ISO or day-first dates, the latter with optional leading zeros. Unparseable input
    returns its first token so that readers can see what was wrong. Blank input returns null.
    """
    date_token = F.substring_index(trimmed(stamp), " ", 1)
    parsed_date = F.coalesce(
        _parse_date_with_regex(date_token, r"(?<d>\d\d?)/(?<m>\d\d?)/(?<y>\d{4})"),
        _parse_date_with_regex(date_token, r"(?<y>\d{4})-(?<m>\d\d)-(?<d>\d\d)"),
    )
    return F.coalesce(
        F.date_format(parsed_date, DATE_FORMAT), null_if_empty(date_token)
    )
