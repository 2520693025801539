"""Default reporting periods, used when the caller does not specify one.

Jobs never read the system clock, so their results are reproducible. The CLI passes the current
time instead of these values.
"""

from datetime import date, datetime, timezone

FISCAL_YEAR = "2025"
COMPANY = "01"

DIGEST_TIMESTAMP = datetime(2025, 3, 6, 1, 30, tzinfo=timezone.utc)
DIGEST_DATE = date(2025, 3, 5)
CATCH_UP_DATE = date(2025, 3, 17)
POSITION_DATE = date(2025, 3, 20)
PAYABLES_DATE = date(2025, 3, 28)
PLANNING_TIMESTAMP = datetime(2026, 1, 1, 1, 30, tzinfo=timezone.utc)
REPORTING_TIMESTAMP = datetime(2025, 3, 29, 1, 30, tzinfo=timezone.utc)
RETENTION_DATE = date(2025, 3, 21)
