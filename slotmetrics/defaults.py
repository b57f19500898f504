"""Default dates, times and lists. Jobs never take their date from the system clock, so runs are reproducible."""

from datetime import date, time

# Default as-of dates: REPORT_DATE for jobs over stored facts, LOAD_DATE for jobs that first ingest newer responses.
REPORT_DATE = date(2025, 3, 31)
LOAD_DATE = date(2025, 4, 14)

# The daily schedule, in UTC.
FETCH_TIME = time(12, 15)
REPORT_TIME = time(12, 30)
BACKFILL_TIME = time(13, 0)

# The report's lookback window, in days.
REPORT_DAYS = 30

# Each run fetches a single day, this many days before the run date.
DAYS_BACK = 1
MAX_DAYS_BACK = 30

RECIPIENTS = ("reports@example.com",)
RECENT_RUNS = 10
ALLOWED_SITES = ("exchange.example", "market.example", "shop.test")
