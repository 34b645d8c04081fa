"""Default reporting dates and periods for jobs."""

from datetime import date

# Reference date for age and recency calculations, fixed so that reruns are reproducible.
AS_OF = date(2026, 1, 1)

# Years covered by the dashboard and the trend reports.
REPORT_YEARS = range(2021, 2026)

# Start of the current business year. Models are trained on the history before this date.
CURRENT_YEAR_START = date(2025, 1, 1)
