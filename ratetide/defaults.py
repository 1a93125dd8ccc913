"""Default reporting dates and base currency for jobs."""

from datetime import date

REPORT_DATE = date(2025, 6, 30)
MONTH_START = date(2025, 6, 1)
QUARTER_START = date(2025, 4, 1)

# Dates for incremental updates of stored metrics: the report date and one day either side.
UPDATE_DAYS = (date(2025, 6, 29), date(2025, 6, 30), date(2025, 7, 1))

# Report date of the run that ingests the following month's data.
RUN_DATE = date(2025, 7, 31)

ALTERNATIVE_BASE = "QVD"
