"""Default dates for jobs. Jobs never read the system clock."""

from datetime import date, datetime

# Run timestamps used to build a warehouse when replaying a change feed.
RUN_TIMES = (datetime(2026, 1, 1, 3), datetime(2026, 2, 1, 3), datetime(2026, 3, 1, 3))
FIRST_RUN, PREVIOUS_RUN, LATEST_RUN = RUN_TIMES

# As-of date for the lookback periods in reports.
REPORT_DAY = date(2026, 3, 1)

# Training cutoff: models train on earlier dates and predict from this date onwards.
PREDICT_FROM = date(2026, 2, 1)
