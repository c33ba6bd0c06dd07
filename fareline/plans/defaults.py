"""Default study periods and parameters shared by the reports."""

import datetime as dt

# The study year: pickups in [YEAR_START, YEAR_END).
YEAR_START = "2022-01-01"
YEAR_END = "2023-01-01"

# The one-month window of the best-tip report.
MONTH_START = "2022-03-01"
MONTH_END = "2022-04-01"

# Destination zone of the best-tip report, as named in the bundled zone lookup.
DESTINATION = "Harbor Flats"

# Width of the fixed periods of the period averages, in days.
PERIOD_DAYS = 15

# Explicit periods: the study year's first day plus 0, 15, ..., 180 days, then
# the end of the year, so the last period runs from 30 June to year end.
PERIOD_BOUNDARIES = [dt.datetime(2022, 1, 1) + dt.timedelta(days=15 * i) for i in range(13)] + [
    dt.datetime(2023, 1, 1)
]

# Months of the year reported by the best-tip-days report.
REPORTED_MONTHS = (1, 2, 3, 4, 5, 6)
