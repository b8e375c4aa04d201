"""Standard settings of the scheduled report runs."""

# The report time of the standard runs and their lookback in months.
REPORT_AS_OF = "2021-07-01 00:00:00"
LOOKBACK_MONTHS = 20
