"""Default dates used when the caller does not provide one.

Jobs never read the system clock, so runs are reproducible.
"""

from datetime import date

# The first and the last day of activity in the current extracts.
START_DATE = date(2024, 1, 1)
RUN_DATE = date(2025, 5, 31)

# The latest month start that leaves a 90-day observation window for churn.
CHURN_CUTOFF = date(2025, 3, 1)
# The latest Monday that leaves four full weeks for forecast evaluation.
FORECAST_CUTOFF = date(2025, 4, 28)
# Channel adoption is slow, so recommendations are evaluated on the year to date.
ADOPTION_CUTOFF = date(2025, 1, 1)
