"""Reference dates and times for the predefined queries. Operators and jobs take these as arguments."""

from datetime import date, datetime

REPORT_TIME = datetime(2022, 2, 17, 8, 30)
POLL_TIME = datetime(2022, 2, 17, 8, 0)
FORECAST_START = datetime(2022, 2, 17)

# Exploration and outlier fences use the history since the start of this day.
EXPLORE_SINCE = date(2021, 1, 1)

HOLDOUT_START = datetime(2022, 2, 10)
VALIDATION_START = datetime(2022, 2, 3)
BACKTEST_ORIGINS = (datetime(2022, 1, 27), datetime(2022, 2, 3), datetime(2022, 2, 10))
