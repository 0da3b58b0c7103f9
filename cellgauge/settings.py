"""Business defaults shared across jobs."""

from datetime import date

# Default as-of date for "recent" reports. It is fixed rather than read from the system clock so
# that reruns are reproducible.
REPORTING_DATE = date(2026, 2, 24)

# Train/test split: models train on earlier dates and are tested on the rest.
SPLIT_DATE = date(2025, 1, 1)

# Reporting window for recent reports, and the longer lookback needed to compute their lags.
RECENT_DAYS = 30
LOOKBACK_DAYS = 45

# Country whose stations are used for national weather.
COUNTRY = "JP"

# Default region for regional reports.
HOME_REGION = "央環"

# Hits returned per search request.
SEARCH_HITS = 10
