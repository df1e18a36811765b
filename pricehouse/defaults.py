"""Default business settings for jobs, which callers can override. Dates have no default."""

from decimal import Decimal

BASE_CURRENCY = "USD"
LOCAL_CURRENCY = "ARS"
JOB_VERSION = "1.0"
MISSING_TEXT = "N/A"
HISTORY_DAYS = 7
PRICE_TOLERANCE = Decimal("0.01")

# Ratings from best to worst.
RATINGS = ("A+", "A", "A-", "B+")
