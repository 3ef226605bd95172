"""Shop domain constants and business thresholds shared across jobs."""

PAYMENT_CHANNELS = ("card", "wallet", "transfer")
CATEGORIES = ("electronics", "home", "books", "sports", "fashion")
COUNTRIES = ("AR", "BR", "CL", "UY", "MX")
SEGMENTS = ("new", "regular", "premium")

# Batch id assigned to rows from the initial load, which have none.
INITIAL_BATCH = "initial"

# The alert rule fires on purchases above this amount.
LARGE_PURCHASE_THRESHOLD = 1750

# A customer with at least this many alerted purchases is flagged as suspicious.
MIN_ALERTS_TO_FLAG = 3
