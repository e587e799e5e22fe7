"""Default dates and timestamps for the named queries.

Jobs never read the system clock, so every run is reproducible.
"""

from datetime import date, datetime

LOADED_AT = datetime(2024, 7, 4)
MART_AS_OF = date(2024, 6, 28)
STOCK_STATS_AS_OF = date(2024, 6, 26)
FRESHNESS_CHECKED_AT = datetime(2024, 6, 29, 21)
TRAIN_BEFORE = date(2024, 5, 1)
ACCOUNTS_HELD_OUT_FROM = date(2024, 1, 1)
