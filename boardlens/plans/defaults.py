"""Default parameters of the monitor's jobs."""

import datetime as dt

# The run's "today" for enrichment, retention and collection.
AS_OF = dt.date(2026, 6, 3)
# The dashboard's fixed "now".
NOW = dt.datetime(2026, 6, 3, 0, 0, 0)
# The board's host; pages of other hosts are ignored.
BOARD_HOST = "bbs.example.com"
