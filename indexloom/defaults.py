"""Default index settings. Every job and operator accepts these as parameters."""

# Number of index members per date.
INDEX_SIZE = 100

# Lookback window from the run date, in calendar days.
WINDOW_DAYS = 30

# Lengths of the two ticker lists in the report's summary.
STABLE_MEMBERS_SHOWN = 5
MOST_REMOVED_SHOWN = 3
