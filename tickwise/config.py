"""Constants of the quote dataflow.

These are the values the dataflow is defined with; every operator takes them
as parameters with these defaults.
"""

# Tumbling window size for per-symbol counts, in milliseconds (30 s).
WINDOW_MS = 30_000

# Grace after a window ends before late records are refused: 24 h minus the
# window size, in milliseconds (86,370 s).
GRACE_MS = 86_400_000 - WINDOW_MS

# How long windows stay queryable in the window store: 24 h, in milliseconds.
RETENTION_MS = 86_400_000

# Routing branches, tried in order and compared ignoring ASCII letter case;
# everything else goes to the default route.
ROUTES = (("APPL", "appl"), ("GOOGL", "googl"))
DEFAULT_ROUTE = "other"

# Milliseconds per minute, for past-minutes look-backs.
MINUTE_MS = 60_000

# Milliseconds per day, the partition unit of stored window tables.
DAY_MS = 86_400_000

# Target number of rows per order bucket in skew-safe ordered scans.  Each
# bucket is sorted inside one task, so this bounds the per-task sort size
# no matter how hot a key is.
ROWS_PER_BUCKET = 2_000_000
