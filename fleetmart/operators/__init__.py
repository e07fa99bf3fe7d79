"""Generic DataFrame operators: dedup, lookups and key checks, skew-safe ordered
scans over time, interval algebra, ranking, calendars and graph iterations."""
