"""Column-expression helpers (calendar, clock, flags, labels, hashing, statistics)."""
