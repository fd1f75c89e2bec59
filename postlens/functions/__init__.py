"""Column-level building blocks: text cleaning, time bounds, emoji scanning."""
