"""Append-only jobs for consumers that cannot handle retractions, such as pagers and mailers."""
