"""Named queries on the hit log."""
