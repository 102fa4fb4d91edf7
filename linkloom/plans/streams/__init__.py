"""Named queries on archived lines, replayed as streams."""
