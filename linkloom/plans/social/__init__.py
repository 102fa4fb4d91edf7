"""Named queries on the social graph."""
