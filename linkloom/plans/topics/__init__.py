"""Named queries on the topic model."""
