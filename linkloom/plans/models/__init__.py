"""Named queries on machine learning models."""
