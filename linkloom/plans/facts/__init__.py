"""Named queries on the knowledge graph."""
