"""Operators on a knowledge graph, represented as a multiset of non-null (subject, predicate, object) facts."""

TRIPLE = ("subject", "predicate", "object")
