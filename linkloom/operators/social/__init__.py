"""Operators on persons (person_id, first_name, last_name, age) and their contacts (src, dst, rel, interactions)."""
