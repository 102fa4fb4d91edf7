"""Operators on sparse vectors in long format: one row (item, term, weight) per positive weight.

Items and terms may be of any orderable type, including structs. Item pairs use the columns `a` and
`b`. Only bounded-length vectors are collected into a single row, so a vector may be as long as the table.
"""
