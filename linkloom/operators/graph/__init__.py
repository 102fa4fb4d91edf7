"""Operators on directed graphs.

Edges are non-null (src, dst) rows, and node ids may be of any orderable type. Iterative algorithms run eagerly,
checkpoint their state to the shared scratch directory and impose no implicit limit on path length.
"""
