"""Functions from DataFrames to DataFrames. They read no stored table and start no session.

Those that loop, or need a result twice, run part of their work when called and keep it in `linkloom.scratch`.
"""
