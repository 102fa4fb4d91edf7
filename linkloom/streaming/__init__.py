"""Structured Streaming jobs that incrementally update their results as input files arrive.

Late data is never dropped, so there are no watermarks and state grows with the number of keys. Use the
RocksDB state store, as `linkloom.session` does.
"""
