"""Batch jobs that read from input paths and write to an output path.

Report jobs read headerless text files and write Parquet directories under `output`. They never
overwrite: the job fails if an output already exists. With `strict`, a malformed line fails the job before
any result is written; otherwise malformed lines are quarantined in `output/rejected/<feed>`.
"""
