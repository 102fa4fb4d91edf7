"""Named queries: functions that take a SparkSession and the tables directory and return a DataFrame.

Each query runs operators, or a whole job, on the stored tables with default parameters. If a query can be
expressed in SQL, a DuckDB statement of the same name is stored next to it, and the tests compare their results.
"""
