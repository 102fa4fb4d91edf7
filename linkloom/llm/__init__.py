"""Operators that prepare a text corpus for training language models.

They take documents as a DataFrame with `doc_id` (an integer) and `text`. Unless an operator documents otherwise:

- It returns one row per input row, including duplicate rows. Empty input gives empty output.
- Other columns pass through. An input column with the same name as a result column is overwritten.
- Null text is treated as empty. Where order matters, documents with a null id sort last.
- Text is never truncated. A task may hold a whole text in memory, with intermediate arrays tens of times its size,
  so the longest text determines how much memory a Python worker needs.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors only need the dependencies of PySpark's own Arrow support.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
