"""Operators that prepare a text corpus for training language models. Nothing else in the library depends on them.

Documents are rows with `doc_id` (an integer) and `text`. Null text is treated as empty. Rows with the same values in
both columns are duplicates of one document and produce a single result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value to ship it with each job, so executors need only the third-party libraries.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
