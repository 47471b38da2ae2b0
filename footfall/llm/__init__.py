"""Operators that turn a text corpus into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Row-wise operators are
column functions. The others take the corpus and either ignore extra columns or pass them through,
overwriting only those that share a name with an output column.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
