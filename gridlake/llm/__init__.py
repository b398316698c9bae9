"""Operators that prepare a text corpus for language model training.

Each operator takes and returns a DataFrame. Row-wise operators read ``text``, pass other columns
through, and overwrite input columns that share a name with an output column. They produce a result
for every row, including duplicates and rows with a null id. Nothing else in the library depends on
this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
