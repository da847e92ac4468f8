"""Operators that prepare a text corpus for training language models.

This package uses shared helpers from the rest of the library, but nothing else in the library imports it.

Operators that add columns preserve all input rows and all other columns. An existing column with the same
name as an output column is overwritten.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
