"""Operators that turn a corpus into training data for language models: filter, deduplicate, tokenize, pack."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
