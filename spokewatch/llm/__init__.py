"""Operators that turn a web corpus into training data for language models.

Documents are rows with ``doc_id`` and ``text`` columns. Each operator reads only the columns it
names, so extra columns never collide with its own, and filters pass them through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
