"""Operators that prepare text corpora for language-model training.

Each module holds one operator; ``jobs`` applies them to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Executors get the functions of this package by value, so they need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
