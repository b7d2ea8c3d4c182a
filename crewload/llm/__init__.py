"""Operators that turn a raw text corpus into training data for language models.

Unless documented otherwise, each operator reads the integer ``doc_id`` and the ``text`` column,
treats null text as empty, returns one row per input row, and ignores all other columns regardless
of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
