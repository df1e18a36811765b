"""Operators that prepare a text corpus for language model training.

Input documents need ``doc_id`` and ``text`` columns, plus ``lang`` and ``source`` where
documented. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors need only its third-party dependencies, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
