"""Operators that prepare text corpora for training language models.

This subpackage uses the library's shared helpers, but the rest of the library does not import it.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
