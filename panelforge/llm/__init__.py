"""Operators that prepare text corpora for language-model training, and the queries that apply them."""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel with them, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
