"""Operators that prepare text corpora, web pages and conversations for language-model training."""

import sys

from pyspark.cloudpickle import register_pickle_by_value

# Functions that run in Python workers are sent with their code, so executors need no copy of this package.
register_pickle_by_value(sys.modules[__name__])
