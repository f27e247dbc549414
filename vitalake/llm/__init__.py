"""Preparation of text corpora for language-model training.

Every module holds one operator over a table of documents. Functions that run inside Spark
tasks are shipped to executors by value, so executors need the third-party libraries that
an operator uses, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
