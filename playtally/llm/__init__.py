"""Prepare text corpora for training language models.

Each operator takes DataFrames and returns a DataFrame. Documents must have ``doc_id`` and ``text``
columns. The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
