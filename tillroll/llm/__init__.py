"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface and, below it, the
query that applies it to the tables of a data folder.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors whole, so the package need not
# be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
