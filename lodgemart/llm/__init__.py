"""Operators that prepare text for training language models.

Each operator takes DataFrames and returns one; ``queries`` applies them to a directory of tables.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle by value to ship the array code with each task, so executors need not install the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
