"""Graph and similarity algorithms.

Spark handles all partitioning and shuffling. NumPy steps run inside tasks, on blocks of data whose
size has been checked.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
