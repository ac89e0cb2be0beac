"""Text corpus preprocessing for language model training.

Spark handles all partitioning and shuffling. Byte-level operations run in NumPy inside tasks, on
batches of bounded size.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
