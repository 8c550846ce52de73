"""Text corpus preprocessing for language model training.

This package is pickled by value and shipped with each job, so it need not be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
