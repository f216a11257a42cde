"""DataFrame operators that handle heavily skewed keys."""

import sys

from pyspark import cloudpickle

# Pickle the executor-side functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
