"""Text corpus preparation for language model training: cleaning, deduplication, mixing and sharding.

Document operators take a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise, they process
full texts of any length, treat null text as empty, preserve all rows including duplicates, and return no rows for
empty input. Other columns pass through regardless of name, unless replaced by an output column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
