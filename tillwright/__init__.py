"""Cash drawer reconciliation, receipts and loss-prevention analytics for a retail chain, on PySpark."""

import sys

from pyspark import cloudpickle

# Pickle the helpers that run inside tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
