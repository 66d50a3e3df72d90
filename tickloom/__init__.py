"""Market tick analytics on Spark: build bars, alerts and reports from price messages."""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run in Python workers by value,
# so executors need only numpy, pandas and pyarrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
