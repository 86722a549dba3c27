"""Time series diagnostics, forecasting models and backtests.

Spark aggregates the history into a few sums per series; NumPy only solves the resulting small systems.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy helpers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
