"""Car park occupancy histories and traffic forecasts for shopping centres, built on Spark.

About every half hour a *run* captures one centre's parking JSON, traffic JSON and directions
page. This package ingests those captures into two append-only history tables, maintains the
tables, and provides analytical queries over them.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few helpers that run inside tasks by value, so executors don't need the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
