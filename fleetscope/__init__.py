"""fleetscope: service telemetry analytics on Spark.

Scrape archives, container output, proxy access records, health probes and
deployment history go in; samples, rates, quantiles, alert states,
notifications and report tables come out.  Every job is a function from
DataFrames to DataFrames, so Catalyst plans, prunes and shuffles the work.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship the package's own functions to Python workers by value, so pandas
# functions run on executors that do not have the package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
