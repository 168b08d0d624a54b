"""loomstat: clickstream, log and text analytics on Spark DataFrames.

Raw logs become typed tables; categories, sessions and ads are ranked; page-to-page
conversion is measured; streams are counted per batch, cumulatively and over sliding
windows.  Every public query function takes a SparkSession and the folder that holds the
input tables (one ``<name>.parquet`` per table) and returns a DataFrame.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions shipped to Python workers (Arrow batch transforms, UDFs) are pickled by value, so
# executors need no installed copy of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
