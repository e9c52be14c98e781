"""Movie-rating and article-text analytics on Apache Spark.

``functions`` contains column expressions, ``sources`` readers and writers, ``operators`` and ``models``
DataFrame transformations, ``jobs`` and ``streaming`` the runnable batch and streaming jobs, and
``plans`` built-in queries over a directory of Parquet tables.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few executor-side Python helpers by value, so executors need NumPy and Arrow
# but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
