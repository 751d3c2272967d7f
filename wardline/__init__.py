"""Clinical and pharmacy analytics on Apache Spark.

The package is layered: ``functions`` contains column expressions, ``operators`` contains generic DataFrame
transformations, ``clinical`` and ``models`` contain the domain logic, and ``sources`` handles all I/O.
``plans`` and ``streaming`` compose these into jobs that take a SparkSession and a data directory, and ``sql``
exposes the tables and measures to SQL scripts.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.3.0"

# Pickle the few helpers that run in Python workers by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
