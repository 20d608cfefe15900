"""A data lake for property listings, built on PySpark.

``functions``  column expressions: amounts, text, geography, nested records
``sources``    date-partitioned lake layers, stored tables and the paginated search service
``operators``  DataFrame building blocks that stay parallel under key skew
``plans``      batch jobs and reports, grouped by subject
``streaming``  streaming jobs that process data as it arrives
"""

import sys

from pyspark import cloudpickle

# Pickle the few helpers that run in Python workers by value, so executors don't need this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
