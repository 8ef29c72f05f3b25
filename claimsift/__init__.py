"""Prepare, train and evaluate text and relation classifiers on Apache Spark.

``functions`` holds column expressions, ``operators`` DataFrame transformations, ``models`` the classifiers,
``sources`` readers and writers, ``plans`` the batch jobs and ``streaming`` the streaming jobs.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few functions that run inside tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
