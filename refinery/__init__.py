"""Spark jobs that refine raw customer, transaction, wine and benchmark data.

The package is organised by role:

* ``sources``   reading and writing tables, layers and message topics;
* ``functions`` column expressions shared by several jobs;
* ``operators`` DataFrame -> DataFrame building blocks (cleaning, features,
  quantiles, sampling, metrics, models, run-log parsing, message checks);
* ``plans``     batch jobs that chain operators over named input tables;
* ``streaming`` Structured Streaming jobs with checkpointed progress.

Every job uses the caller's ``SparkSession`` and leaves physical planning to
Catalyst; only bounded results (vocabularies, quantiles, models, metrics)
ever reach the Spark driver.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# The few Python functions that run on executors (message parsing, the
# per-customer state update) are shipped by value, so jobs also run where
# the package is not installed on the worker nodes.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
