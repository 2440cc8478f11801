"""salesmart: Spark-native sales analytics.

Loads tab-separated order exports (one line per customer, order lines packed
into parallel ``;`` lists) into a six-table snowflake with dense surrogate
keys, and answers sales reports over that store with DataFrame plans.

Layout:

* ``sources``   reading export files/tables and the Parquet store
* ``functions`` column expressions: name splitting, typed parsing, money
* ``operators`` table-level building blocks: unnesting, dense keys,
  highest-ID lookups, constraint checks, connected components
* ``plans``     normalization, reports, monitoring and analytics jobs
* ``streaming`` incremental loads over export files as they arrive
* ``jobs``      one entry point per job, taking ``(spark, data_dir)``
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
