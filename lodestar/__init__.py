"""lodestar: recommendation, text, alerting, keyed-table, statistics and streaming jobs on Spark.

Every operator is a plain function from DataFrame(s) to DataFrame, so it composes with
``df.transform``. Jobs in :mod:`lodestar.plans` bind operators to tables read from a folder.
"""

__version__ = "0.1.0"
