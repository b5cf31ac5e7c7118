"""Weather observation analytics on Spark.

Turns landed weather API responses into a typed raw table, deduplicates it,
and computes marts, dashboard views, quality reports and models as
composable DataFrame functions. See ``nimbus.queries`` for runnable queries.
"""

__version__ = "0.1.0"
