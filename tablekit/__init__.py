"""tablekit: batch analytics on Spark DataFrames for HR, film, car, stock and music catalogs.

Modules: ``sources`` (files, JDBC, warehouse), ``functions`` (column
expressions), ``operators`` (joins, top-k, aggregates, record binding,
comparison), ``plans`` (the jobs) and ``streaming`` (incremental ingest).
"""

__version__ = "0.1.0"
