"""shelfwise: Spark jobs for a grocery retailer's perishable-stock analytics.

The package lands ERP, weather and census documents, conforms them into checked
retail tables, and derives shelf-life, waste, profit, co-purchase community and
markdown reports from them.  Every job is a function from DataFrames to a
DataFrame, so Catalyst plans each report as one query and the work spreads over
the cluster.

Layout:

* ``sources``   -- declared schemas, raw-table readers, landing, files, APIs, JDBC.
* ``functions`` -- column expressions shared by the jobs (dates, keys, hashes, ids).
* ``operators`` -- the DataFrame transformations (conform, stock, KPI, graph, ...).
* ``plans``     -- ready-made jobs of ``(spark, source_dir)`` over the raw tables.
* ``streaming`` -- incremental versions of the conform and graph jobs.
"""

__version__ = "0.1.0"
