"""ordercraft: order, delivery, recipe and pricing analytics on Spark DataFrames.

Raw order lines, courier trips, ratings and menu tables arrive as messy text.
The library cleans them into typed DataFrames once and answers reporting
questions (volumes, courier performance, ingredient usage, readable labels,
revenue and delivery cost) with built-in Spark operators only, so the same code
runs on a laptop and on a cluster.

Layout:

* ``sources``   declared schemas and table readers
* ``functions`` column expressions shared by the operators (parsing, time, rounding)
* ``operators`` functions from DataFrames to a DataFrame, one per report
* ``plans``     runnable jobs of ``(spark, folder)`` that read the tables and run operators
* ``streaming`` Structured Streaming ingest and live reports
"""

__version__ = "0.2.0"
