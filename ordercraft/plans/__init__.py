"""Runnable jobs of ``(spark, folder)``: read the raw tables of a folder and run operators.

``reports`` returns report DataFrames, ``jobs`` also stores tables (staging,
ratings store, merges, the full batch), ``learned`` trains and scores models.
Written tables go under the session's shared working folder
(``spark.checkpoint.dir``).
"""
