"""Predefined jobs for the payment, card and score tables.

Each job takes a SparkSession and a data directory and returns a DataFrame. Jobs that also write tables, reports or
models take an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Use
``outputs.find_latest_output(spark, output_dir)`` to locate the output of the latest successful run.

Where a job's result can be expressed in SQL, ``sql/<job>.sql`` holds the equivalent DuckDB query, and the tests
compare the two.
"""
