"""Longitudinal cohort analytics and classification on Apache Spark.

The package is layered, and each layer depends only on those listed before it:

* ``functions``: column expressions.
* ``sources``: table definitions, readers and writers.
* ``operators``: DataFrame transformations that take column names as arguments.
* ``ml``: ``pyspark.ml`` stages and grid search.
* ``plans``: batch jobs, each a function that takes a SparkSession and an input directory.
* ``streaming``: jobs that incrementally update a table as new files arrive.
"""
