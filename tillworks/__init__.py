"""Marketplace data quality checks, sales reporting and customer segmentation on Apache Spark.

The packages are layered, from lowest to highest:

* ``functions``: column expressions.
* ``sources``: readers and writers for files and stored tables.
* ``operators``: DataFrame transformations.
* ``plans``: batch jobs, each taking a SparkSession and paths.
* ``streaming``: streaming jobs that update stored tables as files arrive.
"""

__version__ = "0.1.0"
