"""Batch jobs. Each takes a SparkSession and a ``source`` path and returns its main result as a DataFrame.

Jobs that write data take a third argument: ``output`` for a directory of CSV reports or ``target`` for a table
store. If it is omitted, they write to a scratch directory that exists for the lifetime of the application.

Each module registers its jobs in ``JOBS``, which is used to build the CLI. The matching
``<module>_sql.py`` holds reference SQL queries that the tests compare results against.
"""
