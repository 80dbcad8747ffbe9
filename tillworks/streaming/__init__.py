"""Streaming jobs that update stored tables as Parquet files arrive in ``<source>/<table>.parquet``.

The sources contain duplicates and deliver some rows weeks late. To avoid data loss, the jobs use no
watermarks: state is retained indefinitely, on disk in RocksDB. Results do not depend on batch sizes, arrival
order or restarts. Rerun a job with the same ``target`` to resume from its checkpoint.
"""
