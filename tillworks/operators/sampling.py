"""Deterministic fixed-size sampling, independent of row order and partitioning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def take_deterministic_sample(
    df: DataFrame, key: str, size: int, seed: int = 42
) -> DataFrame:
    """Return the ``size`` rows with the smallest MD5 hash of ``<seed>:<key>``, or all rows if there are fewer.

    A plain top-N would send ``size`` rows from every partition to one task. Hashes are uniformly distributed,
    so rows are pre-filtered with a threshold that keeps about twice the sample size. The filter is skipped
    if it leaves too few rows.
    """
    hashed = df.withColumn("_digest", F.md5(F.concat(F.lit(f"{seed}:"), key)))
    row_count = df.count()
    if row_count > 2 * size:
        candidates = hashed.filter(
            F.col("_digest") < f"{2 * size * 16**32 // row_count:032x}"
        )
        if candidates.count() >= size:
            hashed = candidates
    return hashed.orderBy("_digest", key).limit(size).drop("_digest")
