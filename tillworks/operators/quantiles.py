"""Exact quantiles for groups of any size.

Spark's ``percentile`` and ``median`` keep all distinct values of a group in one task's memory. Here a
histogram locates the bucket containing each target rank, and only that bucket is sorted. Oversized buckets
are subdivided first.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.operators.joins import fits_broadcast
from tillworks.sources.scratch import materialize

# Buckets are log-scaled, so no unit or bounds need to be known: the values in one bucket agree to about
# one part in 4,096, and all amounts up to a billion fit in fewer than 100,000 buckets.
_BUCKETS_PER_LOG_UNIT = 4096
_SPLITS_PER_BUCKET = 4096


class _QuantilePosition:
    """Locates a quantile in a histogram whose entries hold ``rows`` of ``total`` values, at offset ``before``."""

    def __init__(self, probability: float):
        # Use integer arithmetic so that floating-point error cannot shift an integral position.
        numerator, denominator = (
            Fraction(probability).limit_denominator(10**6).as_integer_ratio()
        )
        scaled_position = f"(total - 1) * {numerator}"
        self.holds_lower = F.expr(
            f"({scaled_position}) div {denominator} - before BETWEEN 0 AND rows - 1"
        )
        self.holds_upper = F.expr(
            f"({scaled_position} + {denominator - 1}) div {denominator} - before BETWEEN 0 AND rows - 1"
        )
        self._weight = F.expr(f"({scaled_position}) % {denominator} / {denominator}")

    def interpolated(self) -> Column:
        """Return an aggregate expression that interpolates the quantile from a group's entries."""
        lower, upper = (
            F.max(F.when(has_rank, F.col("value")))
            for has_rank in (self.holds_lower, self.holds_upper)
        )
        return lower.cast("double") + (upper - lower).cast("double") * F.max(
            self._weight
        )


def _bucket_index(column: str) -> Column:
    value = F.col(column).cast("double")
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)


def _count_values_in_buckets(values: DataFrame, buckets: DataFrame) -> DataFrame:
    """Return each distinct value in ``buckets`` with its count as ``rows`` and its bucket's other columns."""
    buckets = buckets.drop("rows")
    row_count = F.sum("rows").alias("rows")
    if not fits_broadcast(buckets):
        # The join will shuffle by bucket, so pre-aggregate to limit skew from frequent values.
        values = values.groupBy("group", "range", "value").agg(row_count)
    return (
        values.join(buckets, ["group", "range"])
        .groupBy(*buckets.columns, "value")
        .agg(row_count)
    )


def exact_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
    max_sorted: int = 1_000_000,
) -> DataFrame:
    """Compute quantiles per ``by`` group, as one double column per name in ``probabilities``. Scans ``df`` twice.

    Quantile q is interpolated linearly at position q * (n - 1) of the n sorted values (type 7 of Hyndman
    and Fan, 1996). Nulls are ignored, and all-null groups are omitted. No task sorts more than
    ``max_sorted`` values from one bucket.
    """
    quantiles = {
        name: _QuantilePosition(probability)
        for name, probability in probabilities.items()
    }
    row_count = F.sum("rows")
    # Wrap the grouping columns in a struct to make the join null-safe.
    group_key = F.struct(*(by or [F.lit(0)])).alias("group")
    values = df.filter(F.isnotnull(column)).select(
        group_key,
        _bucket_index(column).alias("range"),
        F.col(column).alias("value"),
        F.lit(1).alias("rows"),
    )

    def filter_target_buckets(buckets: DataFrame) -> DataFrame:
        return materialize(
            buckets.filter(
                reduce(or_, (q.holds_lower | q.holds_upper for q in quantiles.values()))
            )
        )

    def count_preceding_rows(partition_key: str, sort_key: str) -> Column:
        return (
            F.col("before")
            + row_count.over(
                Window.partitionBy("group", partition_key).orderBy(sort_key)
            )
            - F.col("rows")
        )

    value = F.col("value").cast("double")
    group_window = Window.partitionBy("group")
    bucket_stats = (
        row_count.alias("rows"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
    )
    target_buckets = filter_target_buckets(
        values.groupBy("group", "range")
        .agg(*bucket_stats)
        .withColumn(
            "before", row_count.over(group_window.orderBy("range")) - F.col("rows")
        )
        .withColumn("total", row_count.over(group_window))
    )
    while not target_buckets.filter(
        f"rows > {max_sorted} AND low < high AND NOT isnan(high)"
    ).isEmpty():
        split_index = F.floor(
            F.try_divide(value - F.col("low"), F.col("high") - F.col("low"))
            * _SPLITS_PER_BUCKET
        )
        rebucketed = materialize(
            _count_values_in_buckets(values, target_buckets).withColumn(
                "range", F.struct("before", split_index.alias("part"))
            )
        )
        sub_buckets = rebucketed.groupBy("group", "range", "before", "total").agg(
            *bucket_stats
        )
        target_buckets = filter_target_buckets(
            sub_buckets.withColumn("before", count_preceding_rows("before", "range"))
        )
        values = rebucketed.select(*values.columns)

    return (
        _count_values_in_buckets(values, target_buckets)
        .withColumn("before", count_preceding_rows("range", "value"))
        .groupBy("group")
        .agg(
            *(
                quantile.interpolated().alias(name)
                for name, quantile in quantiles.items()
            )
        )
        .select(*(F.col("group")[name].alias(name) for name in by), *quantiles)
    )
