"""Skew-aware joins and helpers for combining small report DataFrames."""

import math
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.columns import collection_literal
from tillworks.session import get_shuffle_partitions

# Target sample size and minimum sampling fraction for hot key detection.
_SAMPLE_BYTES = 2 * 2**20
_MIN_SAMPLE_FRACTION = 1e-4
_MIN_SAMPLED_ROWS = 20

# Each salt bucket holds a quarter of an average task's rows, so that buckets hash to tasks fairly evenly.
_SLICES_PER_TASK = 4

# Size of the key bitmap filter in 64-bit words: 8 MiB in total, regardless of the number of keys.
_FILTER_WORDS = 2**20


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _key_as_string(key: str) -> Column:
    return F.coalesce(F.col(key).cast("string"), F.lit(""))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the session's broadcast threshold."""
    return (
        _estimate_size_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def hot_keys(df: DataFrame, key: str) -> dict[str, int]:
    """Map each value of ``key`` that would overload a task to its number of salt buckets.

    Null is reported as the empty string. Frequencies are estimated from a sample, which can only affect load
    balancing, never results. The row limit cannot drop a hot key: each has more rows than one bucket, so there
    are fewer hot keys than buckets.
    """
    total_buckets = get_shuffle_partitions(df.sparkSession) * _SLICES_PER_TASK
    fraction = min(
        1.0, max(_MIN_SAMPLE_FRACTION, _SAMPLE_BYTES / (_estimate_size_bytes(df) + 1))
    )
    sample_df = df.select(_key_as_string(key).alias("value")).sample(fraction, seed=0)
    counts_df = (
        sample_df.rollup("value").count().filter(F.col("count") >= _MIN_SAMPLED_ROWS)
    )
    key_counts = dict(
        counts_df.orderBy(F.desc("count"), "value").take(total_buckets + 1)
    )
    rows_per_bucket = key_counts.pop(None, 0) / total_buckets
    return {
        value: math.ceil(count / rows_per_bucket)
        for value, count in key_counts.items()
        if count > rows_per_bucket
    }


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to a ``dimension`` with few rows per ``key``, using an inner, left, semi or anti join.

    Spark broadcasts the dimension if it is small enough. Otherwise hot keys are salted across tasks, and only
    their dimension rows are replicated. Hot key detection scans ``facts[key]``; if ``facts`` is expensive to
    compute, pass its source table as ``keys_from``.
    """
    hot_key_buckets = (
        {}
        if fits_broadcast(dimension)
        else hot_keys(facts if keys_from is None else keys_from, key)
    )
    if not hot_key_buckets:
        return facts.join(dimension, key, how)
    bucket_count = F.when(
        _key_as_string(key).isin(*hot_key_buckets),
        collection_literal(hot_key_buckets, "map<string,int>")[_key_as_string(key)],
    ).otherwise(1)
    # Hash the partition ID to spread identical rows. Unlike rand(), it is stable across task retries.
    hashable_columns = [
        _quote_identifier(name)
        for name, dtype in facts.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    salt_value = F.pmod(F.hash(F.spark_partition_id(), *hashable_columns), bucket_count)
    salt_column = f"_{key}_salt"
    salted_df = facts.withColumn(
        salt_column, F.when(bucket_count > 1, salt_value).otherwise(0)
    )
    replicated_df = dimension.withColumn(
        salt_column, F.explode(F.sequence(F.lit(0), bucket_count - 1))
    )
    return salted_df.join(replicated_df, [key, salt_column], how).drop(salt_column)


def _screen(facts: DataFrame, keys_df: DataFrame, key: str, how: str) -> DataFrame:
    """Semi or anti join ``facts`` to a fixed-size bitmap of the key hashes in ``keys_df``. False positives are possible."""
    word_index = F.pmod(F.hash(key), F.lit(_FILTER_WORDS))
    bit_mask = F.expr(f"shiftleft(1L, int(pmod(xxhash64({key}), 64)))")
    bitmap_df = keys_df.groupBy(word_index.alias(f"_{key}_word")).agg(
        F.bit_or(bit_mask).alias(f"_{key}_bits")
    )
    is_set = (word_index == F.col(f"_{key}_word")) & (
        F.col(f"_{key}_bits").bitwiseAND(bit_mask) != 0
    )
    return facts.join(F.broadcast(bitmap_df), is_set, how)


def filter_by_keys(facts: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``facts`` whose ``key`` is in ``keys_df``, a much smaller materialized or cached table.

    If there are too many keys to broadcast, a fixed-size bitmap of their hashes is broadcast instead.
    It drops most non-matching rows before the shuffle, and an exact join removes the false positives.
    """
    keys_df = keys_df.select(key)
    if fits_broadcast(keys_df):
        return facts.join(keys_df, key, "left_semi")
    return join_dimension(
        _screen(facts, keys_df, key, "left_semi"), keys_df.distinct(), key, "left_semi"
    )


def left_join_sparse(facts: DataFrame, notes: DataFrame, key: str) -> DataFrame:
    """Left join a wide fact table to a materialized ``notes`` table that matches only a small fraction of its rows.

    ``facts`` is scanned twice, but only rows that pass the bitmap filter (see ``filter_by_keys``) are shuffled.
    """
    if fits_broadcast(notes):
        return facts.join(notes, key, "left")
    joined_df = join_dimension(
        _screen(facts, notes, key, "left_semi"), notes, key, "left"
    )
    return union_by_name([joined_df, _screen(facts, notes, key, "left_anti")])


def repartition_unless_skewed(
    df: DataFrame, key: str, keys_from: DataFrame | None = None
) -> DataFrame:
    """Repartition ``df`` by ``key`` so that downstream aggregations and joins that include it avoid a shuffle.

    If there is a hot key, ``df`` is returned unchanged to avoid overloading one task; each downstream step
    then partially aggregates before its own shuffle. A table too small to be worth sampling is also returned
    unchanged. See ``join_dimension`` for ``keys_from``.
    """
    source_df = df if keys_from is None else keys_from
    return (
        df
        if fits_broadcast(source_df) or hot_keys(source_df, key)
        else df.repartition(key)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_labels(column: str, dfs_by_label: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames as in ``union_by_name``, prepending a ``column`` with each one's label."""
    return union_by_name(
        df.select(F.lit(label).alias(column), "*") for label, df in dfs_by_label.items()
    )


def cross_join_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine single-row DataFrames into one row. Their column names must not overlap."""
    combined_df = union_by_name(summaries)
    return combined_df.agg(*(F.max(name).alias(name) for name in combined_df.columns))
