"""Row numbers and ranks without a window that would move a whole table or group into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.columns import collection_literal
from tillworks.operators.joins import join_dimension
from tillworks.sources.scratch import materialize

# monotonically_increasing_id stores a row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33


def add_row_numbers(
    df: DataFrame, output_column: str, start: int = 1, dense: bool = False
) -> DataFrame:
    """Prepend ``output_column`` to ``df``, with consecutive row numbers beginning at ``start``.

    Rows are numbered within their partition and materialized, so that a retried task cannot renumber them.
    Each partition is then offset by the row count of the preceding ones. No row is shuffled, and only one count
    per partition is collected. ``dense`` is passed to ``materialize``.
    """
    with_ids = materialize(
        df.withColumn(output_column, F.monotonically_increasing_id()), dense=dense
    )
    partition_id = F.shiftright(output_column, _ROW_OFFSET_BITS).cast("int")
    row_counts = dict(with_ids.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=start,
    )
    row_offset = F.col(output_column).bitwiseAND((1 << _ROW_OFFSET_BITS) - 1)
    row_number = (
        collection_literal(list(offsets), "array<bigint>")[partition_id] + row_offset
    )
    return with_ids.select(row_number.alias(output_column), *df.columns)


def rank_within_group(
    df: DataFrame, group_key: str, order_by: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Rank rows from 1 within each non-null ``group_key``, sorted by ``order_by``, which must have no ties.

    Range partitioning spreads a large group over many tasks while keeping its row numbers consecutive.
    """
    ordered = df.repartitionByRange(group_key, *order_by).sortWithinPartitions(
        group_key, *order_by
    )
    numbered = add_row_numbers(ordered, output_column)
    group_offsets = materialize(
        numbered.groupBy(group_key).agg(F.min(output_column).alias("_first"))
    )
    rank = F.col(output_column) - F.col("_first") + 1
    return join_dimension(numbered, group_offsets, group_key).select(
        *df.columns, rank.alias(output_column)
    )
