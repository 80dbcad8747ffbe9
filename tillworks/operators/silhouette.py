"""Silhouette scores (Rousseeuw, 1987) using Euclidean distance; MLlib only offers the squared variant.

A row's silhouette is (b - a) / max(a, b), where a is its mean distance to the rest of its own cluster and b
is its smallest mean distance to another cluster. Both the exact and sampled implementations sum distances
within each task and emit one row of sums per point, never a row per pair.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.errors import DataError
from tillworks.functions.columns import collection_literal
from tillworks.operators.distance_sums import compute_distance_sums
from tillworks.operators.kernels import (
    distance_blocks,
    build_membership_matrix,
    to_matrix,
)
from tillworks.operators.kmeans import WEIGHT
from tillworks.operators.numbering import add_row_numbers
from tillworks.operators.sampling import take_deterministic_sample
from tillworks.sources.local import collect_bounded
from tillworks.sources.scratch import materialize

# Block size limits for the exact silhouette, which processes two blocks of distinct points at a time.
_MIN_BLOCK_POINTS = 1_000
_MAX_BLOCK_POINTS = 250_000

# An estimate is accepted when the tolerance is at least this many standard errors.
_Z_SCORE = 4

# Assumed variance of per-row silhouettes, used to size the initial sample.
_TYPICAL_VARIANCE = 0.05

# Silhouettes lie in [-1, 1], so this caps the sample size at (4 / 0.004)^2 = 1,000,000 rows.
_MIN_TOLERANCE = 0.004


@dataclass(frozen=True)
class SilhouetteEstimate:
    """Mean silhouette per label column, estimated from a sample of ``rows_scored`` out of ``rows`` rows."""

    rows: int
    rows_scored: int
    scores: dict[str, float]


class _Clusterings:
    """Deduplicated points, weighted by row count, with cluster assignments from one or more label columns.

    Each cluster of each label column has a slot: its index in a point's array of distance sums. ``slots``
    names the columns of ``points`` that hold the slot of the point's own cluster, one per label column.
    """

    def __init__(self, df: DataFrame, features: Sequence[str], labels: Sequence[str]):
        distinct_points = materialize(
            df.groupBy(*features, *labels).agg(F.count("*").alias(WEIGHT))
        )
        members = distinct_points.select(
            F.posexplode(F.array(*labels)).alias("labelling", "label"), WEIGHT
        )
        counts = members.groupBy("labelling", "label").agg(
            F.sum(WEIGHT).alias("size"), F.count("*").alias("points")
        )
        self._clusters = sorted(collect_bounded(counts, "clusters", max_rows=1_000))
        self._labels = labels
        self._spans = [
            [
                slot
                for slot, cluster in enumerate(self._clusters)
                if cluster.labelling == label_index
            ]
            for label_index in range(len(labels))
        ]
        if min(map(len, self._spans)) < 2:
            raise DataError("a silhouette needs at least two clusters")

        self.rows = sum(self._clusters[slot].size for slot in self._spans[0])
        self.point_count = sum(self._clusters[slot].points for slot in self._spans[0])
        self.slots = [f"slot_{label_index}" for label_index in range(len(labels))]
        self.sums = [f"sum_{slot}" for slot in range(len(self._clusters))]
        self.points = self.with_slots(distinct_points)

    def with_slots(self, df: DataFrame) -> DataFrame:
        """Add the ``slots`` columns to a DataFrame that contains the label columns."""
        slots = (
            F.array_position(
                F.lit([self._clusters[slot].label for slot in span]), F.col(label)
            )
            - 1
            + span[0]
            for label, span in zip(self._labels, self._spans)
        )
        return df.withColumns(
            {name: slot.cast("int") for name, slot in zip(self.slots, slots)}
        )

    def with_sums_schema(self, df: DataFrame) -> str:
        """Return the DDL schema of ``df`` with the distance sum columns appended."""
        return ", ".join(
            [
                *(f"{name} {dtype}" for name, dtype in df.dtypes),
                *(f"{name} double" for name in self.sums),
            ]
        )

    def silhouettes(self, partial_sums: DataFrame) -> DataFrame:
        """Aggregate each point's partial distance sums and compute ``silhouettes``, one score per label column."""
        point_columns = [name for name in partial_sums.columns if name not in self.sums]
        totals = partial_sums.groupBy(*point_columns).agg(
            F.array(*map(F.sum, self.sums)).alias("sums")
        )
        sizes = collection_literal(
            [cluster.size for cluster in self._clusters], "array<bigint>"
        )
        sums = F.col("sums")

        def compute_silhouette(own_slot: Column, span: list[int]) -> Column:
            other_slots = F.array_remove(
                collection_literal(span, "array<int>"), own_slot
            )
            a = F.try_divide(sums[own_slot], sizes[own_slot] - 1)
            b = F.array_min(
                F.transform(other_slots, lambda slot: sums[slot] / sizes[slot])
            )
            return F.coalesce(F.try_divide(b - a, F.greatest(a, b)), F.lit(0.0))

        scores = map(compute_silhouette, map(F.col, self.slots), self._spans)
        return totals.select(*point_columns, F.array(*scores).alias("silhouettes"))


def exact_silhouettes(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Return the ``label``, exact ``silhouette`` and ``weight`` (row count) of each distinct point.

    Every pair of points contributes; see ``compute_distance_sums``. Points are sorted and split into equal
    blocks of bounded size, so most blocks are far apart. Each pair of blocks forms a tile, a single unit of
    work that computes distance sums for both blocks.
    """
    clusterings = _Clusterings(df, features, [label])
    points = clusterings.points
    slots = clusterings.slots
    sums = clusterings.sums
    point_columns = points.columns
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        math.ceil(clusterings.point_count / _MAX_BLOCK_POINTS),
        min(math.isqrt(8 * parallelism), clusterings.point_count // _MIN_BLOCK_POINTS),
    )

    def compute_tile_sums(tile: pa.Table) -> pa.Table:
        coordinates = to_matrix(tile, features)
        block_ids = tile.column("block").to_numpy()
        membership = build_membership_matrix(
            to_matrix(tile, slots), tile.column(WEIGHT).to_numpy(), len(sums)
        )
        totals = compute_distance_sums(coordinates, membership, block_ids)
        return pa.table(
            [*tile.select(point_columns).columns, *totals.T], point_columns + sums
        )

    sorted_points = add_row_numbers(points.orderBy(*features), "place", start=0)
    low = F.least("block", "partner")
    high = F.greatest("block", "partner")
    tiles = (
        sorted_points.withColumn(
            "block", F.expr(f"place * {num_blocks} div {clusterings.point_count}")
        )
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))))
        .select(
            *point_columns,
            "block",
            (F.shiftright(high * (high + 1), 1) + low).cast("int").alias("tile"),
        )
        # Tiles are small but compute-intensive, so repartition them evenly rather than let AQE coalesce them.
        .repartitionById(
            min(num_blocks * (num_blocks + 1) // 2, 8 * max(parallelism, num_blocks)),
            "tile",
        )
    )
    partial_sums = tiles.groupBy("tile").applyInArrow(
        compute_tile_sums, clusterings.with_sums_schema(points)
    )
    return clusterings.silhouettes(partial_sums).select(
        label, F.col("silhouettes")[0].alias("silhouette"), WEIGHT
    )


def mean_silhouettes(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Compute the customer count and exact mean silhouette per ``label``, plus an overall row with a null label."""
    return (
        exact_silhouettes(df, features, label)
        .rollup(label)
        .agg(
            F.sum(WEIGHT).alias("customers"),
            (F.sum(F.col("silhouette") * F.col(WEIGHT)) / F.sum(WEIGHT)).alias(
                "silhouette_score"
            ),
        )
    )


def estimate_silhouettes(
    df: DataFrame,
    features: Sequence[str],
    labels: Sequence[str],
    key: str,
    tolerance: float = 0.01,
) -> SilhouetteEstimate:
    """Estimate the mean silhouette for each label column to within ``tolerance``, in linear time.

    A sample selected by hashing the unique ``key`` is scored exactly against all rows, so the estimate is
    unbiased and deterministic. The sample grows until its standard error is small enough. Its size depends
    on the tolerance rather than the table size, and a table no larger than the sample is scored in full.
    """
    if tolerance < _MIN_TOLERANCE:
        raise ValueError(f"the tolerance must be at least {_MIN_TOLERANCE}")
    clusterings = _Clusterings(df, features, labels)
    max_size = math.ceil((_Z_SCORE / tolerance) ** 2)
    size = math.ceil(max_size * _TYPICAL_VARIANCE)
    while True:
        sample = clusterings.with_slots(
            take_deterministic_sample(df, key, size)
        ).select(key, *features, *clusterings.slots)
        broadcast_sample = df.sparkSession.sparkContext.broadcast(sample.toArrow())
        scored = clusterings.silhouettes(
            _compute_sample_distance_sums(
                clusterings, sample, broadcast_sample, features
            )
        )
        moments = (
            scored.select(F.posexplode("silhouettes"))
            .groupBy("pos")
            .agg(F.avg("col"), F.var_pop("col"))
        )
        _, means, variances = zip(*sorted(moments.collect()))
        broadcast_sample.destroy()
        required_size = math.ceil(max_size * max(variances))
        if size >= min(required_size, max_size, clusterings.rows):
            # Round to nine decimal places to remove floating-point noise caused by task completion order.
            scores = {label: round(mean, 9) for label, mean in zip(labels, means)}
            return SilhouetteEstimate(
                clusterings.rows, min(size, clusterings.rows), scores
            )
        size = min(max_size, max(required_size, 2 * size))


def _compute_sample_distance_sums(
    clusterings: _Clusterings,
    sample: DataFrame,
    broadcast_sample: Broadcast,
    features: Sequence[str],
) -> DataFrame:
    """Compute partial distance sums for every row of ``broadcast_sample`` against each partition of points."""
    slots = clusterings.slots
    sums = clusterings.sums
    points = clusterings.points
    sc = sample.sparkSession.sparkContext

    def compute_partition_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sample_table = broadcast_sample.value
        coordinates = to_matrix(sample_table, features)
        totals = np.zeros((len(sample_table), len(sums)))
        for batch in batches:
            membership = build_membership_matrix(
                to_matrix(batch, slots), batch.column(WEIGHT).to_numpy(), len(sums)
            )
            for rows, columns, distances in distance_blocks(
                coordinates, to_matrix(batch, features)
            ):
                totals[rows] += distances @ membership[columns]
        yield from pa.table(
            [*sample_table.columns, *totals.T], sample_table.column_names + sums
        ).to_batches()

    # Each point requires one distance per sampled row, so size partitions by compute cost rather than bytes.
    num_partitions = max(
        math.ceil(clusterings.point_count / 1_000_000),
        min(sc.defaultParallelism, clusterings.point_count // 5_000),
    )
    return points.repartition(num_partitions, *features).mapInArrow(
        compute_partition_sums, clusterings.with_sums_schema(sample)
    )
