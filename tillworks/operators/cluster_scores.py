"""Clustering metrics computed from per-cluster aggregates, in time linear in the row count.

``by`` names the columns that identify each clustering in a long-format table; each is scored separately.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.money import sum_counts
from tillworks.sources.local import materialize_small_table


def _squared_distance(left: Sequence[Column], right: Column) -> Column:
    diffs = [value - right[index] for index, value in enumerate(left)]
    return sum(diff * diff for diff in diffs)


def with_centroid_distance(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``centroid``, the mean of the row's ``cluster``, and the row's ``squared_distance`` from it."""
    keys = [*by, "cluster"]
    centroids = materialize_small_table(
        df.groupBy(*keys).agg(F.array(*map(F.avg, features)).alias("centroid")),
        "clusters",
    )
    distance = _squared_distance(
        [F.col(name) for name in features], F.col("centroid")
    ).alias("squared_distance")
    return df.join(F.broadcast(centroids), keys, "left").select(
        *df.columns, "centroid", distance
    )


def compute_quality_scores(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute inertia and the Calinski-Harabasz (1974) and Davies-Bouldin (1979) scores for ``cluster``.

    Higher is better for Calinski-Harabasz and lower for Davies-Bouldin. Both are null for a single cluster.
    """
    size, dims = F.col("size"), range(len(features))
    cluster_stats = (
        with_centroid_distance(df, features, by)
        .groupBy(*by, "cluster")
        .agg(
            F.count("*").alias("size"),
            F.array(*(F.first(F.col("centroid")[dim]) for dim in dims)).alias(
                "centroid"
            ),
            F.sum("squared_distance").alias("within"),
            F.avg(F.sqrt("squared_distance")).alias("spread"),
        )
    )
    window = Window.partitionBy(*by)
    centroid = [F.col("centroid")[dim] for dim in dims]
    with_peers = cluster_stats.withColumns(
        {
            "mean": F.array(
                *(
                    F.sum(coord * size).over(window) / F.sum(size).over(window)
                    for coord in centroid
                )
            ),
            "peers": F.collect_list(F.struct("centroid", "spread")).over(window),
        }
    )

    def compute_similarity(peer: Column) -> Column:
        # Treat the ratio as 0 at distance 0, e.g. when comparing a cluster with itself.
        distance = F.sqrt(_squared_distance(centroid, peer["centroid"]))
        return F.coalesce(
            F.try_divide(F.col("spread") + peer["spread"], distance), F.lit(0.0)
        )

    n = sum_counts(size)
    k = F.count("*")
    within_ss = F.sum("within")
    between_ss = F.sum(size * _squared_distance(centroid, F.col("mean")))
    variance_ratio = F.when(within_ss == 0, 1.0).otherwise(
        F.try_divide(between_ss * (n - k), within_ss * (k - 1))
    )
    return with_peers.groupBy(*by).agg(
        n.alias("customers"),
        k.cast("int").alias("clusters"),
        within_ss.alias("inertia"),
        F.when(k > 1, variance_ratio).alias("calinski_harabasz_score"),
        F.when(
            k > 1, F.avg(F.array_max(F.transform("peers", compute_similarity)))
        ).alias("davies_bouldin_score"),
    )


def adjusted_rand_index(
    df: DataFrame, current: str, candidate: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the chance-adjusted agreement of two labellings (Hubert and Arabie, 1985); 1 is full agreement.

    Pair counts come from the contingency table, so row pairs are never generated.
    """
    contingency = df.groupBy(*by, current, candidate).count()
    margins = ([], [current], [candidate], [current, candidate])
    group_sizes = contingency.groupingSets(
        [[*by, *margin] for margin in margins], *by, current, candidate
    ).agg(
        F.sum("count").cast("decimal(18,0)").alias("size"),
        (F.grouping(current) == 0).alias("same_current"),
        (F.grouping(candidate) == 0).alias("same_candidate"),
    )

    def count_pairs(same_current: bool, same_candidate: bool) -> Column:
        in_grouping_set = (F.col("same_current") == same_current) & (
            F.col("same_candidate") == same_candidate
        )
        return (
            sum_counts(F.when(in_grouping_set, F.col("size") * (F.col("size") - 1))) / 2
        )

    counts = group_sizes.groupBy(*by).agg(
        F.coalesce(F.max("size"), F.lit(0)).alias("customers"),
        count_pairs(False, False).alias("all_pairs"),
        count_pairs(True, False).alias("current_pairs"),
        count_pairs(False, True).alias("candidate_pairs"),
        count_pairs(True, True).alias("shared_pairs"),
    )
    pair_columns = ("current_pairs", "candidate_pairs", "shared_pairs")
    a, b, shared = (F.col(name).cast("double") for name in pair_columns)
    expected = a * F.try_divide(b, F.col("all_pairs").cast("double"))
    ari = F.coalesce(
        F.try_divide(shared - expected, (a + b) / 2 - expected), F.lit(1.0)
    )
    # Above about four billion rows the pair counts overflow bigint and become null; the index is still correct.
    bigint_counts = (
        F.col(name).try_cast("bigint").alias(name)
        for name in ("customers", *pair_columns)
    )
    return counts.select(*by, *bigint_counts, ari.alias("adjusted_rand_index"))
