"""Check k-means and clustering metrics against naive reference implementations on small datasets."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import by_hand
from tillworks.errors import DataError
from tillworks.operators import distance_sums
from tillworks.operators.cluster_scores import (
    adjusted_rand_index,
    compute_quality_scores,
)
from tillworks.operators.kernels import distance_blocks
from tillworks.operators.kmeans import KMeans
from tillworks.operators.model_selection import stability_level
from tillworks.operators.silhouette import estimate_silhouettes, mean_silhouettes
from tillworks.sources.local import create_local_dataframe

FEATURE_COLUMNS = ["x", "y"]


def make_points_df(spark, points, labels=None):
    labels = np.zeros(len(points), int) if labels is None else np.array(labels)
    rows = zip(range(len(points)), *np.array(points, float).T.tolist(), labels.tolist())
    return create_local_dataframe(
        spark, rows, "id int, x double, y double, cluster int"
    )


def make_collinear_points(*positions):
    return [(position, 0) for position in positions]


@pytest.fixture(scope="module")
def blobs():
    """Return points and labels for three overlapping Gaussian blobs, with a third of all rows at a single point."""
    rng = np.random.default_rng(1)
    points = rng.normal(size=(3000, 2)) + rng.choice([(0, 0), (4, 0), (0, 5)], 3000)
    points = np.vstack([points, np.tile([0.3, 0.1], (1500, 1))])
    return points, by_hand.assign_clusters(points, [(0, 0), (4, 0), (0, 5)])


def test_scores_match_hand_computed_values(spark):
    df = make_points_df(
        spark, make_collinear_points(0, 2, 4, 10, 12, 20), [0, 0, 0, 1, 1, 1]
    )
    assert tuple(compute_quality_scores(df, FEATURE_COLUMNS).first()) == pytest.approx(
        (6, 2, 64, 13.5, 4 / 9)
    )
    overall = (
        mean_silhouettes(df, FEATURE_COLUMNS, "cluster")
        .filter("cluster IS NULL")
        .first()
    )
    assert overall.silhouette_score == pytest.approx(0.594841, abs=1e-6)
    relabelled_df = df.withColumn("other", F.expr("id div 2"))
    assert tuple(
        adjusted_rand_index(relabelled_df, "cluster", "other").first()
    ) == pytest.approx((6, 6, 3, 2, 8 / 33))


def test_scores_match_reference_with_arbitrary_cluster_ids(spark, blobs):
    points, labels = blobs
    df = make_points_df(spark, points, 70 - labels * 9)
    reference_scores = [
        metric(points, labels)
        for metric in (
            by_hand.inertia,
            by_hand.calinski_harabasz,
            by_hand.davies_bouldin,
        )
    ]
    assert list(
        compute_quality_scores(df, FEATURE_COLUMNS).first()[2:]
    ) == pytest.approx(reference_scores, rel=1e-10)

    ari_row = adjusted_rand_index(
        df.withColumn("half", F.col("x") > 1), "half", "cluster"
    ).first()
    assert ari_row.adjusted_rand_index == pytest.approx(
        by_hand.adjusted_rand_index(labels, points[:, 0] > 1)
    )

    silhouettes = by_hand.silhouettes(points, labels)
    expected = {None: silhouettes.mean()} | {
        70 - label * 9: silhouettes[labels == label].mean() for label in range(3)
    }
    actual = dict(
        mean_silhouettes(df, FEATURE_COLUMNS, "cluster")
        .select("cluster", "silhouette_score")
        .collect()
    )
    assert actual == pytest.approx(expected, abs=1e-11)


def test_degenerate_clusterings_have_defined_scores(spark):
    # Two coincident clusters, one singleton cluster and one cluster of identical points.
    df = make_points_df(
        spark, [(0.7, 1.1)] * 4 + [(9.3, 0.1)] + [(5.1, 3.3)] * 2, [0, 0, 1, 1, 2, 3, 3]
    )
    silhouettes = dict(
        mean_silhouettes(df, FEATURE_COLUMNS, "cluster")
        .select("cluster", "silhouette_score")
        .collect()
    )
    assert silhouettes == {0: 0, 1: 0, 2: 0, 3: 1, None: 2 / 7}
    assert compute_quality_scores(df, FEATURE_COLUMNS).first()[2:] == (0, 1, 0)
    assert (
        adjusted_rand_index(df.withColumn("same", F.col("id")), "id", "same")
        .first()
        .adjusted_rand_index
        == 1
    )
    with pytest.raises(DataError, match="two clusters"):
        mean_silhouettes(df.filter("cluster = 0"), FEATURE_COLUMNS, "cluster")


@pytest.mark.parametrize("blocks", [1, 2])
def test_distance_sums_match_brute_force_without_evaluating_all_pairs(
    monkeypatch, blocks
):
    rng = np.random.default_rng(2)
    num_points = 80_000
    pair_counts = []
    points = np.array(
        [
            rng.integers(900, size=num_points) / 240,
            2 * (rng.random(num_points) < 0.1),
            rng.normal(size=num_points),
        ]
    )
    points[:, 0] = 300, 0, -40
    weights = rng.integers(4, size=(num_points, 2)).astype(float)
    block_ids = (points[0] > 1.8) * (blocks - 1)

    def distance_blocks_spy(left, right):
        pair_counts.append(left.shape[1] * right.shape[1])
        return distance_blocks(left, right)

    monkeypatch.setattr(distance_sums, "distance_blocks", distance_blocks_spy)
    sums = distance_sums.compute_distance_sums(points, weights, block_ids)
    assert sum(pair_counts) < num_points**2 / 6
    for index in range(0, num_points, 800):
        target_mask = block_ids == blocks - 1 - block_ids[index]
        distances = np.linalg.norm(points[:, target_mask] - points[:, [index]], axis=0)
        assert sums[index] == pytest.approx(distances @ weights[target_mask], rel=1e-13)


def test_sampled_silhouettes_are_within_tolerance_and_deterministic(spark, blobs):
    points, labels = blobs
    # Mislabelling a quarter of the rows raises the per-point silhouette variance enough to require a larger sample.
    noisy_labels = np.where(np.arange(len(points)) % 4 == 0, (labels + 1) % 3, labels)
    df = make_points_df(spark, points, labels).withColumn(
        "noisy", F.expr("if(id % 4 = 0, (cluster + 1) % 3, cluster)")
    )

    clean_estimate = estimate_silhouettes(
        df, FEATURE_COLUMNS, ["cluster"], "id", tolerance=0.05
    )
    combined_estimate = estimate_silhouettes(
        df, FEATURE_COLUMNS, ["cluster", "noisy"], "id", tolerance=0.05
    )
    assert (
        clean_estimate.rows_scored
        < combined_estimate.rows_scored
        < combined_estimate.rows
        == len(points)
    )
    exact_scores = {
        "cluster": by_hand.silhouettes(points, labels).mean(),
        "noisy": by_hand.silhouettes(points, noisy_labels).mean(),
    }
    assert combined_estimate.scores == pytest.approx(exact_scores, abs=0.05)
    repartitioned_estimate = estimate_silhouettes(
        df.repartition(5), FEATURE_COLUMNS, ["cluster"], "id", tolerance=0.05
    )
    assert repartitioned_estimate.scores == pytest.approx(
        clean_estimate.scores, abs=1e-12
    )


def test_fits_match_reference_inertia_and_are_partition_invariant(
    spark, blobs, as_if_large
):
    points, _ = blobs
    configs = [(2, 42), (3, 42), (3, 7), (6, 42)]
    fits = KMeans(make_points_df(spark, points), FEATURE_COLUMNS).fit(configs)
    repartitioned_fits = KMeans(
        make_points_df(spark, points[::-1]).repartition(3), FEATURE_COLUMNS
    ).fit(configs)
    for (k, seed), fit in fits.items():
        assert fit.inertia == pytest.approx(
            by_hand.inertia(points, by_hand.assign_clusters(points, fit.centres)),
            rel=1e-3,
        )
        assert fit.inertia <= 1.01 * by_hand.best_inertia(points, k)
        assert np.allclose(fit.centres, repartitioned_fits[k, seed].centres)


def test_fits_are_robust_to_single_recency_outlier(spark):
    rng = np.random.default_rng(2)
    num_customers = 100_000
    # The last customer's recency simulates a purchase with the placeholder date 1900-01-01.
    recency = np.append(rng.triangular(0, 0, 970, num_customers - 1).round(), 45_533)
    features = np.column_stack(
        [
            recency,
            np.log1p(rng.geometric(0.85, num_customers).clip(max=4)),
            rng.normal(5, 1, num_customers),
        ]
    )
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    df = create_local_dataframe(spark, points.tolist(), "r double, f double, m double")
    for (k, _), fit in (
        KMeans(df, df.columns).fit([(k, 42) for k in range(2, 9)]).items()
    ):
        assert fit.inertia <= (
            1.03 if k == 4 else 1.06
        ) * by_hand.best_kmeans_plus_plus_inertia(points, k)


def test_near_duplicate_points_produce_no_empty_clusters(spark):
    points = make_collinear_points(0, 0.001, 0.002, 100) * 3
    kmeans = KMeans(make_points_df(spark, points), FEATURE_COLUMNS)
    assert np.allclose(kmeans.fit([(4, 42)])[4, 42].centres, points[:4])
    with pytest.raises(DataError, match="needs 5 distinct points and there are 4"):
        kmeans.fit([(4, 42)], min_points=5)


def test_distinct_points_become_centroids_when_fewer_than_k(spark):
    assert list(
        KMeans(make_points_df(spark, make_collinear_points(1, 1, 7)), FEATURE_COLUMNS)
        .fit([(4, 42)])[4, 42]
        .centres
    ) == make_collinear_points(1, 7)


def test_refit_breaks_ties_by_lowest_index_and_keeps_empty_cluster_centroid(spark):
    fit = KMeans(
        make_points_df(spark, make_collinear_points(0, 2, 4)), FEATURE_COLUMNS
    ).refit(make_collinear_points(3, 1, 50))
    assert (list(fit.centres), fit.iterations, fit.empty_clusters) == (
        make_collinear_points(3, 0, 50),
        2,
        1,
    )


def test_refit_stops_at_max_iterations(spark, blobs):
    assert (
        KMeans(make_points_df(spark, blobs[0]), FEATURE_COLUMNS, max_iterations=2)
        .refit(make_collinear_points(-3, -2, -1))
        .iterations
        == 2
    )


def test_stability_level_lower_bounds_are_inclusive(spark):
    means_df = create_local_dataframe(
        spark, zip([0.90, 0.89, 0.75, 0.50, 0.49]), "mean double"
    )
    levels = [
        row[0] for row in means_df.select(stability_level(F.col("mean"))).collect()
    ]
    assert levels == ["Excellent", "Good", "Good", "Moderate", "Poor"]
