"""Tests comparing the model fitting and scoring jobs with reference implementations on the sample tables."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tests import by_hand
from tests.comparing import assert_rows_equal, read_csv_folder, run_sql
from tests.shops import write_parquet
from tillworks.errors import DataError
from tillworks.operators.features import FEATURES, UNSCALED_FEATURES
from tillworks.operators.segments import SegmentModel
from tillworks.plans import scoring, segment_reporting, segmentation
from tillworks.plans.customers_sql import RFM_FEATURES
from tillworks.plans.scoring_sql import WITH_SCORED
from tillworks.schema import CUSTOMER_UNIQUE_ID


def query_to_pandas(data_dir, query):
    columns, rows = run_sql(data_dir, query)
    return (
        pd.DataFrame(rows, columns=columns).set_index(CUSTOMER_UNIQUE_ID).sort_index()
    )


def to_pandas_by_person(df):
    return df.toPandas().set_index(CUSTOMER_UNIQUE_ID).sort_index()


@pytest.fixture(scope="module")
def features(sample_data):
    return query_to_pandas(sample_data, RFM_FEATURES)


@pytest.fixture(scope="module")
def points(features):
    return features[list(FEATURES)].to_numpy()


@pytest.fixture(scope="module")
def scored(sample_data):
    return query_to_pandas(sample_data, f"{WITH_SCORED} FROM scored")


def assert_good_fit(points, labels, k=4):
    assert set(labels) == set(range(k))
    assert by_hand.inertia(points, labels) <= 1.01 * by_hand.best_inertia(points, k)
    assert (
        by_hand.assign_clusters(points, by_hand.compute_centroids(points, labels))
        == labels
    ).mean() >= 0.99


def test_kmeans_clusters(spark, sample_data, points):
    clusters_pdf = to_pandas_by_person(segmentation.kmeans_clusters(spark, sample_data))
    labels = clusters_pdf.cluster.to_numpy()
    assert np.allclose(clusters_pdf[list(FEATURES)], points)
    assert_good_fit(points, labels)
    assert np.allclose(
        clusters_pdf.squared_distance,
        ((points - by_hand.compute_centroids(points, labels)[labels]) ** 2).sum(axis=1),
    )


def test_k_sweep(spark, sample_data, points, tmp_path):
    sweep = segmentation.k_sweep(spark, sample_data, str(tmp_path)).collect()
    assert [row.k for row in sweep] == list(range(2, 9))
    for row in sweep:
        labels = by_hand.assign_clusters(points, row.centres)
        assert_good_fit(points, labels, row.k)
        assert row.inertia == pytest.approx(by_hand.inertia(points, labels))
        assert row.calinski_harabasz_score == pytest.approx(
            by_hand.calinski_harabasz(points, labels)
        )
        assert row.davies_bouldin_score == pytest.approx(
            by_hand.davies_bouldin(points, labels)
        )
        assert row.silhouette_score == pytest.approx(
            by_hand.silhouettes(points, labels).mean(), abs=0.02
        )
        assert row.best_silhouette == (
            row is max(sweep, key=lambda r: r.silhouette_score)
        )
        assert row.best_calinski_harabasz == (
            row is max(sweep, key=lambda r: r.calinski_harabasz_score)
        )
        assert row.best_davies_bouldin == (
            row is min(sweep, key=lambda r: r.davies_bouldin_score)
        )
        assert row.selected == (row.k == 4)
    assert np.allclose(
        read_csv_folder(tmp_path / "cluster_count_scores.csv").inertia,
        [row.inertia for row in sweep],
    )
    assert list(read_csv_folder(tmp_path / "selected_cluster_count.csv").k) == [4]


def test_seed_stability(spark, sample_data, points):
    results_by_seed = {
        row.seed: row
        for row in segmentation.seed_stability(spark, sample_data).collect()
    }
    assert set(results_by_seed) == {42, 7, 21, 100, 123}
    baseline_labels = by_hand.assign_clusters(points, results_by_seed[42].centres)
    for row in results_by_seed.values():
        labels = by_hand.assign_clusters(points, row.centres)
        assert_good_fit(points, labels)
        assert row.adjusted_rand_index == pytest.approx(
            by_hand.adjusted_rand_index(baseline_labels, labels)
        )
        assert row.silhouette_score == pytest.approx(
            by_hand.silhouettes(points, labels).mean(), abs=0.02
        )
        assert row.mean_rand_index == pytest.approx(
            np.mean([r.adjusted_rand_index for r in results_by_seed.values()])
        )
        assert row.mean_silhouette == pytest.approx(
            np.mean([r.silhouette_score for r in results_by_seed.values()])
        )
        assert row.stability_level == "Excellent"


def test_segmentation_scoring_and_recommendations_end_to_end(
    spark, sample_data, points, tmp_path
):
    output_dir = f"{tmp_path}/run"
    segmented_df = segmentation.segment_customers(spark, sample_data, output_dir)
    customers_pdf = to_pandas_by_person(segmented_df)
    assert_good_fit(points, customers_pdf.cluster.to_numpy())

    means = (
        customers_pdf.astype({"monetary": float})
        .groupby("segment")[["frequency", "monetary", "recency"]]
        .mean()
    )
    for metric, segment in zip(
        means.columns, ["Loyal High Value", "High Value", "At Risk"]
    ):
        assert means[metric].idxmax() == segment
        means = means.drop(segment)
    assert list(means.index) == ["Recent Low Value"]

    evaluation_reports = {
        "cluster_count_scores",
        "selected_cluster_count",
        "seed_stability",
        "silhouette_sample",
    }
    assert {path.stem for path in Path(output_dir).glob("*.csv")} == {
        "customer_segments",
        "cluster_profile",
        *evaluation_reports,
    }
    rescored_df = scoring.score_customers(
        spark, sample_data, SegmentModel.load(spark, output_dir)
    )
    assert_rows_equal(rescored_df, segmented_df.select(*rescored_df.columns))
    strategy_df = segment_reporting.business_recommendations(spark, output_dir)
    assert (
        dict(strategy_df.select("segment", "customers").collect())
        == customers_pdf.segment.value_counts().to_dict()
    )
    with pytest.raises(FileExistsError):
        segmentation.segment_customers(spark, sample_data, output_dir)


def test_reloaded_model_preserves_scaling_and_assignments(spark, sample_data, features):
    report = segmentation.segment_model_save_load(spark, sample_data).collect()
    assert len({(row.segment, row.feature) for row in report}) == len(report) == 12
    assert sum(row.customers for row in report) == len(UNSCALED_FEATURES) * len(
        features
    )
    for row in report:
        values = features[row.feature]
        assert (row.feature_mean, row.feature_deviation) == pytest.approx(
            (values.mean(), values.std(ddof=0))
        )
        assert (row.frequency_cap, row.changed_customers) == (
            features.frequency_cap.iloc[0],
            0,
        )


def test_default_model_exact_and_estimated_silhouettes(spark, sample_data, scored):
    silhouettes = pd.Series(
        by_hand.silhouettes(np.stack(scored.point), scored.cluster.to_numpy()),
        scored.segment,
    )
    groups = [*silhouettes.groupby("segment"), ("All", silhouettes)]
    expected = [(segment, len(group), float(group.mean())) for segment, group in groups]
    assert_rows_equal(scoring.silhouette_exact(spark, sample_data), expected)
    assert_rows_equal(
        scoring.silhouette_estimate(spark, sample_data),
        [(len(silhouettes), len(silhouettes), round(float(silhouettes.mean()), 9))],
    )


def test_kmeans_refit_matches_lloyds_algorithm(spark, sample_data, scored):
    points = np.stack(scored.point)
    centroids, iterations = by_hand.run_lloyd_kmeans(
        points, scoring.DEFAULT_MODEL.centres
    )
    labels = by_hand.assign_clusters(points, centroids)
    expected = []
    for cluster, centroid in enumerate(centroids):
        cluster_mask = labels == cluster
        reassigned_count = int((cluster_mask & (scored.cluster != cluster)).sum())
        inertia = float(((points[cluster_mask] - centroid) ** 2).sum())
        expected.append(
            (
                cluster,
                *centroid.tolist(),
                int(cluster_mask.sum()),
                reassigned_count,
                inertia,
                iterations,
            )
        )
    assert_rows_equal(scoring.kmeans_refit(spark, sample_data), expected)


@pytest.mark.parametrize(
    ("job", "rows", "message"),
    [
        (segmentation.segment_customers, [("a", 1, 1, None)], "missing_values"),
        (
            segmentation.k_sweep,
            [(n, n % 8, 1, 5) for n in range(30)],
            "needs 9 distinct points",
        ),
        (
            segmentation.seed_stability,
            [(n, n % 4, 1, 5) for n in range(30)],
            "needs 5 distinct points",
        ),
        (
            scoring.score_customers,
            [(n, n * 30, 1, 5) for n in range(30)],
            "exactly the clusters 0 to 3",
        ),
    ],
)
def test_invalid_rfm_input_raises_data_error(spark, tmp_path, job, rows, message):
    with pytest.raises(DataError, match=message):
        job(spark, write_parquet(tmp_path, {"customer_rfm": rows}))
