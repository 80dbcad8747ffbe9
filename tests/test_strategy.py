"""Tests for cluster naming, stored segment validation and marketing exports."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.comparing import read_csv_folder
from tillworks.errors import DataError
from tillworks.operators import segment_reports
from tillworks.operators.segments import (
    AT_RISK,
    HIGH_VALUE,
    LOYAL,
    RECENT,
    SEGMENTS,
    name_clusters,
)
from tillworks.operators.strategy import (
    PLAYBOOK,
    Recommendation,
    build_segment_strategy,
)
from tillworks.plans import segment_reporting
from tillworks.schema import CUSTOMER_RFM
from tillworks.sources.local import create_local_dataframe
from tillworks.sources.reports import Reports

PERSONS = [
    ("a", 200, 2, 300, 0, LOYAL),
    ("b", 450, 1, 400, 1, HIGH_VALUE),
    ("c", 400, 1, 100, 2, AT_RISK),
    ("d", 100, 1, 70, 3, RECENT),
]


@pytest.fixture
def segmented(spark):
    return lambda rows: create_local_dataframe(
        spark, rows, f"{CUSTOMER_RFM.ddl}, cluster int, segment string"
    )


@pytest.fixture
def profile(segmented):
    return segment_reports.compute_segment_measures(segmented(PERSONS))


def test_name_clusters_assigns_high_value_before_at_risk(segmented):
    assert name_clusters(segmented(PERSONS)) == (LOYAL, HIGH_VALUE, AT_RISK, RECENT)
    reversed_clusters_df = segmented(PERSONS).withColumn(
        "cluster", 3 - F.col("cluster")
    )
    assert name_clusters(reversed_clusters_df) == (RECENT, AT_RISK, HIGH_VALUE, LOYAL)


def test_name_clusters_breaks_ties_by_lowest_cluster_id(segmented):
    tied_rows = [("x", 5, 1, 10, cluster, None) for cluster in (3, 2, 2, 1, 0)]
    assert name_clusters(segmented(tied_rows)) == (LOYAL, HIGH_VALUE, AT_RISK, RECENT)


@pytest.mark.parametrize("clusters", [(0, 1, 2), (0, 1, 2, 3, 4), (0, 1, 2, 3, None)])
def test_name_clusters_requires_exactly_four_clusters_and_no_nulls(segmented, clusters):
    with pytest.raises(DataError, match="exactly the clusters 0 to 3"):
        name_clusters(
            segmented([("x", 5, 1, 10, cluster, None) for cluster in clusters])
        )


@pytest.mark.parametrize(
    ("persons", "message"),
    [
        ([*PERSONS, ("e", 1, 1, 1, 4, None)], "has no segment"),
        ([*PERSONS, ("e", 1, 1, 1, 0, RECENT)], "more than one segment"),
        ([*PERSONS, ("e", 1, 1, 1, 4, "Bargain Hunters")], "no strategy"),
        (PERSONS[:3], "segments without customers"),
    ],
)
def test_strategy_rejects_inconsistent_segments(segmented, profile, persons, message):
    with pytest.raises(DataError, match=message):
        build_segment_strategy(segmented(persons), profile)


def test_missing_required_columns_raise_data_error(segmented, profile):
    with pytest.raises(DataError, match="lacks the columns cluster"):
        build_segment_strategy(segmented(PERSONS).drop("cluster"), profile)
    with pytest.raises(DataError, match="lacks the columns avg_recency"):
        segment_reports.reconcile_profiles(
            profile.drop("avg_recency"), segmented(PERSONS)
        )


def test_strategy_supports_multiple_clusters_per_segment_and_custom_playbook(
    segmented, profile
):
    playbook = PLAYBOOK | {AT_RISK: PLAYBOOK[AT_RISK]._replace(priority="Low")}
    strategy_df = build_segment_strategy(
        segmented([*PERSONS, ("e", 1, 1, 1, 4, RECENT)]), profile, playbook
    )
    ranked_rows = (
        strategy_df.orderBy("priority_rank").select("segment", "customers").collect()
    )
    assert ranked_rows == [(HIGH_VALUE, 1), (LOYAL, 1), (RECENT, 2), (AT_RISK, 1)]


def test_reconcile_profiles_joins_on_segment_and_flags_mismatches(segmented, profile):
    current_rows = [
        ("a", 200, 2, 300, 3, LOYAL),
        ("b", 451, 1, 400, 1, HIGH_VALUE),
        ("c", 400, 1, 100, 2, "Asleep"),
    ]
    matches_by_segment = dict(
        segment_reports.reconcile_profiles(profile, segmented(current_rows))
        .select("segment", "agrees")
        .collect()
    )
    assert matches_by_segment == {LOYAL: True} | dict.fromkeys(
        [HIGH_VALUE, AT_RISK, RECENT, "Asleep"], False
    )


def test_executive_summary_breaks_ties_by_segment_name(profile):
    assert ("largest_segment", AT_RISK, 25) in segment_reports.build_executive_summary(
        profile
    ).collect()


def test_scatter_sample_has_exact_size_and_is_independent_of_partitioning(segmented):
    customers_df = segmented([(f"u{n}", n, 1, 5, 0, LOYAL) for n in range(200)])
    sample = segment_reports.sample_for_scatter_plot(customers_df, size=30).collect()
    assert len(set(sample)) == 30
    assert (
        segment_reports.sample_for_scatter_plot(
            customers_df.repartition(7), size=30
        ).collect()
        == sample
    )
    assert (
        segment_reports.sample_for_scatter_plot(customers_df, size=30, seed=1).collect()
        != sample
    )


def test_writes_strategy_and_summary_reports_from_stored_segments(
    spark, segmented, tmp_path
):
    input_reports = Reports(spark, f"{tmp_path}/in")
    segment_reporting.write_segmentation(input_reports, segmented(PERSONS))
    segment_reporting.business_recommendations(
        spark, input_reports.folder, str(tmp_path)
    )
    segment_reporting.segment_business_summary(
        spark, input_reports.folder, str(tmp_path)
    )

    assert list(read_csv_folder(tmp_path / "segment_strategy.csv").segment) == [
        AT_RISK,
        HIGH_VALUE,
        LOYAL,
        RECENT,
    ]
    assert list(read_csv_folder(tmp_path / "recommendations.csv")) == [
        "segment",
        *Recommendation._fields,
    ]
    assert read_csv_folder(tmp_path / "segment_revenue.csv").total_revenue.sum() == 870
    assert tuple(read_csv_folder(tmp_path / "business_summary.csv").segment) == SEGMENTS


def test_profile_segment_without_customers_has_null_revenue(segmented, profile):
    summary_df = segment_reports.build_business_summary(
        profile, segment_reports.compute_segment_revenue(segmented(PERSONS[:3]))
    )
    assert summary_df.filter(F.col("segment") == RECENT).first()[-4:] == (
        None,
        None,
        None,
        3,
    )


def test_campaign_targets_are_partitioned_by_segment_and_sorted_by_rank(
    spark, sample_data, as_if_large, tmp_path
):
    targets_df = segment_reporting.campaign_targets(spark, sample_data, str(tmp_path))
    for segment, row_count in targets_df.groupBy("segment").count().collect():
        partition_pdf = read_csv_folder(
            Path(tmp_path, "campaign_targets.csv", f"segment={segment}")
        )
        assert list(partition_pdf.target_rank) == list(range(1, row_count + 1))
        assert partition_pdf.monetary.is_monotonic_decreasing
