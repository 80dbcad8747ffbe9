"""Tests that joins, row numbering and quantiles stay exact on skewed data and spread hot keys across partitions."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal
from tillworks.operators.joins import (
    left_join_sparse,
    repartition_unless_skewed,
    hot_keys,
    join_dimension,
    filter_by_keys,
)
from tillworks.operators.numbering import add_row_numbers, rank_within_group
from tillworks.operators.quantiles import exact_quantiles
from tillworks.sources.local import create_local_dataframe

NUM_ROWS = 900_000


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: one third duplicate rows of a hot key, one third null keys, the rest uniform."""
    key = F.expr("CASE id % 3 WHEN 0 THEN '7' WHEN 1 THEN string(id % 5000) END")
    return spark.range(NUM_ROWS, numPartitions=24).select(
        key.alias("key"), F.expr("if(id % 3 = 0, 0, id) AS payload")
    )


@pytest.fixture
def dimension(spark):
    return spark.range(4000).selectExpr("string(id) AS key", "id * 2 AS attribute")


def largest_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def fingerprint(df):
    return df.agg(F.count("*"), F.sum(F.hash(*df.columns))).first()


def test_hot_keys_returns_only_frequent_keys(facts):
    assert set(hot_keys(facts, "key")) == {"7", ""}


def test_number_of_hot_keys_is_not_capped(spark, settings):
    settings({"spark.sql.shuffle.partitions": "400"})
    salt_buckets = hot_keys(
        spark.range(70_000, numPartitions=1).selectExpr("id % 700 AS key"), "key"
    )
    assert salt_buckets == dict.fromkeys(map(str, range(700)), 3)


def test_left_join_sparse_matches_plain_left_join(facts, dimension, as_if_large):
    assert fingerprint(left_join_sparse(facts, dimension, "key")) == fingerprint(
        facts.join(dimension, "key", "left")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_dimension_matches_plain_join(facts, dimension, as_if_large, how):
    salted = join_dimension(facts, dimension, "key", how)
    plain = facts.join(dimension, "key", how)
    assert salted.columns == plain.columns
    assert fingerprint(salted) == fingerprint(plain)


def test_join_dimension_reduces_skew_from_duplicates_and_null_keys(
    facts, dimension, as_if_large
):
    assert largest_share(facts.join(dimension, "key", "left")) > 1 / 3
    assert largest_share(join_dimension(facts, dimension, "key", "left")) < 1 / 4


def test_filter_by_keys_matches_semi_join_with_duplicate_keys(
    facts, dimension, as_if_large
):
    keys_df = dimension.union(dimension).filter("attribute % 14 = 0")
    assert fingerprint(filter_by_keys(facts, keys_df, "key")) == fingerprint(
        facts.join(keys_df, "key", "left_semi")
    )


def test_repartitions_by_key_only_without_hot_keys(facts, as_if_large):
    assert repartition_unless_skewed(facts, "key") is facts
    repartitioned = repartition_unless_skewed(facts.filter("key != '7'"), "key")
    key_partitions = repartitioned.select("key", F.spark_partition_id()).distinct()
    assert key_partitions.count() == key_partitions.select("key").distinct().count()


def test_row_numbers_have_no_gaps_across_empty_partitions(spark):
    df = (
        spark.range(1000, numPartitions=10)
        .filter("id BETWEEN 150 AND 420 OR id > 990")
        .select(F.lit("same"))
    )
    assert sorted(
        row.n for row in add_row_numbers(df, "n", start=50).collect()
    ) == list(range(50, 330))
    assert add_row_numbers(df.limit(0), "n").collect() == []


def test_rank_within_group_matches_row_number_and_splits_large_tied_group_across_tasks(
    spark, as_if_large
):
    df = spark.range(30_000).selectExpr(
        "id",
        "if(id % 9 = 0, string(id % 4), 'big') AS team",
        "int(id % 7 = 0) AS score",
    )
    order_by = [F.desc("score"), "id"]
    ranked = rank_within_group(df, "team", order_by, "place")
    expected_rank = (
        F.row_number()
        .over(Window.partitionBy("team").orderBy(*order_by))
        .cast("bigint")
    )
    assert_rows_equal(ranked, df.withColumn("place", expected_rank))
    assert len(ranked.inputFiles()) >= 8


@pytest.mark.parametrize("max_sorted", [1_000_000, 5])
def test_exact_quantiles_match_numpy_on_edge_cases(spark, as_if_large, max_sorted):
    rng = np.random.default_rng(3)
    groups = {
        "single": [4.0],
        "two far apart": [-1e9, 1e9],
        "constant": [0.1] * 50,
        "one hot value": [0.0] * 400 + rng.normal(size=800).tolist(),
        "one narrow range": (135 + rng.uniform(0, 1e-6, 500)).tolist(),
        "tiny": rng.normal(scale=1e-12, size=301).tolist(),
        None: rng.lognormal(5, 3, 1000).tolist(),
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ] + [("no values", None)]
    probabilities = {"least": 0, "p25": 0.25, "median": 0.5, "p99": 0.99, "most": 1}
    df = create_local_dataframe(spark, rows, "name string, x double")
    actual = exact_quantiles(
        df, "x", probabilities, by=["name"], max_sorted=max_sorted
    ).collect()
    assert {name: values for name, *values in actual} == {
        name: pytest.approx(
            np.quantile(values, list(probabilities.values())).tolist(), rel=1e-12, abs=0
        )
        for name, values in groups.items()
    }


def test_quantile_at_integer_index_is_not_interpolated(spark):
    # In double precision, 0.07 * 100 is slightly greater than 7.
    df = spark.range(101).selectExpr("if(id <= 7, 1, 1000000) AS x")
    assert exact_quantiles(df, "x", {"q": 0.07}).first().q == 1
