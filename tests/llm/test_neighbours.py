import math

import numpy as np
import pytest

from tillworks.llm.neighbours import build_index, recall_at_k, search
from tillworks.sources.local import create_local_dataframe


def make_vectors_df(spark, rows):
    df = create_local_dataframe(spark, rows, "vec_id long, embedding array<double>")
    return df.selectExpr("*", "'x' AS shard", "'x' AS score")


def test_recall_against_brute_force_with_many_duplicates(spark):
    rng = np.random.default_rng(7)
    points = rng.normal(size=(4_500, 48))
    points[0::3] = points[0] + 0.01 * points[0::3]
    points[1::9] = points[1]
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    vectors_df = make_vectors_df(spark, enumerate(points.tolist()))
    index = build_index(vectors_df, shard_size=2_000)
    queries_df = vectors_df.filter("vec_id % 50 = 0")
    actual = search(index, queries_df).orderBy("query_id", "rank").collect()

    ground_truth = set()
    for query_id in range(0, len(points), 50):
        ranked_ids = np.argsort(
            -(unit_vectors * unit_vectors[query_id]).sum(axis=1), kind="stable"
        )
        ground_truth |= {
            (query_id, vec_id) for vec_id in ranked_ids[ranked_ids != query_id][:5]
        }
    recall = len(ground_truth & {(row.query_id, row.vec_id) for row in actual}) / len(
        ground_truth
    )
    assert index.shard_count == 3 and recall >= 0.95
    assert recall_at_k(index, queries_df) == pytest.approx(recall)
    assert [row.rank for row in actual] == [1, 2, 3, 4, 5] * 90
    cosine_similarities = [
        unit_vectors[row.query_id] @ unit_vectors[row.vec_id] for row in actual
    ]
    assert [row.score for row in actual] == pytest.approx(
        cosine_similarities, abs=1e-14
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [(0, [1.0, 0.0]), (4, [3e200, 4e200]), (4, [0.0, 1.0]), (3, [2.0, 0.0])] + [
        (2, [1e-200, 0.0])
    ] * 2
    rows += [
        (5, [-1.0, 0.0]),
        (6, [1.0, 0.0, 0.0]),
        (None, [1.0, 0.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = make_vectors_df(spark, rows)
    actual = (
        search(build_index(vectors_df), vectors_df.filter("vec_id = 0 OR vec_id > 5"))
        .orderBy("rank")
        .collect()
    )
    assert actual == [
        (0, 1, 2, 1.0),
        (0, 2, 3, 1.0),
        (0, 3, 4, pytest.approx(0.6)),
        (0, 4, 5, -1.0),
    ]


def test_empty_index_returns_no_rows(spark):
    empty_df = make_vectors_df(spark, [])
    assert (
        search(
            build_index(empty_df), empty_df.union(make_vectors_df(spark, [(1, [1.0])]))
        ).collect()
        == []
    )
