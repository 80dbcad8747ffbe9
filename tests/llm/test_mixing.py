import math
import random
from collections import Counter

import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_equal_unordered,
    with_clashing_columns,
)
from tillworks.llm.mixing import MixtureConfig, mix_sources, source_weights
from tillworks.sources.local import create_local_dataframe

SOURCE_SIZES = {"web": 900, "books": 150, None: 40, "null": 10}
MAX_DOC_LENGTH = 30


def make_source_docs_df(spark, rows):
    return create_local_dataframe(
        spark, rows, "doc_id long, text string, source string"
    )


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(14)
    sources = [source for source, size in SOURCE_SIZES.items() for _ in range(size)]
    rows = [
        (doc_id, "word\n " * rng.randint(1, MAX_DOC_LENGTH), source)
        for doc_id, source in enumerate(sources)
    ]
    return make_source_docs_df(spark, rows + [(5_000, None, "silent")])


def test_exponent_achieves_target_entropy(docs):
    rows = (
        source_weights(docs, MixtureConfig(entropy=0.8, max_epochs=100))
        .where("weight > 0")
        .collect()
    )
    raw_weights = [row.share**row.exponent for row in rows]
    assert [row.weight for row in rows] == pytest.approx(
        [weight / sum(raw_weights) for weight in raw_weights]
    )
    assert -sum(row.weight * math.log(row.weight) for row in rows) == pytest.approx(
        0.8 * math.log(4), abs=1e-6
    )


def test_fills_token_budgets_within_max_epochs(docs, as_if_large):
    config = MixtureConfig(entropy=1, max_epochs=3.5, budget=1)
    allocations = source_weights(docs, config).where("weight > 0").collect()
    assert (
        3.5 - 1e-5
        < max(allocation.weight / allocation.share for allocation in allocations)
        <= 3.5
    )

    mixed_df = mix_sources(with_clashing_columns(docs), config)
    rows = mixed_df.collect()
    assert {row.source for row in rows} == set(SOURCE_SIZES) and {
        row.key for row in rows
    } == {"mine"}
    for allocation in allocations:
        source_rows = sorted(
            (row for row in rows if row.source == allocation.source),
            key=lambda row: row.position,
        )
        assert (
            0
            <= allocation.budget - sum(row.n_tokens for row in source_rows)
            < MAX_DOC_LENGTH
        )
        full_epochs = allocation.budget // allocation.tokens
        assert set(Counter(row.doc_id for row in source_rows).values()) <= {
            full_epochs,
            full_epochs + 1,
        }
        assert [row.epoch for row in source_rows] == sorted(
            row.epoch for row in source_rows
        )
        assert len(
            {row.position for row in source_rows if row.epoch == 0}
        ) <= math.ceil(math.sqrt(allocation.documents))

    repartitioned_mix_df = mix_sources(docs.repartition(5), config).select(
        "doc_id", "epoch", "position"
    )
    assert_equal_unordered(
        repartitioned_mix_df.collect(),
        [(row.doc_id, row.epoch, row.position) for row in rows],
    )
    assert not any(
        name in mixed_df._jdf.queryExecution().toString()
        for name in ("Python", "Pandas", "Arrow")
    )


def test_natural_distribution_includes_each_edge_case_row_once(spark):
    rows = [(doc_id, text, None) for doc_id, text in EDGE_CASE_ROWS] + [
        (1, "long " * 200_000, "books")
    ]
    mixed_df = mix_sources(
        make_source_docs_df(spark, rows), MixtureConfig(entropy=0, budget=1)
    ).drop("position")
    assert_equal_unordered(
        mixed_df.collect(),
        [(*row, len((row[1] or "").encode().split()), 0) for row in rows],
    )


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(make_source_docs_df(spark, [])).collect() == []


def test_rejects_budget_exceeding_max_epochs():
    with pytest.raises(ValueError, match="within max_epochs"):
        MixtureConfig(budget=3, max_epochs=2)
