"""Tests for duplicate key detection."""

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal
from tillworks.operators import constraints
from tillworks.schema import CATEGORIES
from tillworks.sources.local import create_local_dataframe


@pytest.mark.parametrize(
    "digest", [F.xxhash64, F.length], ids=["hashes_differ", "hashes_collide"]
)
def test_flags_duplicates_after_first_occurrence_without_copying_table(
    spark, as_if_large, monkeypatch, digest
):
    monkeypatch.setattr(F, "xxhash64", digest)
    df = create_local_dataframe(
        spark,
        [("a", "1"), ("b", "2"), ("a", "3"), (None, "4"), (None, "5")],
        CATEGORIES.ddl,
    )
    staged_df = constraints.stage_rows(constraints.validate_typed_rows(df, CATEGORIES))
    flagged_df = constraints.flag_duplicates(staged_df, CATEGORIES)
    expected_reasons = [
        None,
        None,
        "duplicate_key",
        "missing_required",
        "missing_required",
    ]
    assert_rows_equal(
        flagged_df.select("product_category_name_english", "reason"),
        zip("12345", expected_reasons),
    )
    assert set(staged_df.inputFiles()) <= set(flagged_df.inputFiles())
