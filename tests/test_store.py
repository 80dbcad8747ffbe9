"""Tests that the store commits atomically, bounds storage growth and avoids unnecessary rewrites."""

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal
from tillworks.sources.local import create_local_dataframe
from tillworks.sources.store import Store


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path))


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_local_dataframe(spark, rows, "key string, value int")


def test_changes_are_visible_only_after_commit(store, pairs):
    draft = (
        store.draft()
        .replace("one", pairs(("a", 1)))
        .replace("two", pairs())
        .note("step", 3)
    )
    assert (store.tables(), store.notes()) == ([], {})
    draft.commit()
    reopened = Store(store.spark, store.path)
    assert (reopened.tables(), reopened.notes()) == (["one", "two"], {"step": 3})
    assert_rows_equal(reopened.read("one"), [("a", 1)])
    assert reopened.read("two").dtypes == pairs().dtypes


def test_tables_can_be_queried_in_sql(store, pairs):
    store.draft().replace(
        "stored_pairs", pairs(("a", 1), ("b", 2))
    ).commit().create_views()
    assert store.spark.sql("SELECT sum(value) FROM stored_pairs").first() == (3,)


def test_uncommitted_write_does_not_affect_later_commits(store, pairs):
    store.draft().append("t", pairs(("a", 1))).commit()
    store.draft().append("t", pairs(("lost", 0)))
    store.draft().append("t", pairs(("b", 2))).commit()
    assert_rows_equal(store.read("t"), [("a", 1), ("b", 2)])
    assert_rows_equal(store.spark.read.parquet(*store.unused_folders()), [("lost", 0)])


def test_reader_keeps_snapshot_when_table_is_replaced(store, pairs):
    snapshot_df = store.draft().replace("t", pairs(("a", 1))).commit().read("t")
    store.draft().replace(
        "t", snapshot_df.withColumn("value", F.col("value") + 1)
    ).commit()
    assert_rows_equal(store.read("t"), [("a", 2)])
    assert_rows_equal(snapshot_df, [("a", 1)])
    assert_rows_equal(store.read("t", version=1), [("a", 1)])


def test_replace_partitions_does_not_rewrite_other_partitions(store, pairs):
    store.draft().replace_partitions(
        "t", pairs(("01", 1), ("a/b", 2), (None, 3)), "key"
    ).commit()
    files_before = set(store.read("t").inputFiles())
    store.draft().replace_partitions("t", pairs((None, 4), ("c", 5)), "key").commit()
    assert_rows_equal(store.read("t"), [("01", 1), ("a/b", 2), (None, 4), ("c", 5)])
    assert len(files_before & set(store.read("t").inputFiles())) == 2


def test_upserts_and_deletes_match_reference_dict_across_compaction(store, pairs):
    expected = {"k0": -1, "kept": -1}
    store.draft().replace("t", pairs(*expected.items())).commit()
    for step in range(20):
        upserted_key = f"k{step % 5}"
        deleted_key = f"k{(step + 2) % 5}"
        changes_df = pairs((upserted_key, step), (deleted_key, None)).coalesce(1)
        store.draft().upsert(
            "t", changes_df, ["key"], deleted=F.isnull("value")
        ).commit()
        expected[upserted_key] = step
        expected.pop(deleted_key, None)
        if step % 4 == 0:
            assert_rows_equal(store.read("t"), expected.items())
    assert_rows_equal(store.read("t"), expected.items())
    assert len(store.read("t").inputFiles()) < 10


def test_retention_bounds_storage_and_keeps_pinned_and_other_writers_versions(
    spark, pairs, tmp_path
):
    large_df = spark.range(50_000, numPartitions=1).selectExpr(
        "md5(string(id)) AS key", "0 AS value"
    )
    previous_writer = Store(spark, str(tmp_path))
    previous_writer.draft().replace("keyed", large_df).replace(
        "log", pairs(("old", -1))
    ).commit()
    store = Store(spark, str(tmp_path), kept_versions=3)
    for batch_id in range(50):
        batch_df = pairs((f"k{batch_id % 7}", batch_id)).coalesce(1)
        draft = store.draft().append("log", batch_df).upsert("keyed", batch_df, ["key"])
        (draft.pin("audit") if batch_id == 2 else draft).commit()

    assert sorted(row.value for row in store.read("log").collect()) == list(
        range(-1, 50)
    )
    assert_rows_equal(
        store.read("keyed").filter("value > 0"),
        [(f"k{batch_id % 7}", batch_id) for batch_id in range(43, 50)],
    )
    assert set(previous_writer.read("keyed", version=1).inputFiles()) < set(
        store.read("keyed").inputFiles()
    )
    assert [
        store.read("log", version).count() for version in (1, store.notes()["audit"])
    ] == [1, 3]
    assert (
        max(
            len(list(table_dir.iterdir()))
            for table_dir in (tmp_path / "_tables").iterdir()
        )
        <= 20
    )
    commit_files = list((tmp_path / "_commits").glob("*.json"))
    assert (
        len(commit_files) == 5
        and max(path.stat().st_size for path in commit_files) < 2_000
    )
    assert previous_writer.version() == Store(spark, str(tmp_path)).version() == 51


def test_filtered_read_does_not_return_superseded_rows(store, pairs):
    store.draft().replace("t", pairs(("left", 1), ("stayed", 1), ("came", 2))).commit()
    store.draft().upsert("t", pairs(("left", 2), ("came", 1)), ["key"]).commit()
    assert_rows_equal(
        store.read("t", only=lambda df: df.filter("value = 1")),
        [("stayed", 1), ("came", 1)],
    )


def test_rejects_incompatible_schema_partitioning_or_write_mode(store, pairs):
    store.draft().replace("plain", pairs(("a", 1))).upsert(
        "keyed", pairs(("a", 1)), ["key"]
    ).commit()
    with pytest.raises(ValueError, match="has the columns"):
        store.draft().append("plain", pairs().drop("value"))
    with pytest.raises(ValueError, match="not split by key"):
        store.draft().replace_partitions("plain", pairs(), "key")
    with pytest.raises(ValueError, match="kept by upserts"):
        store.draft().append("keyed", pairs())


def test_store_path_can_contain_glob_characters(spark, tmp_path):
    assert (
        Store(spark, f"{tmp_path}/a[1]{{b}}*")
        .draft()
        .note("step", 1)
        .commit()
        .version()
        == 1
    )
