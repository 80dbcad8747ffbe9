"""Tests that publishing never exposes a partially written table and cleans up old versions."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tillworks.sources import files
from tillworks.sources.publishing import TablePublisher


@pytest.fixture
def published(spark, tmp_path):
    publisher = TablePublisher(spark, str(tmp_path))
    publisher.replace("t", spark.range(2), "first")
    return publisher


def ids(path):
    return sorted(pq.read_table(path)["id"].to_pylist())


def test_replace_overwrites_table_only_when_version_changes(spark, published, tmp_path):
    published.replace("t", spark.range(9), "first")
    assert ids(tmp_path / "t") == [0, 1]
    published.replace("t", spark.range(0), "second")
    assert ids(tmp_path / "t") == [] and published.superseded() == []


def test_failed_write_preserves_previous_table(spark, published, tmp_path):
    with pytest.raises(Exception, match="made-up failure"):
        published.replace(
            "t",
            spark.range(1).select(F.raise_error("made-up failure").cast("int")),
            "second",
        )
    assert ids(tmp_path / "t") == [0, 1]


def test_failed_rename_restores_previous_table(spark, published, tmp_path, monkeypatch):
    original_publish = files.publish
    failures = [OSError("made-up failure")]

    def fail_once(spark, staging_path, path):
        if path == f"{tmp_path}/t" and failures:
            raise failures.pop()
        original_publish(spark, staging_path, path)

    monkeypatch.setattr(files, "publish", fail_once)
    with pytest.raises(OSError):
        published.replace("t", spark.range(9), "second")
    assert ids(tmp_path / "t") == [0, 1] and published.superseded() == []


def test_table_written_by_another_job_is_kept_as_backup(spark, tmp_path):
    pq.write_to_dataset(pa.table({"id": [7]}), tmp_path / "t")
    publisher = TablePublisher(spark, str(tmp_path))
    for version in ("first", "second"):
        publisher.replace("t", spark.range(1), version)
    assert ids(tmp_path / "t") == [0] and list(map(ids, publisher.superseded())) == [
        [7]
    ]
