"""Tests for the compression codec of stored and published tables."""

import pyarrow.parquet as pq
import pytest

from tillworks.sources.store import Store


@pytest.mark.parametrize(
    ("chosen", "codec"),
    [({}, "ZSTD"), ({"spark.sql.parquet.compression.codec": "gzip"}, "GZIP")],
)
def test_codec_defaults_to_zstd_unless_set_in_session(
    spark, settings, tmp_path, chosen, codec
):
    settings(chosen)
    Store(spark, str(tmp_path)).draft().replace(
        "numbers", spark.range(3, numPartitions=1)
    ).commit().publish("numbers")
    file_metadata = map(pq.read_metadata, tmp_path.rglob("part-*.parquet"))
    assert [
        metadata.row_group(0).column(0).compression for metadata in file_metadata
    ] == [codec, codec]
    assert pq.read_table(tmp_path / "numbers")["id"].to_pylist() == [0, 1, 2]
