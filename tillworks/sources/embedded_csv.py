"""Parse CSV files embedded in feed rows, each with a ``file_name`` and the full file text in ``content``.

Each file has its own header, which Spark's CSV reader does not support, so records and fields are extracted
with regular expressions. Possessive quantifiers keep matching linear in time and avoid stack growth,
regardless of field length.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.columns import collection_literal
from tillworks.functions.text import null_if_missing

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
_RECORD_PATTERN = rf"(?!\z)({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"


def _fields(line: Column) -> Column:
    return F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),")
    )


def _unquote(field: Column) -> Column:
    unquoted = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def _split_records(feed_df: DataFrame) -> DataFrame:
    """Split each file into ``header`` names, data ``lines`` and any ``unread`` text left by invalid quoting."""
    lines_df = feed_df.select(
        "file_name",
        F.regexp_extract_all("content", F.lit(rf"\G{_RECORD_PATTERN}")).alias("lines"),
        F.regexp_replace("content", rf"\A(?:{_RECORD_PATTERN})*+", "").alias("unread"),
    )
    header = F.transform(_fields(F.get("lines", 0)), _unquote)
    return lines_df.select(
        "file_name",
        F.coalesce(header, collection_literal([], "array<string>")).alias("header"),
        F.slice("lines", 2, F.size("lines")).alias("lines"),
        "unread",
    )


def inspect_file_layouts(
    feed_df: DataFrame, expected_columns: Sequence[str]
) -> DataFrame:
    """Return each file's ``record_count``, ``header``, ``lacking`` and ``extra`` columns, and ``well_formed`` flag.

    A well-formed file has valid quoting, unique header names and one field per header column in every record.
    """
    expected_header = collection_literal(expected_columns, "array<string>")
    column_count = F.size("header")
    is_well_formed = (
        (F.col("unread") == "")
        & (column_count > 0)
        & (F.size(F.array_distinct("header")) == column_count)
        & F.forall("lines", lambda line: F.size(_fields(line)) == column_count)
    )
    return _split_records(feed_df).select(
        "file_name",
        F.size("lines").cast("bigint").alias("record_count"),
        "header",
        F.array_except(expected_header, "header").alias("lacking"),
        F.array_except("header", expected_header).alias("extra"),
        is_well_formed.alias("well_formed"),
    )


def parse_file_records(
    feed_df: DataFrame, columns: Sequence[str], malformed_column: str | None = None
) -> DataFrame:
    """Return one row per record, with ``file_name``, a 1-based ``record_number`` and ``columns`` as strings.

    Columns are matched by header name. Missing columns and null markers become null. If ``malformed_column``
    is given, it holds the raw text of each record with the wrong field count, and any text left unparsed
    by invalid quoting becomes a final malformed record so that no data is silently dropped.
    """
    split_df = _split_records(feed_df)
    lines = F.col("lines")
    if malformed_column:
        lines = F.when(
            F.col("unread") != "", F.array_append(lines, F.col("unread"))
        ).otherwise(lines)
    column_indices = F.transform(
        collection_literal(columns, "array<string>"),
        lambda name: F.array_position("header", name) - 1,
    )
    layouts_df = split_df.withColumns(
        {
            "places": column_indices,
            "width": F.size("header"),
            "readable": F.size("lines"),
        }
    )
    exploded_df = layouts_df.select(
        "file_name", "places", "width", "readable", F.posexplode_outer(lines)
    )
    records_df = exploded_df.filter(F.col("pos").isNotNull()).withColumn(
        "fields", _fields(F.col("col"))
    )
    parsed_df = records_df.withColumns(
        {
            name: _unquote(F.get("fields", F.col("places")[index].cast("int")))
            for index, name in enumerate(columns)
        }
    )
    is_malformed = (F.size("fields") != F.col("width")) | (
        F.col("pos") >= F.col("readable")
    )
    return parsed_df.select(
        "file_name",
        (F.col("pos") + 1).cast("bigint").alias("record_number"),
        *(null_if_missing(F.col(name)).alias(name) for name in columns),
        *(
            [F.when(is_malformed, F.col("col")).alias(malformed_column)]
            if malformed_column
            else []
        ),
    )
