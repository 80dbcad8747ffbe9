"""Read and write raw exports and reports as CSV files with headers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillworks.errors import require_columns
from tillworks.functions.columns import quote_identifier
from tillworks.functions.text import NULL_MARKERS, null_if_missing
from tillworks.schema import TIMESTAMP_TYPE
from tillworks.sources import files

# Holds the raw text of a record whose field count does not match the header.
MALFORMED_RECORD_COLUMN = "_malformed_record"

# Session config key: a comma-separated list of tables whose exports contain no quoted line breaks.
SINGLE_LINE_TABLES_KEY = "spark.tillworks.csv.singleLineTables"

# Quotes are escaped by doubling them, and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so limit the size of each output file.
_ROWS_PER_FILE = 1_000_000


def list_datasets(spark: SparkSession, folder: str) -> dict[str, str]:
    """Map the name of each ``<name>.csv`` in ``folder`` to its path, either a file or a folder of part files."""
    names = (name for name in files.list_names(spark, folder) if name.endswith(".csv"))
    return {name.removesuffix(".csv"): f"{folder}/{name}" for name in names}


def read_csv(
    spark: SparkSession,
    path: str,
    missing_marks: Sequence[str] = NULL_MARKERS,
    multi_line: bool = True,
    flag_malformed: bool = False,
) -> DataFrame:
    """Read a CSV dataset with all columns as strings, converting ``missing_marks`` to null.

    Type inference is disabled because it needs a second pass and drops leading zeros from zip prefixes. Part
    files with mismatched headers fail the read rather than being matched by position. Disable ``multi_line``
    for files known to contain no quoted line breaks so that Spark can split each file across tasks.
    ``flag_malformed`` adds the ``MALFORMED_RECORD_COLUMN`` column.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=multi_line, enforceSchema=False
    )
    raw_df = reader.csv(path)
    header = raw_df.columns
    extra_columns = [MALFORMED_RECORD_COLUMN] if flag_malformed else []
    if flag_malformed:
        schema = StructType(
            [StructField(name, StringType()) for name in header + extra_columns]
        )
        raw_df = reader.csv(
            path, schema=schema, columnNameOfCorruptRecord=MALFORMED_RECORD_COLUMN
        )
    data_columns = [
        null_if_missing(F.col(quote_identifier(name)), missing_marks).alias(name)
        for name in header
    ]
    return raw_df.select(*data_columns, *extra_columns)


def is_single_line(spark: SparkSession, table: str) -> bool:
    """Return whether ``table`` is listed in the ``SINGLE_LINE_TABLES_KEY`` setting."""
    return table in (
        name.strip() for name in spark.conf.get(SINGLE_LINE_TABLES_KEY, "").split(",")
    )


def read_export(
    spark: SparkSession, table: str, path: str, flag_malformed: bool = False
) -> DataFrame:
    """Read a table's CSV export, disabling multiline parsing if it is listed under ``SINGLE_LINE_TABLES_KEY``."""
    return read_csv(
        spark,
        path,
        multi_line=not is_single_line(spark, table),
        flag_malformed=flag_malformed,
    )


def write_csv(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    compression: str | None = None,
) -> None:
    """Write ``df`` to a new folder of CSV files with headers. Raise if ``path`` already exists."""
    files.require_path_absent(df.sparkSession, path)
    timestamp_casts = {
        name: F.col(quote_identifier(name)).cast("string")
        for name, dtype in df.dtypes
        if dtype == TIMESTAMP_TYPE
    }
    writer = df.withColumns(timestamp_casts).write.options(
        **_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE
    )
    writer.partitionBy(*partition_by).csv(path, compression=compression)


def read_report(
    spark: SparkSession, path: str, column_types: Mapping[str, str]
) -> DataFrame:
    """Read the given columns of a CSV report with the given types. Missing columns or invalid values fail the read."""
    header_df = spark.read.options(**_CSV_OPTIONS, multiLine=True).csv(path)
    require_columns(header_df, column_types, path)
    ddl = ", ".join(
        f"{quote_identifier(name)} {column_types.get(name, 'string')}"
        for name in header_df.columns
    )
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(path, schema=ddl).select(*column_types)
