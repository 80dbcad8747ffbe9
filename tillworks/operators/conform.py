"""Conform raw columns to the names and types declared in the schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.errors import require_columns
from tillworks.functions.columns import explode_structs, make_struct
from tillworks.functions.text import null_if_missing, parse_as, parse_count, parse_time
from tillworks.schema import Field, TableSpec


def _text_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype == "string"]


def parse_field(field: Field, fractions: bool = False) -> Column:
    """Parse the field's string column as its declared type, returning null on failure."""
    raw_value = F.col(field.name)
    return (
        parse_count(raw_value)
        if field.loose_count
        else parse_as(raw_value, field.type, fractions)
    )


def replace_null_markers(df: DataFrame) -> DataFrame:
    """Replace null markers with null in every string column."""
    return df.withColumns(
        {name: null_if_missing(F.col(name)) for name in _text_columns(df)}
    )


def conform_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select only the columns of ``spec``, in schema order and with their loaded names and types.

    Unparseable strings become null. A missing column raises an error.
    """
    require_columns(df, spec.columns, spec.name)
    text_columns = _text_columns(df)
    values = (
        parse_field(f, fractions=True) if f.name in text_columns else F.col(f.name)
        for f in spec.fields
    )
    return df.select(
        *(value.alias(field.loaded_name) for value, field in zip(values, spec.fields))
    )


def coerce_timestamps(
    df: DataFrame, columns: Sequence[str], junk_count: str | None = None
) -> DataFrame:
    """Parse the string columns among ``columns`` as timestamps; invalid values become null.

    ``junk_count`` names a new column that counts the unparseable values in each row, excluding null markers.
    """
    timestamps = {
        name: parse_time(F.col(name)) for name in _text_columns(df) if name in columns
    }
    if junk_count is None:
        return df.withColumns(timestamps)
    invalid_flags = (
        null_if_missing(F.col(name)).isNotNull() & parsed.isNull()
        for name, parsed in timestamps.items()
    )
    return df.withColumns(
        timestamps
        | {junk_count: sum((flag.cast("int") for flag in invalid_flags), F.lit(0))}
    )


def find_type_errors(
    raw_df: DataFrame, spec: TableSpec, place: Sequence[str]
) -> DataFrame:
    """Return one row per value that would fail a typed load: the ``place`` columns, ``column_name``, ``raw_value``."""
    type_checks = (
        make_struct(
            column_name=field.name,
            raw_value=F.when(parse_field(field).isNull(), F.col(field.name)),
        )
        for field in spec.strictly_typed
    )
    return raw_df.select(*place, explode_structs(type_checks)).filter(
        F.col("raw_value").isNotNull()
    )
