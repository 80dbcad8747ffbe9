"""Validate declared table constraints, which Parquet cannot enforce."""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.errors import require_columns
from tillworks.functions.columns import explode_structs, make_struct
from tillworks.functions.money import sum_counts
from tillworks.operators.conform import parse_field
from tillworks.operators.joins import left_join_sparse, filter_by_keys, union_by_name
from tillworks.operators.keys import count_rows_by_key, excess_row_count
from tillworks.operators.numbering import add_row_numbers
from tillworks.schema import Field, TableSpec
from tillworks.session import map_concurrently
from tillworks.sources.csv_files import MALFORMED_RECORD_COLUMN
from tillworks.sources.scratch import materialize

# Rejection reasons in priority order. A row with several violations gets the first that applies.
UNREADABLE = "unreadable"
RULE_REASONS = (
    "missing_required",
    "too_long",
    "failed_check",
    "orphaned",
    "duplicate_key",
)

# Columns added by validation, all null for a valid row. ``raw_record`` keeps the text of unreadable rows.
REJECTION_COLUMNS = ("reason", "rejected_column", "raw_record")

# Unique row id within a copy materialized by ``stage_rows``.
_ROW_COLUMN = "_row"


class RowConstraint(NamedTuple):
    """A row-level constraint. A null value violates only ``required``."""

    kind: str
    reason: str
    column: str
    broken: Column


def build_row_constraints(spec: TableSpec) -> Iterator[RowConstraint]:
    """Yield the table's not-null, length and range constraints, as predicates on typed columns with raw names."""
    for field in spec.fields:
        if field.required:
            yield RowConstraint(
                "required", "missing_required", field.name, F.isnull(field.name)
            )
    for field in spec.fields:
        if field.max_length:
            yield RowConstraint(
                "length",
                "too_long",
                field.name,
                F.length(field.name) > field.max_length,
            )
    for field in spec.fields:
        if field.minimum is not None or field.maximum is not None:
            out_of_range = (F.col(field.name) < field.minimum) | (
                F.col(field.name) > field.maximum
            )
            yield RowConstraint("check", "failed_check", field.name, out_of_range)


def get_foreign_key_references(
    specs: Sequence[TableSpec],
) -> dict[tuple[str, str], list[str]]:
    """Map each referenced (parent table, column) to the child tables that reference it."""
    children: dict[tuple[str, str], list[str]] = {}
    for spec in specs:
        for field in spec.foreign_keys:
            children.setdefault((field.parent, field.name), []).append(spec.name)
    return children


def count_constraint_violations(
    tables: Mapping[str, DataFrame], specs: Sequence[TableSpec]
) -> DataFrame:
    """Count the raw rows that violate each declared constraint, evaluating each one independently."""

    def build_result(table: str, kind: str, column: str, violations: Column) -> Column:
        return make_struct(
            table_name=table, kind=kind, column_name=column, violations=violations
        )

    reports = []
    for spec in specs:
        counts = (
            build_result(spec.name, r.kind, r.column, F.count_if(r.broken))
            for r in build_row_constraints(spec)
        )
        reports.append(tables[spec.name].select(explode_structs(counts)))

    references = get_foreign_key_references(specs)
    for (parent, column), children in references.items():
        key_counts = count_rows_by_key(
            column, {name: tables[name] for name in (parent, *children)}
        )
        orphan_counts = [
            build_result(
                child,
                "reference",
                column,
                sum_counts(F.when(F.col(parent) == 0, F.col(child))),
            )
            for child in children
        ]
        reports.append(
            key_counts.select(
                explode_structs(
                    [
                        build_result(parent, "key", column, excess_row_count(parent)),
                        *orphan_counts,
                    ]
                )
            )
        )

    for spec in specs:
        if spec.key and (spec.name, *spec.key) not in references:
            groups = (
                tables[spec.name].dropna(subset=spec.key).groupBy(*spec.key).count()
            )
            reports.append(
                groups.select(
                    explode_structs(
                        [
                            build_result(
                                spec.name,
                                "key",
                                ",".join(spec.key),
                                excess_row_count("count"),
                            )
                        ]
                    )
                )
            )
    return union_by_name(reports)


def _flag_first_violation(
    df: DataFrame, checks: Sequence[tuple[Column, str, str | None]]
) -> DataFrame:
    """Flag each row with the (reason, column) of its first violation, preserving any existing rejection."""
    existing_rejection = F.when(
        F.col("reason").isNotNull(), F.array("reason", "rejected_column")
    )
    violations = (
        F.when(condition, F.array(F.lit(reason), F.lit(column)))
        for condition, reason, column in checks
    )
    rejection = F.col("_verdict")
    flagged = df.withColumn("_verdict", F.coalesce(existing_rejection, *violations))
    return flagged.withColumns(
        {"reason": rejection[0], "rejected_column": rejection[1]}
    ).drop("_verdict")


def _init_validation_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(REJECTION_COLUMNS, F.lit(None).cast("string")))


def validate_typed_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Check row-level constraints like ``validate_raw_rows``, for rows that are already typed."""
    return _flag_first_violation(
        _init_validation_columns(df),
        [
            (rule.broken, rule.reason, rule.column)
            for rule in build_row_constraints(spec)
        ],
    )


def validate_raw_rows(
    raw_df: DataFrame, spec: TableSpec, fractions: bool = False
) -> DataFrame:
    """Parse string columns to the types in ``spec`` and record row-level violations in ``REJECTION_COLUMNS``.

    ``raw_df`` must include ``MALFORMED_RECORD_COLUMN``. Other columns pass through. Supports streaming DataFrames.
    """
    require_columns(raw_df, spec.columns, spec.name)
    typed_columns = {
        field.name: parse_field(field, fractions)
        for field in spec.fields
        if field.type != "string"
    }
    parsed = _init_validation_columns(
        raw_df.withColumns({"_raw": F.struct(*spec.columns)} | typed_columns)
    )

    checks = [(F.isnotnull(MALFORMED_RECORD_COLUMN), UNREADABLE, None)]
    checks += [
        (F.isnotnull(f"_raw.{f.name}") & F.isnull(f.name), UNREADABLE, f.name)
        for f in spec.strictly_typed
    ]
    checks += [
        (rule.broken, rule.reason, rule.column) for rule in build_row_constraints(spec)
    ]
    raw_record = F.when(
        F.col("reason") == UNREADABLE,
        F.coalesce(MALFORMED_RECORD_COLUMN, F.to_json("_raw")),
    )
    return (
        _flag_first_violation(parsed, checks)
        .withColumn("raw_record", raw_record)
        .drop("_raw", MALFORMED_RECORD_COLUMN)
    )


def stage_rows(df: DataFrame, id_column: str | None = None) -> DataFrame:
    """Materialize ``df`` once for all cross-row checks, so that each reads only its key columns.

    Already staged rows are not written again. ``id_column`` names a leading row number column to add.
    """
    if id_column:
        return add_row_numbers(df, id_column, dense=True).withColumn(
            _ROW_COLUMN, F.col(id_column)
        )
    if _ROW_COLUMN in df.columns:
        return df
    return materialize(
        df.withColumn(_ROW_COLUMN, F.monotonically_increasing_id()), dense=True
    )


def validate_foreign_keys(
    df: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Reject validated rows whose foreign key has no match in its table in ``parents``.

    Only key values are shuffled, not whole rows. The missing keys, usually few, are joined back.
    """
    if not spec.foreign_keys:
        return df
    staged = stage_rows(df)

    def find_missing_keys(field: Field) -> DataFrame:
        key_counts = count_rows_by_key(
            field.name,
            {
                "rows": staged.filter(F.isnull("reason")),
                "parents": parents[field.parent],
            },
        )
        return materialize(
            key_counts.filter(F.col("parents") == 0).select(
                F.col("value").alias(field.name)
            )
        )

    flagged, checks = staged, []
    for field, missing_keys in zip(
        spec.foreign_keys,
        map_concurrently(df.sparkSession, find_missing_keys, spec.foreign_keys),
    ):
        is_orphan = F.isnull(field.name)
        if not missing_keys.isEmpty():
            flagged = left_join_sparse(
                flagged,
                missing_keys.withColumn(f"_lacks_{field.name}", F.lit(True)),
                field.name,
            )
            is_orphan |= F.isnotnull(f"_lacks_{field.name}")
        checks.append((is_orphan, "orphaned", field.name))
    return _flag_first_violation(flagged, checks).select(*df.columns)


def flag_duplicates(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Among the rows that have passed validation, keep one per key and reject the rest as duplicates.

    A window over the key would send all rows of a skewed key to one task. Instead, count the compact key hashes
    and compare only keys that share a hash. This finds the row to keep for each duplicate key, and only that
    usually small result is joined back.
    """
    if not spec.key:
        return df
    is_valid = F.isnull("reason")
    # Length prefixes keep a composite key unambiguous whatever characters its parts contain.
    key_parts = [F.col(name).cast("string") for name in spec.key]
    keyed = stage_rows(df).withColumn(
        "_key",
        F.when(is_valid, F.concat_ws(":", *map(F.length, key_parts[:-1]), *key_parts)),
    )
    keys = keyed.filter(is_valid).select(
        "_key", _ROW_COLUMN, F.xxhash64("_key").alias("_hash")
    )
    duplicate_hashes = materialize(
        keys.groupBy("_hash").count().filter(F.col("count") > 1).drop("count")
    )
    if duplicate_hashes.isEmpty():
        return keyed.select(*df.columns)
    groups = (
        filter_by_keys(keys, duplicate_hashes, "_hash")
        .groupBy("_key")
        .agg(F.min(_ROW_COLUMN).alias("_kept"), F.count("*").alias("rows"))
    )
    duplicate_keys = materialize(groups.filter(F.col("rows") > 1).drop("rows"))
    duplicate_check = (
        F.col(_ROW_COLUMN) != F.col("_kept"),
        "duplicate_key",
        ",".join(spec.key),
    )
    return _flag_first_violation(
        left_join_sparse(keyed, duplicate_keys, "_key"), [duplicate_check]
    ).select(*df.columns)


def flag_existing_keys(
    df: DataFrame, spec: TableSpec, existing_df: DataFrame
) -> DataFrame:
    """Reject valid rows (one per key after ``flag_duplicates``) whose key is already in ``existing_df``."""
    if not spec.key:
        return df
    existing_keys = existing_df.select(*spec.key, F.lit(True).alias("_taken"))
    conflict_check = (F.col("_taken"), "duplicate_key", ",".join(spec.key))
    flagged = _flag_first_violation(
        df.filter(F.isnull("reason")).join(existing_keys, list(spec.key), "left"),
        [conflict_check],
    )
    return get_rejected_rows(df).unionByName(flagged.drop("_taken"))


def get_valid_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without the rejection columns."""
    return validated_df.filter(F.isnull("reason")).drop(*REJECTION_COLUMNS)


def get_rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation."""
    return validated_df.filter(F.isnotnull("reason"))
