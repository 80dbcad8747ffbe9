"""Helpers for applying vectorized kernels to a DataFrame's text column in bounded-size chunks."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillworks.llm.arrays import find_run_offsets
from tillworks.operators.joins import left_join_sparse

# Intermediate arrays are tens of times larger than the input text, and are fastest when they fit in the CPU cache.
_CHUNK_BYTES = 2**19

Kernel = Callable[..., Mapping[str, Sequence]]


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def row_key() -> Column:
    """Return a compact key that two rows share only if they have the same ``doc_id`` (possibly null) and text."""
    return F.concat_ws(":", "doc_id", F.xxhash64("text"))


def temp_column_name() -> str:
    """Return a temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid4().hex}"


def release_memory() -> None:
    """Release unused Arrow memory. Python workers outlive their tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()


def iter_chunk_slices(
    texts: pa.Array | pa.ChunkedArray, chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[slice]:
    """Iterate over consecutive row slices, each covering about ``chunk_bytes`` plus at most one long text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 16
    return (
        slice(*bounds)
        for bounds in pairwise(
            find_run_offsets(np.cumsum(sizes) // chunk_bytes).tolist()
        )
    )


def apply_kernel(kernel: Kernel, ddl: str, *extra_cols: Column) -> Column:
    """Apply ``kernel(texts, *extra_cols)`` to each chunk of rows and return a struct column with schema ``ddl``.

    The kernel returns a mapping from field name to values. Only the text and ``extra_cols`` are sent to the Python
    worker, and only the results are sent back.
    """
    schema = StructType.fromDDL(ddl)
    fields = list(to_arrow_type(schema))

    def evaluate(*columns: pa.Array) -> pa.Array:
        result_chunks = [pa.array([], pa.struct(fields))]
        for chunk_slice in iter_chunk_slices(columns[0]):
            results = kernel(*(column[chunk_slice] for column in columns))
            arrays = [pa.array(results[field.name], field.type) for field in fields]
            result_chunks.append(pa.StructArray.from_arrays(arrays, fields=fields))
        release_memory()
        return pa.concat_arrays(result_chunks)

    # Mark the UDF non-deterministic so that a downstream filter on its output does not make Spark evaluate it twice.
    return F.arrow_udf(evaluate, schema).asNondeterministic()(
        sanitized_text(), *extra_cols
    )


def flatten_struct(docs: DataFrame, struct_col: str) -> DataFrame:
    """Replace ``struct_col`` with its fields as top-level columns, overwriting columns of the same name."""
    return docs.withColumns(
        {
            field: F.col(struct_col)[field]
            for field in docs.schema[struct_col].dataType.names
        }
    ).drop(struct_col)


def with_kernel_results(
    docs: DataFrame, kernel: Kernel, ddl: str, *extra_cols: Column
) -> DataFrame:
    """Add the fields returned by ``apply_kernel`` to ``docs`` as top-level columns."""
    result_col = temp_column_name()
    return flatten_struct(
        docs.withColumn(result_col, apply_kernel(kernel, ddl, *extra_cols)), result_col
    )


def with_edited_text(docs: DataFrame, edited_text: Column) -> DataFrame:
    """Overwrite ``text`` wherever ``edited_text`` is not null, and update ``n_chars`` if that column exists."""
    if "n_chars" in docs.columns:
        docs = docs.withColumn(
            "n_chars",
            F.coalesce(
                F.length(edited_text).cast(docs.schema["n_chars"].dataType), "n_chars"
            ),
        )
    return docs.withColumn("text", F.coalesce(edited_text, "text"))


def join_annotations(
    docs: DataFrame, annotations: DataFrame, output_col: str
) -> DataFrame:
    """Left join a materialized table of ``row_key`` and ``note`` to ``docs``, adding the note as ``output_col``.

    Unmatched rows get null, and their text is not shuffled.
    """
    join_key = temp_column_name()
    renamed = annotations.select(
        F.col("row_key").alias(join_key), F.col("note").alias(output_col)
    )
    return left_join_sparse(
        docs.withColumn(join_key, row_key()), renamed, join_key
    ).drop(join_key)
