"""Helpers for building column expressions."""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def collection_literal(value: Sequence | Mapping, data_type: str) -> Column:
    """Build an array or map literal, sent to the JVM in one call instead of one call per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a Spark identifier so that dots and spaces in file headers are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def make_struct(**fields: object) -> Column:
    """Build a struct from named columns or literal values."""
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def explode_structs(structs: Iterable[Column]) -> Column:
    """Emit one row per struct, to unpivot a single-row aggregate from wide to long format."""
    return F.inline(F.array(*structs))
