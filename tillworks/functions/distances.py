"""Euclidean distances from feature columns to fixed cluster centres, as arithmetic that Spark can codegen."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillworks.functions.columns import quote_identifier

Centres = Sequence[Sequence[float]]


def _squared_distance_sql(feature_cols: Sequence[str], centre: Sequence[float]) -> str:
    diffs = (
        f"({quote_identifier(name)} - {float(coord)!r}D)"
        for name, coord in zip(feature_cols, centre, strict=True)
    )
    return " + ".join(f"{diff} * {diff}" for diff in diffs)


def nearest_centre(feature_cols: Sequence[str], centres: Centres) -> Column:
    """Return the zero-based index of the nearest cluster centre, breaking ties by lowest index."""
    candidates = (
        f"struct({_squared_distance_sql(feature_cols, centre)} AS distance, {index} AS number)"
        for index, centre in enumerate(centres)
    )
    return F.expr(f"array_min(array({', '.join(candidates)})).number")
