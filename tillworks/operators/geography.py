"""Geolocation coverage and coordinates for zip code prefixes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.money import sum_counts
from tillworks.operators.joins import union_by_name
from tillworks.operators.quantiles import exact_quantiles
from tillworks.sources.scratch import materialize

_ZIP_PREFIX = "zip_code_prefix"


def compute_zip_prefix_coverage(
    customers: DataFrame, sellers: DataFrame, geolocation: DataFrame
) -> DataFrame:
    """Return per-table row counts, distinct point count and median coordinates for each zip prefix in any table.

    Uses the median of the distinct points rather than the mean, because some coordinates have a flipped sign.
    """
    locations_df = geolocation.select(
        F.col("geolocation_zip_code_prefix").alias(_ZIP_PREFIX),
        F.col("geolocation_lat").alias("lat"),
        F.col("geolocation_lng").alias("lng"),
    )
    location_counts_df = materialize(
        locations_df.dropna(subset=_ZIP_PREFIX)
        .groupBy(_ZIP_PREFIX, "lat", "lng")
        .count()
    )
    has_coordinates = F.isnotnull("lat") & F.isnotnull("lng")

    combined_df = union_by_name(
        [
            customers.select(
                F.col("customer_zip_code_prefix").alias(_ZIP_PREFIX),
                F.lit(1).alias("customer_records"),
            ),
            sellers.select(
                F.col("seller_zip_code_prefix").alias(_ZIP_PREFIX),
                F.lit(1).alias("sellers"),
            ),
            location_counts_df.select(
                _ZIP_PREFIX,
                F.col("count").alias("geolocation_rows"),
                has_coordinates.cast("int").alias("points"),
            ),
        ]
    ).dropna(subset=_ZIP_PREFIX)
    prefix_counts_df = combined_df.groupBy(_ZIP_PREFIX).agg(
        *(sum_counts(name).alias(name) for name in combined_df.columns[1:])
    )

    coordinates_df = location_counts_df.filter(has_coordinates).unpivot(
        _ZIP_PREFIX, ["lat", "lng"], "axis", "degrees"
    )
    axis_medians_df = exact_quantiles(
        coordinates_df, "degrees", {"median": 0.5}, [_ZIP_PREFIX, "axis"]
    )
    medians_df = axis_medians_df.groupBy(_ZIP_PREFIX).agg(
        *(
            F.max(F.when(F.col("axis") == axis, F.col("median"))).alias(
                f"median_{axis}"
            )
            for axis in ("lat", "lng")
        )
    )
    return prefix_counts_df.join(medians_df, _ZIP_PREFIX, "left")
