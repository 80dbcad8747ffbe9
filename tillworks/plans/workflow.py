"""Restartable end-to-end pipeline from raw CSV exports to the segment strategy.

The output directory contains the store in ``tables`` and one report directory per stage. Each stage writes to
a hidden staging directory that is renamed on success, so a rerun skips any stage whose final directory exists.
"""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillworks.functions.money import MONEY
from tillworks.operators.segment_reports import MEAN_COLUMNS
from tillworks.plans import sales
from tillworks.plans.customers import RFM_TABLE, customer_rfm
from tillworks.plans.loading import LoadRun, get_load_metadata
from tillworks.plans.segment_reporting import SEGMENT_STRATEGY, business_recommendations
from tillworks.plans.segmentation import (
    DEFAULT_SETTINGS,
    FitSettings,
    Segmentation,
    prepare_segmentation_input,
)
from tillworks.schema import SOURCE_TABLES
from tillworks.session import run_concurrently, map_concurrently
from tillworks.sources import files
from tillworks.sources.csv_files import read_report
from tillworks.sources.reports import Reports
from tillworks.sources.scratch import releasing_copies, new_scratch_path
from tillworks.sources.shop import ShopTables
from tillworks.sources.store import Store

_SALES_REPORTS = {
    "sales_kpis": sales.sales_kpis,
    "monthly_revenue": sales.monthly_revenue,
    "category_revenue": sales.category_revenue,
}

_STRATEGY_TYPES = {
    "segment": "string",
    "customers": "bigint",
    "total_revenue": MONEY,
    **dict.fromkeys(MEAN_COLUMNS, "double"),
    "business_objective": "string",
}


def _run_stage(
    spark: SparkSession, output: str, name: str, write: Callable[[Reports], object]
) -> Reports:
    """Return the stage's reports, calling ``write`` to produce them unless a previous run completed the stage."""
    final_reports = Reports(spark, f"{output}/{name}")
    if not files.exists(spark, final_reports.folder):
        staging_reports = Reports(spark, f"{output}/_{name}-{uuid4().hex}")
        with releasing_copies(spark):
            write(staging_reports)
        files.publish(spark, staging_reports.folder, final_reports.folder)
    return final_reports


def raw_files_to_strategy(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: FitSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run the load (with quarantine), sales, RFM, segmentation and recommendation steps, and return the strategy."""
    output = output or new_scratch_path(spark, "workflow")
    store = Store(spark, f"{output}/tables")
    if len(get_load_metadata(store)) < len(SOURCE_TABLES):
        LoadRun(store, ShopTables(spark, source).csv_folder(), quarantine=True).run()

    def write_sales_reports(reports: Reports) -> None:
        map_concurrently(
            spark,
            lambda name: reports.write(name, _SALES_REPORTS[name](spark, store.path)),
            _SALES_REPORTS,
        )

    def run_segmentation(reports: Reports) -> None:
        if RFM_TABLE not in store.tables():
            customer_rfm(spark, store.path, store.path)
        Segmentation(
            prepare_segmentation_input(store.read(RFM_TABLE)), settings
        ).write_segments(reports)

    _, segment_reports = run_concurrently(
        spark,
        lambda: _run_stage(spark, output, "sales", write_sales_reports),
        lambda: _run_stage(spark, output, "segments", run_segmentation),
    )
    strategy_reports = _run_stage(
        spark,
        output,
        "strategy",
        lambda reports: business_recommendations(
            spark, segment_reports.folder, reports.folder
        ),
    )

    all_segments = Window.partitionBy()
    return read_report(
        spark, strategy_reports.path(SEGMENT_STRATEGY), _STRATEGY_TYPES
    ).withColumns(
        {
            "all_customers": F.sum("customers").over(all_segments),
            "all_revenue": F.sum("total_revenue").over(all_segments).cast(MONEY),
        }
    )


JOBS = (raw_files_to_strategy,)
