"""Refresh and publish a store's loaded tables and reports for downstream consumers."""

import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.money import sum_counts
from tillworks.operators import rfm, sales, segment_reports
from tillworks.operators.joins import union_with_labels
from tillworks.operators.orders import get_ledger_purchases, build_order_ledger
from tillworks.operators.segments import SegmentModel
from tillworks.plans.customers import RFM_TABLE
from tillworks.plans.loading import require_loaded
from tillworks.plans.sales import Statuses, filter_by_status
from tillworks.plans.scoring import DEFAULT_MODEL, score
from tillworks.plans.segment_reporting import CUSTOMER_SEGMENTS
from tillworks.plans.segmentation import DEFAULT_SETTINGS, FitSettings, fit_and_report
from tillworks.schema import SOURCE_TABLES
from tillworks.session import run_concurrently, map_concurrently
from tillworks.sources.publishing import TablePublisher
from tillworks.sources.reports import Reports
from tillworks.sources.scratch import materialize, releasing_copies
from tillworks.sources.shop import CURRENT_ORDERS, ShopTables
from tillworks.sources.store import Draft, Store

REPORTS = (
    "sales_kpis",
    "monthly_revenue",
    "category_revenue",
    "segment_dashboard",
    "sales_dashboard",
    "category_sales",
    "top_categories",
)

_INPUT_TABLES = ("shop_orders", "customers", "order_items", "products", "categories")

# Store metadata keys for the inputs and model of the last refresh.
_INPUTS_METADATA_KEY = "refresh/inputs"
_MODEL_METADATA_KEY = "refresh/model"


def _report_table_name(report: str) -> str:
    return f"report_{report}"


def _publish(
    store: Store, tables: dict[str, str], destination: str | None
) -> DataFrame:
    """Publish ``tables`` (published name to stored name), then read back and profile the published output."""
    publisher = TablePublisher(store.spark, destination or store.path)

    def publish_and_profile(name: str) -> DataFrame:
        store.publish(tables[name], publisher, name)
        df = publisher.read(name)
        return df.agg(
            F.count("*").alias("row_count"),
            sum_counts(
                sum(F.isnull(column).cast("int") for column in df.columns)
            ).alias("null_values"),
            F.lit(",".join(sorted(df.columns))).alias("column_names"),
        )

    return union_with_labels(
        "table_name",
        dict(zip(tables, map_concurrently(store.spark, publish_and_profile, tables))),
    )


def _write_sales_reports(
    ledger_df: DataFrame, draft: Draft, statuses: Statuses, n: int
) -> None:
    unfiltered_reports = sales.LedgerReports(ledger_df)
    filtered_reports = sales.LedgerReports(filter_by_status(ledger_df, statuses))

    def write_report(report: str, df: DataFrame) -> None:
        draft.replace(_report_table_name(report), df)

    def write_category_reports() -> None:
        category_sales_df = materialize(filtered_reports.category_sales())
        write_report("category_sales", category_sales_df)
        write_report("top_categories", sales.top_categories(category_sales_df, n))

    run_concurrently(
        ledger_df.sparkSession,
        lambda: write_report("sales_kpis", unfiltered_reports.sales_kpis()),
        lambda: write_report("monthly_revenue", unfiltered_reports.monthly_revenue()),
        lambda: write_report("category_revenue", unfiltered_reports.category_revenue()),
        lambda: write_report(
            "sales_dashboard",
            union_with_labels("panel", filtered_reports.dashboard_panels()),
        ),
        write_category_reports,
    )


def _write_segments(draft: Draft, rfm_df: DataFrame, model: SegmentModel) -> None:
    segments_df = score(rfm.filter_paying_customers(rfm_df), model).select(
        *segment_reports.CUSTOMER_COLUMNS
    )
    tables = {
        RFM_TABLE: rfm_df,
        CUSTOMER_SEGMENTS: segments_df,
        _report_table_name(
            "segment_dashboard"
        ): segment_reports.build_segment_scorecard(segments_df),
    }
    map_concurrently(
        rfm_df.sparkSession, lambda name: draft.replace(name, tables[name]), tables
    )
    draft.note(_MODEL_METADATA_KEY, asdict(model))


def _is_current(store: Store, inputs: dict, model: SegmentModel) -> bool:
    """Return whether the last refresh used these inputs and model, and its RFM table has not been overwritten since."""
    metadata = store.notes()
    is_unchanged = [
        metadata.get(_INPUTS_METADATA_KEY),
        metadata.get(_MODEL_METADATA_KEY),
    ] == json.loads(json.dumps([inputs, asdict(model)]))
    return is_unchanged and store.last_change(RFM_TABLE) == store.last_change(
        CUSTOMER_SEGMENTS
    )


def publish_tables(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Publish the nine loaded tables of the store ``source`` as plain Parquet, each at ``<destination>/<table>``.

    The destination defaults to the store's directory. Only tables that changed since they were last published
    there are copied. Returns each table's row count, null count and column names.
    """
    store = require_loaded(Store(spark, source))
    return _publish(
        store, {spec.name: spec.name for spec in SOURCE_TABLES}, destination
    )


def refresh_reports(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    statuses: Statuses = None,
    n: int = 10,
    model: SegmentModel | None = None,
    retrain: bool = False,
    settings: FitSettings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Rebuild the RFM values, segments and reports of the store ``source``, and publish the reports.

    All are committed atomically; the rebuild is skipped if nothing has changed since the last refresh. ``statuses``
    filters ``sales_dashboard``, ``category_sales`` and the ``n`` ``top_categories``. Segments are assigned by ``model``,
    falling back to the last refresh's model, then the default. ``retrain`` fits a new model with ``settings`` and
    writes it and its evaluation reports to ``output``. See ``publish_tables`` for publishing and the return value.
    """
    store = require_loaded(Store(spark, source))
    if model is None:
        saved_model = store.notes().get(_MODEL_METADATA_KEY)
        model = SegmentModel.from_dict(saved_model) if saved_model else DEFAULT_MODEL
    inputs = {
        "versions": [
            store.last_change(name) for name in (*_INPUT_TABLES, CURRENT_ORDERS)
        ],
        "statuses": None if statuses is None else sorted(statuses),
        "top_categories": n,
    }
    draft = store.draft().note(_INPUTS_METADATA_KEY, inputs)

    def refresh_segments(ledger_df: DataFrame) -> None:
        rfm_df = rfm.customer_rfm(get_ledger_purchases(ledger_df))
        fitted_model = (
            fit_and_report(rfm_df, Reports(spark, output), settings)[0]
            if retrain
            else model
        )
        _write_segments(draft, rfm_df, fitted_model)

    if retrain or not _is_current(store, inputs, model):
        with releasing_copies(spark):
            ledger_df = materialize(
                build_order_ledger(*ShopTables(spark, source).tables(*_INPUT_TABLES)),
                dense=True,
            )
            run_concurrently(
                spark,
                lambda: refresh_segments(ledger_df),
                lambda: _write_sales_reports(ledger_df, draft, statuses, n),
            )
        draft.commit()
    return _publish(
        store, {report: _report_table_name(report) for report in REPORTS}, destination
    )


JOBS = (publish_tables, refresh_reports)
