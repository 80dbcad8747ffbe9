"""Tests for resuming the end-to-end workflow and for the command-line interface."""

from pathlib import Path

import pytest

from tests.comparing import read_csv_folder
from tests.shops import FIVE_ORDERS, write_exports
from tillworks import cli
from tillworks.operators.segments import SEGMENTS
from tillworks.plans import scoring, workflow
from tillworks.sources.csv_files import SINGLE_LINE_TABLES_KEY
from tillworks.sources.store import Store


def test_interrupted_workflow_resumes_from_last_completed_stage(
    spark, sample_data, tmp_path
):
    original_recommendations = workflow.business_recommendations

    def write_then_fail(*args):
        original_recommendations(*args)
        raise OSError("made-up power cut")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="power cut"
    ):
        patch.setattr(workflow, "business_recommendations", write_then_fail)
        workflow.raw_files_to_strategy(spark, sample_data, str(tmp_path))
    assert not (tmp_path / "strategy").exists()

    def list_completed_stage_files():
        return {
            path
            for stage in ("tables", "sales", "segments")
            for path in (tmp_path / stage).rglob("*")
        }

    files_before = list_completed_stage_files()
    strategy = workflow.raw_files_to_strategy(
        spark, "exports-that-are-gone", str(tmp_path)
    ).collect()
    assert list_completed_stage_files() == files_before

    customer_segments = read_csv_folder(tmp_path / "segments/customer_segments.csv")
    assert {
        row.segment: row.customers for row in strategy
    } == customer_segments.segment.value_counts().to_dict()
    assert {row.segment for row in strategy} == set(SEGMENTS)
    monetary = [
        row.monetary
        for row in Store(spark, f"{tmp_path}/tables").read("customer_rfm").collect()
    ]
    assert {row[-2:] for row in strategy} == {
        (sum(value > 0 for value in monetary), sum(monetary))
    }
    assert read_csv_folder(
        tmp_path / "sales/monthly_revenue.csv"
    ).revenue.sum() == pytest.approx(float(sum(monetary)))
    assert Path(tmp_path, "segments/model.json").exists()


def test_cli_shows_or_saves_result(spark, tmp_path, capsys):
    exports = write_exports(tmp_path / "in", FIVE_ORDERS)
    assert (
        cli.main(
            [
                "customer_rfm",
                exports,
                "--as-of",
                "2018-01-31",
                "--target",
                f"{tmp_path}/store",
            ]
        )
        == 0
    )
    assert "165.00" in capsys.readouterr().out
    assert (
        cli.main(
            ["top_categories", exports, "--top", "1", "--save", f"{tmp_path}/top.csv"]
        )
        == 0
    )
    assert list(read_csv_folder(tmp_path / "top.csv").category) == ["books"]


def test_cli_applies_fit_options_and_reports_silhouette_sample(
    spark, sample_data, tmp_path
):
    options = (
        "--seed 7 --starts 2 --cluster-counts 3 4 --silhouette-tolerance 0.1".split()
    )
    assert cli.main(["k_sweep", sample_data, "--output", str(tmp_path), *options]) == 0
    assert list(read_csv_folder(tmp_path / "cluster_count_scores.csv").k) == [3, 4]
    sample = read_csv_folder(tmp_path / "silhouette_sample.csv").iloc[0]
    assert sample.tolerance == 0.1 and 0 < sample.customers_scored < sample.customers


def test_cli_applies_status_single_line_and_publish_options(spark, settings, tmp_path):
    settings({SINGLE_LINE_TABLES_KEY: ""})
    exports = write_exports(tmp_path / "in", FIVE_ORDERS)
    assert (
        cli.main(
            [
                "top_categories",
                exports,
                "--status",
                "shipped",
                "--save",
                f"{tmp_path}/top.csv",
            ]
        )
        == 0
    )
    assert list(read_csv_folder(tmp_path / "top.csv").category) == ["jogos"]
    options = [
        "--target",
        f"{tmp_path}/store",
        "--publish",
        "--single-line",
        "customers",
        "order_items",
    ]
    assert cli.main(["customer_rfm", exports, *options]) == 0
    assert spark.conf.get(SINGLE_LINE_TABLES_KEY) == "customers,order_items"
    assert spark.read.parquet(f"{tmp_path}/store/customer_rfm").count() == 2


def test_cli_returns_nonzero_exit_code_on_data_error(spark, tmp_path, caplog):
    scoring.DEFAULT_MODEL.save(spark, f"{tmp_path}/model")
    exports = write_exports(tmp_path / "in", FIVE_ORDERS)
    assert cli.main(["score_customers", exports, "--model", f"{tmp_path}/model"]) == 1
    assert "exactly the clusters 0 to 3" in caplog.text


def test_help_and_readme_list_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [
        name
        for name in cli.discover_jobs()
        if name not in help_text or f"`{name}`" not in readme
    ] == []
