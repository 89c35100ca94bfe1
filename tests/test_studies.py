"""End-to-end tests that study reports match the written outputs, including after a resume."""

import json
import math
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import AnalysisException

from cohortlens import schema
from cohortlens.domain import MAIN_TASKS, OUTCOME, PASS_FAIL, TASKS, Settings
from cohortlens.plans import comparisons, study
from cohortlens.plans.exploration_sql import DESCRIBE_STATISTICS
from cohortlens.plans.study import Study
from cohortlens.sinks.folder import OutputFolder
from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import FAST_SETTINGS, assert_same_rows, run_sql, write_tables


@pytest.fixture(scope="module")
def finished(spark, tiny_data, tmp_path_factory):
    """Return a completed study and its summary's leaf values, keyed by path."""
    output_folder = OutputFolder(spark, str(tmp_path_factory.mktemp("study")))
    rows = study.summary_json_export(
        spark, tiny_data, output_folder.root, FAST_SETTINGS
    ).collect()
    return Study(tiny_data, output_folder, FAST_SETTINGS), {
        path: label or number for path, number, label in rows
    }


def read_csv(directory: str) -> pd.DataFrame:
    parts = (
        pd.read_csv(path, float_precision="round_trip")
        for path in Path(directory).glob("*.csv")
    )
    return pd.concat(part for part in parts if len(part))


def reference_metrics(y_true: np.ndarray, y_pred: np.ndarray) -> dict[str, float]:
    labels = np.union1d(y_true, y_pred)
    true_positives = np.array(
        [np.sum((y_true == label) & (y_pred == label)) for label in labels]
    )
    precision = true_positives / np.maximum(
        [np.sum(y_pred == label) for label in labels], 1
    )
    recall = true_positives / np.maximum(
        [np.sum(y_true == label) for label in labels], 1
    )
    mse = np.mean((y_true - y_pred) ** 2)
    return {
        "precision_macro": precision.mean(),
        "recall_macro": recall.mean(),
        "f1_macro": np.mean(
            2 * precision * recall / np.where(true_positives, precision + recall, 1)
        ),
        "accuracy": np.mean(y_true == y_pred),
        "mse": mse,
        "rmse": math.sqrt(mse),
        "r2": 1 - mse / y_true.var(),
    }


@pytest.mark.parametrize("task", TASKS, ids=lambda task: task.name)
def test_reported_metrics_match_exported_predictions(finished, task):
    completed_study, summary = finished
    report_pdf = read_csv(completed_study.out.path("report/metrics_csv"))
    assert len(report_pdf) == 69
    for model in task.models:
        predictions_pdf = read_csv(
            completed_study.comparison(task).folder.path(
                f"pred_{task.short_name}_{model}"
            )
        )
        assert tuple(predictions_pdf.columns) == task.export_columns
        assert len(predictions_pdf) == summary[f"resultados/{task.name}/n_test"]
        expected = reference_metrics(*predictions_pdf.to_numpy().T)
        metrics_pdf = report_pdf[
            (report_pdf.tarea == task.name) & (report_pdf.modelo == model)
        ]
        assert set(metrics_pdf.metrica) == set(task.metrics)
        for name, value in zip(metrics_pdf.metrica, metrics_pdf.valor):
            summary_value = summary[f"resultados/{task.name}/metricas/{model}/{name}"]
            assert summary_value == (None if math.isnan(value) else value)
            if name != "roc_auc":
                assert value == pytest.approx(expected[task.metrics[name]])


def test_confusion_matrices_match_stored_predictions(finished):
    comparison = finished[0].comparison(OUTCOME)
    expected = Counter(
        comparison.predictions().select("model", "y_test", "y_pred").collect()
    )
    cells = comparison.confusion().collect()
    assert len(cells) == 3 * 4 * 4
    assert {
        (row.model, row.y_test, row.y_pred): row.n for row in cells if row.n
    } == expected


def test_summary_json_contains_data_profile_and_results(finished, tiny_data):
    document = json.loads(Path(finished[0].summary_path).read_text("utf-8"))
    for row in run_sql(tiny_data, DESCRIBE_STATISTICS):
        stats = document["eda"]["describe"][row["variable"]]
        assert (stats["count"], stats["std"]) == (row["n"], round(row["std"], 4))
    results = document["resultados"]
    assert list(results["no_supervisado"]) == ["2", "3", "4"]
    for task in TASKS:
        result = results[task.name]
        best_model = max(
            task.models,
            key=lambda model: result["metricas"][model][task.selection_metric],
        )
        assert result["mejor"] == best_model
        assert result["n_test"] == math.ceil((result["n_train"] + result["n_test"]) / 4)
        assert ("importancias" in result) == (task in MAIN_TASKS)
        assert ("f1_manual" in result["metricas"][best_model]) == task.is_binary


def test_resumed_study_skips_completed_stages_and_matches_full_run(
    spark, finished, tiny_data, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Study, "_model", interrupt)
        study.staged_study(spark, tiny_data, str(tmp_path), FAST_SETTINGS)
    for completed_step in ("_clean", "_explore", "_model_second_cohort"):
        monkeypatch.setattr(Study, completed_step, interrupt)
    resumed_df = study.staged_study(spark, tiny_data, str(tmp_path), FAST_SETTINGS)
    assert_same_rows(resumed_df, finished[0].result("report", "best_models"))

    monkeypatch.undo()
    progress = dict(
        study.study_stage(
            spark, tiny_data, str(tmp_path), "cleaning", FAST_SETTINGS
        ).collect()
    )
    assert [stage for stage, is_done in progress.items() if is_done] == [
        "cleaning",
        "second_cohort",
    ]


def test_settings_change_invalidates_completed_stages(finished):
    completed_study, _ = finished
    assert completed_study.is_done("models")
    assert not Study(
        completed_study.source, completed_study.out, Settings(seed=1)
    ).is_done("models")


def test_source_change_invalidates_only_dependent_stages(spark, tmp_path, monkeypatch):
    data_dir = write_tables(tmp_path / "data", EDGE_CASE_TABLES)
    output_folder = OutputFolder(spark, str(tmp_path / "out"))
    monkeypatch.setattr(Study, "_clean", lambda *_: None)
    Study(data_dir, output_folder).run_stage("cleaning")
    write_tables(tmp_path / "data", {schema.SITES: []})
    assert Study(data_dir, output_folder).is_done("cleaning")
    write_tables(
        tmp_path / "data", {schema.CLICKS: EDGE_CASE_TABLES[schema.CLICKS][1:]}
    )
    assert not Study(data_dir, output_folder).is_done("cleaning")


def test_stage_requires_completed_upstream_stages(spark, tiny_data, tmp_path):
    with pytest.raises(RuntimeError, match="cleaning"):
        study.study_stage(spark, tiny_data, str(tmp_path), "models")


def test_training_is_skipped_when_source_validation_fails(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", {**EDGE_CASE_TABLES, schema.COURSES: []})
    assert study.staged_study(spark, data_dir, str(tmp_path / "out")).isEmpty()
    assert [entry.name for entry in (tmp_path / "out").iterdir()] == ["validation"]


def test_full_study_fails_before_writing_when_source_is_missing(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, {table: EDGE_CASE_TABLES[table] for table in schema.DATABASE_TABLES}
    )
    with pytest.raises(AnalysisException, match="assess_detail"):
        study.full_study(spark, data_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_top_features_are_ranked_by_best_model_importance(finished):
    completed_study, summary = finished
    prefix = f"resultados/{PASS_FAIL.name}/importancias/"
    importances = {
        path[len(prefix) :]: value for path, value in summary.items() if prefix in path
    }
    top_features = (
        completed_study.result("report", "pass_fail_top_features")
        .orderBy("position")
        .collect()
    )
    assert [row.feature for row in top_features] == sorted(
        importances, key=lambda f: (-importances[f], f)
    )[:15]
    assert {row.model for row in top_features} == {
        summary[f"resultados/{PASS_FAIL.name}/mejor"]
    }


def test_workbook_study_beats_majority_class_baseline(spark, small_data, tmp_path):
    leaderboard = comparisons.workbook_study(
        spark, small_data, str(tmp_path), FAST_SETTINGS
    ).collect()
    report_pdf = spark.read.parquet(str(tmp_path / "workbook_report")).toPandas()
    assert sum(row.is_best for row in leaderboard) == 1
    for row in leaderboard:
        assert row.n_workbooks == (report_pdf.status == "ok").sum() < len(report_pdf)
        assert row.n_train + row.n_test == report_pdf.n_assess_rows.sum()
        assert row.tp + row.fp + row.tn + row.fn == row.n_test
        assert row.tp + row.fn == pytest.approx(row.n_finished / 4, abs=1)
        assert row.accuracy > max(row.tp + row.fn, row.tn + row.fp) / row.n_test
