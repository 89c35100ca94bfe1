"""Test metrics against known results and reference implementations."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.operators import metrics, reporting
from cohortlens.plans import evaluation
from cohortlens.plans.evaluation_sql import METRICS_REPORT
from cohortlens.runtime import create_local_df
from cohortlens.schema import SAVED_PREDICTIONS
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    sort_rows,
    run_sql,
    session_settings,
    collect_sorted,
    write_tables,
)

SCORED_CASES_SCHEMA = "model string, y_test double, y_score double"

# Confusion matrices (rows: actual, columns: predicted) from real studies, with macro F1 and accuracy.
KNOWN_RESULTS = [
    ([[3405, 897], [580, 3267]], 0.818698773318, 0.818750766965),
    ([[3663, 639], [1043, 2804]], 0.791275031857, 0.793594306050),
    ([[3416, 886], [607, 3240]], 0.816701834156, 0.816787335869),
    (
        [
            [1755, 307, 475, 2],
            [639, 404, 719, 1],
            [163, 128, 2779, 21],
            [21, 8, 697, 30],
        ],
        0.446436560739,
        0.609645355258,
    ),
    (
        [
            [2006, 186, 347, 0],
            [927, 290, 546, 0],
            [353, 191, 2528, 19],
            [39, 25, 672, 20],
        ],
        0.418631956900,
        0.594428764266,
    ),
    (
        [
            [1734, 364, 440, 1],
            [625, 468, 670, 0],
            [190, 151, 2717, 33],
            [19, 13, 677, 47],
        ],
        0.461524464318,
        0.609399926371,
    ),
    ([[155, 6], [2, 43]], 0.944868192158, 0.961165048544),
    ([[154, 7], [0, 45]], 0.952806414662, 0.966019417476),
    ([[155, 6], [0, 45]], 0.959256329114, 0.970873786408),
]


def make_confusion_counts(spark, matrix):
    cells = [
        ("m", y, pred, n)
        for y, row in enumerate(matrix)
        for pred, n in enumerate(row)
        if n
    ]
    return create_local_df(
        spark, cells, "model string, y_test int, y_pred int, n bigint"
    )


def pairwise_auc(labels: np.ndarray, scores: np.ndarray) -> float:
    negatives = scores[labels == 0]
    return np.mean(
        [np.mean((np.sign(score - negatives) + 1) / 2) for score in scores[labels == 1]]
    )


@pytest.mark.parametrize("matrix, f1_macro, accuracy", KNOWN_RESULTS)
def test_macro_scores_reproduce_known_results(spark, matrix, f1_macro, accuracy):
    row = metrics.macro_scores(make_confusion_counts(spark, matrix), ["model"]).first()
    assert (row.f1_macro, row.accuracy) == pytest.approx(
        (f1_macro, accuracy), abs=1e-12
    )


@pytest.mark.parametrize(
    "matrix, expected",
    [
        ([[3663, 639], [1043, 2804]], (2804, 639, 3663, 1043, 0.8144, 0.7289, 0.7693)),
        ([[0, 31], [0, 1]], (1, 31, 0, 0, 0.0312, 1.0, 0.0606)),
        (
            [[0, 29 * 10**12], [0, 3 * 10**12]],
            (3 * 10**12, 29 * 10**12, 0, 0, 0.0938, 1.0, 0.1714),
        ),
        ([[5, 0], [2, 0]], (0, 0, 5, 2, 0.0, 0.0, 0.0)),
    ],
)
def test_binary_scores_round_half_to_even(spark, matrix, expected):
    row = metrics.one_vs_rest_scores(
        make_confusion_counts(spark, matrix), ["model"], F.lit([1])
    ).first()
    assert row[2:] == expected


def test_roc_area_counts_ties_as_half_across_slices(spark):
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, 4000)
    scores = {
        "fine": labels + rng.normal(size=4000),
        "tied": labels + rng.integers(0, 4, 4000),
    }
    rows = [
        (model, float(y), float(score))
        for model, values in scores.items()
        for y, score in zip(labels, values)
    ]
    df = create_local_df(spark, rows, "model string, y_test double, y_score double")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = {
            row.model: row.roc_auc
            for row in metrics.exact_roc_auc(df, ["model"]).collect()
        }
    expected = {model: pairwise_auc(labels, values) for model, values in scores.items()}
    assert actual == pytest.approx(expected, abs=1e-12)


@pytest.fixture
def one_slice(spark):
    """Use one shuffle partition so no group is classified as large by its share of all rows."""
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        yield


def test_roc_auc_counts_ties_as_half_in_small_groups(spark, monkeypatch, one_slice):
    monkeypatch.setattr(metrics, "CASES_PER_SCORE", 100)
    test_roc_area_counts_ties_as_half_across_slices(spark)


def test_roc_auc_shuffles_small_groups_once(spark):
    df = spark.range(600).selectExpr(
        "id % 25 AS model", "id % 2 AS y_test", "id AS y_score"
    )
    plan = get_executed_plan(metrics.exact_roc_auc(df, ["model"]))
    assert plan.count("Exchange") == 1
    assert "Range (0, 600" in plan


@pytest.mark.parametrize(
    "score, limits, dealt_whole",
    [
        ("id", {}, True),
        ("id", {"SMALL_GROUP_CASES": 49}, False),
        ("id", {"BROADCAST_GROUPS": 0}, False),
        ("1", {}, False),
    ],
)
def test_large_or_heavily_tied_groups_use_partitioned_ranking(
    spark, monkeypatch, score, limits, dealt_whole
):
    for name, limit in limits.items():
        monkeypatch.setattr(metrics, name, limit)
    ranked_models = {}
    original_with_ranks = metrics.with_ranks

    def spy_with_ranks(counts, group, value, small_groups):
        ranked_models[small_groups] = {row.model for row in counts.collect()}
        return original_with_ranks(counts, group, value, small_groups)

    monkeypatch.setattr(metrics, "with_ranks", spy_with_ranks)
    model_expr = "if(id < 50, 'small', 'large') AS model"
    df = spark.range(600).selectExpr(
        model_expr, "id % 2 AS y_test", f"{score} AS y_score"
    )
    metrics.exact_roc_auc(df, ["model"])
    split_by_size = {True: {"small"}, False: {"large"}}
    assert ranked_models == (
        split_by_size if dealt_whole else {False: {"small", "large"}}
    )


@pytest.mark.parametrize("small_group", [1, 3, 100])
def test_roc_auc_handles_nulls_and_duplicates(
    spark, monkeypatch, one_slice, small_group
):
    monkeypatch.setattr(metrics, "SMALL_GROUP_CASES", small_group)
    invalid_cases = [
        (None, 0.5),
        (1.0, None),
        (np.nan, 0.5),
        (0.0, np.nan),
        (1.0, np.inf),
    ]
    groups = {
        None: [
            (0.0, 0.2),
            (0.0, 0.2),
            (0.0, 0.9),
            (0.0, 0.5),
            (1.0, 0.5),
            *invalid_cases,
        ],
        "": [(3.0, 0.1), (7.0, 0.2)],
        "signed_zeros": [(0.0, 0.0), (-0.0, -0.0), (1.0, 0.0)],
        "one_class": [(1.0, 0.1), (1.0, 0.2), *invalid_cases],
        "three_classes": [(0.0, 0.1), (1.0, 0.2), (2.0, 0.3)],
        "unscored": invalid_cases,
    }
    rows = [(model, *case) for model, cases in groups.items() for case in cases]
    assert collect_sorted(
        metrics.exact_roc_auc(
            create_local_df(spark, rows, SCORED_CASES_SCHEMA), ["model"]
        )
    ) == sort_rows(
        [
            (None, 5, 0.625),
            ("", 2, 1.0),
            ("signed_zeros", 3, 0.5),
            ("one_class", 2, None),
            ("three_classes", 3, None),
            ("unscored", 0, None),
        ]
    )


def test_roc_auc_handles_empty_input(spark):
    auc_df = metrics.exact_roc_auc(
        create_local_df(spark, [], SCORED_CASES_SCHEMA), ["model"]
    )
    assert auc_df.dtypes == [
        ("model", "string"),
        ("n_scored", "bigint"),
        ("roc_auc", "double"),
    ]
    assert auc_df.isEmpty()


def test_approx_roc_auc_is_accurate_across_score_distributions(spark, tmp_path):
    rng = np.random.default_rng(1)
    labels = rng.integers(0, 2, 20_000)
    signal = labels + rng.normal(size=len(labels))
    scores = {
        "spread": 1 / (1 + np.exp(-signal)),
        "saturated": 1 - 1e-9 / (1 + np.exp(signal)),
        "two_values": (signal > 0.5).astype(float),
    }
    rows = [
        (i % 5, "pi2", model, float(y), None, float(score))
        for model, values in scores.items()
        for i, (y, score) in enumerate(zip(labels, values))
    ]
    invalid_cases = [(1.0, np.nan), (1.0, 1.5), (2.0, 0.5), (None, 0.5)]
    rows += [
        (1, "pi2", "one_class", y, None, score)
        for y, score in [(0.0, 0.5), *invalid_cases]
    ]
    data_dir = write_tables(tmp_path, {SAVED_PREDICTIONS: rows})
    actual = {
        row.model: row[2:]
        for row in evaluation.approx_roc_auc(spark, data_dir).collect()
    }
    assert actual.pop("one_class") == (0, 1, None)
    for model, values in scores.items():
        expected = (
            labels.sum(),
            len(labels) - labels.sum(),
            pairwise_auc(labels, values),
        )
        assert actual[model] == pytest.approx(expected, abs=0.0012)


def test_mark_best_breaks_ties_by_simplicity_then_name(spark):
    scores = [
        (1, "gradient_boosting", 0.5 + 1e-13),
        (1, "random_forest", 0.5),
        (1, "a_custom_model", 0.5),
        (1, "logistic_regression", None),
        (2, "b", 0.9),
        (2, "B", 0.9),
        (2, "linear_regression", 0.8),
    ]
    df = create_local_df(spark, scores, "run int, model string, value double")
    best_df = (
        reporting.mark_best(df, ["run"], "value")
        .filter("is_best")
        .select("run", "model")
    )
    assert collect_sorted(best_df) == [(1, "random_forest"), (2, "B")]


def test_metrics_report_round_trips_through_csv(spark, odd_data, tmp_path):
    report_df = evaluation.metrics_report(spark, odd_data, str(tmp_path))
    written_df = spark.read.csv(
        str(tmp_path / "metrics_csv"), report_df.schema, header=True
    )
    assert_same_rows(written_df, run_sql(odd_data, METRICS_REPORT))


def test_export_overwrites_previous_output(spark, odd_data, tmp_path):
    out_dir = str(tmp_path / "out")
    evaluation.predictions_export(spark, odd_data, out_dir)
    new_data = write_tables(
        tmp_path, {SAVED_PREDICTIONS: [(9, "pi2", "new", 0.1 + 0.2, None, None)]}
    )
    assert collect_sorted(evaluation.predictions_export(spark, new_data, out_dir)) == [
        (
            "pred_pi2_new",
            "run_id,y_research_test,y_research_pred",
            1,
            0,
            0.1 + 0.2,
            None,
        )
    ]
