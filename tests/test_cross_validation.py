"""Tests that cross-validation does not leak students or fitted statistics across folds."""

import numpy as np
import pandas as pd
import pytest

from cohortlens import schema
from cohortlens.domain import ENROLMENT_PREDICTORS, LOGISTIC, PASS_FAIL
from cohortlens.operators.splitting import assign_folds
from cohortlens.plans.cross_validation import cross_validated_selection
from cohortlens.plans.enrolments_sql import ANALYTIC_TABLE, KEY
from tests.support import FAST_SETTINGS, fit_reference_logistic, run_sql, collect_sorted

UNIMPUTED_TABLE_SQL = f"""
SELECT a.* REPLACE (r.date_registration AS date_registration)
FROM ({ANALYTIC_TABLE}) a LEFT JOIN student_registration r USING ({KEY})
"""


@pytest.fixture(scope="module")
def cases(spark, tiny_data):
    return cross_validated_selection(
        spark, tiny_data, settings=FAST_SETTINGS
    ).toPandas()


def test_folds_are_balanced_and_best_model_has_highest_mean_f1(cases):
    fold_sizes = cases.groupby("fold").id_student.nunique()
    assert list(fold_sizes.index) == list(range(5)) and np.ptp(fold_sizes) <= 1
    assert fold_sizes.sum() == cases.id_student.nunique()

    def macro_f1(pdf):
        class_masks = [(pdf.y_true == label, pdf.y_pred == label) for label in (0, 1)]
        return np.mean(
            [2 * (a & b).sum() / (a.sum() + b.sum()) for a, b in class_masks]
        )

    fold_f1 = cases.groupby(["model", "fold"])[["y_true", "y_pred"]].apply(macro_f1)
    mean_f1 = fold_f1.groupby("model").mean()[list(PASS_FAIL.models)]
    np.testing.assert_allclose(cases.cv_f1_macro, cases.model.map(mean_f1))
    assert (cases.is_best == (cases.model == mean_f1.idxmax())).all()


@pytest.mark.parametrize("fold", range(5))
def test_out_of_fold_predictions_use_only_training_folds(cases, tiny_data, fold):
    unimputed_pdf = pd.DataFrame(run_sql(tiny_data, UNIMPUTED_TABLE_SQL))
    pdf = unimputed_pdf.merge(cases[cases.model == LOGISTIC], on=schema.ENROLMENT_KEY)
    assert len(cases) == 3 * len(pdf) == 3 * len(unimputed_pdf)
    is_train = (pdf.fold != fold).to_numpy()
    pdf = pdf.fillna({"date_registration": pdf.date_registration[is_train].median()})
    columns = [pdf[name].fillna(0) for name in ENROLMENT_PREDICTORS.numeric]
    for name in ENROLMENT_PREDICTORS.categorical:
        columns += [
            pdf[name] == level for level in sorted(set(pdf[name][is_train]))[1:]
        ]
    x = np.column_stack(columns).astype(float)
    x = (x - x[is_train].mean(axis=0)) / x[is_train].std(axis=0)
    _, probabilities = fit_reference_logistic(
        x, pdf.y_true.to_numpy(), is_train, binary=True
    )
    np.testing.assert_allclose(
        pdf.probability[~is_train], probabilities[~is_train, 1], atol=1e-4
    )


def test_fold_assignment_ignores_row_order_and_requires_enough_students(spark):
    df = spark.range(40).selectExpr("id % 23 AS student")
    assignments = collect_sorted(assign_folds(df, "student", 5, 42))
    assert (
        collect_sorted(assign_folds(df.repartition(3), "student", 5, 42)) == assignments
    )
    assert assign_folds(df.where("student < 4"), "student", 5, 42).isEmpty()
