"""Tests for row filtering, imputation and missing-value reporting."""

import pytest

from cohortlens.plans import cohort, enrolments
from cohortlens.schema import CLICKS, ENROLMENT_KEY
from tests.odd_tables import INT_MAX
from tests.support import write_tables


@pytest.fixture(scope="module")
def out_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("cleaning"))


@pytest.fixture(scope="module")
def table(spark, odd_data, out_dir):
    rows = enrolments.analytic_table(spark, odd_data, out_dir).collect()
    return {(row.id_student, row.code_module): row for row in rows}


def test_trims_outcomes_and_drops_unknown_values(table):
    assert (table[1, "BB"].final_result, table[2, "AA"].final_result) == (
        "Pass",
        "Fail",
    )
    assert (5, "AA") not in table
    assert (6, "AA") not in table


def test_ordinal_encoding_preserves_original_bands(table):
    assert (table[1, "BB"].imd_band, table[1, "BB"].imd_ord) == (" 90-100% ", 9)
    assert (table[2, "AA"].imd_ord, table[3, "AA"].age_ord) == (-1, -1)


def test_missing_activity_is_zero_filled_and_missing_scores_stay_null(table):
    inactive = table[7, "CC"]
    assert (
        inactive.vle_total_clics,
        inactive.vle_interacciones,
        inactive.vle_sitios,
    ) == (0, 0, 0)
    assert (inactive.score_medio, inactive.n_evaluaciones, inactive.n_banked) == (
        None,
        None,
        None,
    )


def test_imputes_registration_date_with_interpolated_median_of_valid_rows(table):
    assert table[2, "AA"].date_registration == (-30 - 11) / 2


def test_totals_include_duplicates_and_do_not_overflow_int32(table):
    active = table[1, "AA"]
    assert (active.vle_total_clics, active.vle_interacciones, active.vle_sitios) == (
        14,
        10,
        8,
    )
    assert (active.score_medio, active.n_evaluaciones) == (80.0, 4)
    assert table[8, "AA"].vle_total_clics == 2 * INT_MAX


def test_missing_values_are_counted_before_imputation(spark, table, out_dir):
    assert dict(spark.read.parquet(f"{out_dir}/missing_values").collect()) == {
        "num_of_prev_attempts": 1,
        "studied_credits": 1,
        "date_registration": 5,
        "vle_total_clics": 4,
        "vle_interacciones": 3,
        "vle_sitios": 3,
    }


def test_rerun_overwrites_table_and_preserves_other_files(
    spark, odd_data, tiny_data, tmp_path
):
    (tmp_path / "notes.txt").write_text("keep")
    enrolments.analytic_table(spark, tiny_data, str(tmp_path))
    assert enrolments.analytic_table(spark, odd_data, str(tmp_path)).count() == 9
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_view_exposes_uncleaned_rows_and_is_replaced_on_rerun(
    spark, odd_data, tiny_data
):
    enrolments.analytic_view(spark, tiny_data)
    enrolments.analytic_view(spark, odd_data)
    query = f"SELECT target_bin, target_ord FROM {enrolments.VIEW_NAME} WHERE id_student = 5"
    assert spark.sql(query).collect() == [(0, None)]


def test_status_ignores_case_and_padding_but_not_accents(spark, odd_data):
    rows = cohort.cohort_table(spark, odd_data).orderBy("row_id").collect()
    assert [row.y for row in rows] == [1, 1, 0, 0, 0, 1, 0]


def test_approx_rollup_has_exact_totals_and_site_counts_within_tolerance(
    spark, small_data
):
    def collect_by_key(job):
        return {
            row[: len(ENROLMENT_KEY)]: row for row in job(spark, small_data).collect()
        }

    exact = collect_by_key(enrolments.activity_rollup)
    approx = collect_by_key(enrolments.approx_activity_rollup)
    assert {row[:-1] for row in exact.values()} == {row[:-1] for row in approx.values()}
    pairs = [(row.vle_sitios, approx[key].sites_estimate) for key, row in exact.items()]
    assert all((n_sites == 0) == (estimate == 0) for n_sites, estimate in pairs)
    n_close = sum(
        abs(estimate - n_sites) <= max(2, n_sites / 10) for n_sites, estimate in pairs
    )
    assert n_close >= 0.99 * len(pairs)


def test_approx_site_count_ignores_duplicates_and_row_order(spark, tmp_path):
    clicks = [(1, site * 7919, "AA", "J", 1, 1) for site in range(20_000)]
    unique_dir = write_tables(tmp_path / "once", {CLICKS: clicks})
    duplicated_dir = write_tables(tmp_path / "twice", {CLICKS: clicks[::-1] * 2})
    estimate = (
        enrolments.approx_activity_rollup(spark, unique_dir).first().sites_estimate
    )
    assert estimate == pytest.approx(20_000, rel=0.1)
    assert (
        estimate
        == enrolments.approx_activity_rollup(spark, duplicated_dir)
        .first()
        .sites_estimate
    )
