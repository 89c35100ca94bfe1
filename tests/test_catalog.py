"""Tests for the visibility of catalog tables and views across sessions."""

from cohortlens.plans.catalog import catalog_database_setup
from cohortlens.plans.deliveries_sql import CATALOG_DATABASE_SETUP
from cohortlens.plans.enrolments import analytic_view
from cohortlens.plans.enrolments_sql import ANALYTIC_VIEW
from cohortlens.schema import DATABASE_TABLES
from tests.support import assert_same_rows, run_sql


def test_published_view_is_queryable_from_another_session(spark, odd_data):
    published_df = analytic_view(spark, odd_data, "published")
    other_session_df = spark.newSession().table("published")
    assert other_session_df.dtypes == published_df.dtypes
    assert_same_rows(other_session_df, run_sql(odd_data, ANALYTIC_VIEW))
