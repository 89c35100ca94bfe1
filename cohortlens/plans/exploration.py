"""Jobs that profile the analytic table: summary statistics and chart data."""

from collections import ChainMap
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.domain import (
    ENROLMENT_PREDICTORS,
    OUTCOMES,
    PASSING_OUTCOMES,
    STUDY_VARIABLES,
)
from cohortlens.operators import charts, cleaning, statistics
from cohortlens.operators.combine import union_by_name
from cohortlens.operators.ranking import QUARTILES, exact_quantiles
from cohortlens.plans.enrolments import analytic_rows, join_enrolment_sources
from cohortlens.runtime import run_in_parallel
from cohortlens.schema import COURSE_KEY, COURSES, ENROLMENT_KEY, ENROLMENTS
from cohortlens.sinks.folder import OutputFolder
from cohortlens.sources.inputs import Inputs, Source

OUTCOME = "final_result"
CLICKS = "vle_total_clics"
SCORE = "score_medio"
CATEGORIES = (OUTCOME, *ENROLMENT_PREDICTORS.categorical, "imd_band", "age_band")
BACKGROUND_COLUMNS = (*ENROLMENT_PREDICTORS.categorical, "imd_ord", "age_ord")
SCATTER_COLUMNS = [*ENROLMENT_KEY, CLICKS, SCORE, "target_bin"]
CLICKS_PER_CELL, POINTS_PER_CELL = 50, 5


def value_frequencies(spark: SparkSession, source: Source) -> DataFrame:
    """Compute value counts for the cleaned outcome and categorical columns."""
    enrolments = cleaning.labelled_enrolments(Inputs(spark, source).read(ENROLMENTS))
    return statistics.frequencies(enrolments, CATEGORIES)


def outcome_association(spark: SparkSession, source: Source) -> DataFrame:
    """Cross-tabulate each background variable by outcome, with chi-square and Cramer's V."""
    enrolments = cleaning.labelled_enrolments(Inputs(spark, source).read(ENROLMENTS))
    count_columns = {outcome: f"n_{outcome.lower()}" for outcome in OUTCOMES}
    n_passed = sum(F.col(count_columns[outcome]) for outcome in PASSING_OUTCOMES)
    return statistics.associations(
        enrolments, BACKGROUND_COLUMNS, OUTCOME, count_columns
    ).select(
        *["variable", "level", "n", *count_columns.values()],
        (n_passed / F.col("n")).alias("pass_rate"),
        *["chi_square", "dof", "cramers_v"],
    )


def describe_statistics(spark: SparkSession, source: Source) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles per study variable."""
    return statistics.describe(_study_variables(spark, source), STUDY_VARIABLES)


def approx_quartiles(spark: SparkSession, source: Source) -> DataFrame:
    """Approximate the study variables' quartiles with a rank error of at most 0.01%."""
    return statistics.estimated_quartiles(
        _study_variables(spark, source), STUDY_VARIABLES
    )


def shape_report(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the bias-corrected kurtosis and skewness of each study variable."""
    return statistics.shape(_study_variables(spark, source), STUDY_VARIABLES)


def correlation_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Compute correlations between study variables using pairwise-complete rows."""
    return statistics.correlations(_study_variables(spark, source), STUDY_VARIABLES)


def score_histogram(spark: SparkSession, source: Source) -> DataFrame:
    """Build a histogram of mean scores with automatically sized, equal-width bins."""
    return _score_distribution(spark, source).histogram()


def score_density(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the kernel density of mean scores, both unscaled and scaled to histogram counts."""
    return _score_distribution(spark, source).density()


def clicks_box_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Compute box plot quartiles, whiskers and outlier counts of total clicks per outcome."""
    df = analytic_rows(Inputs(spark, source), [OUTCOME, CLICKS])
    return charts.box_summary(_with_click_fences(df), OUTCOME, CLICKS)


def clicks_outliers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the enrolments whose total clicks are outliers within their outcome group."""
    df = analytic_rows(Inputs(spark, source), [*ENROLMENT_KEY, OUTCOME, CLICKS])
    return charts.box_outliers(
        _with_click_fences(df), [*ENROLMENT_KEY, OUTCOME], CLICKS
    )


def scatter_points(spark: SparkSession, source: Source) -> DataFrame:
    """Return total clicks, mean score and pass flag for each enrolment that has a score."""
    joined_df = join_enrolment_sources(Inputs(spark, source), SCATTER_COLUMNS)
    return _select_scatter_points(
        cleaning.fill_activity(joined_df.filter(cleaning.is_labelled()))
    )


def scatter_grid(spark: SparkSession, source: Source) -> DataFrame:
    """Count the scatter points in 2D bins, for inputs too large to plot point by point."""
    return (
        scatter_points(spark, source)
        .groupBy(
            charts.bin_index(F.col(CLICKS), CLICKS_PER_CELL).alias("clicks_bin"),
            charts.bin_index(F.col(SCORE), POINTS_PER_CELL).alias("score_bin"),
            "target_bin",
        )
        .agg(F.count("*").alias("n"))
    )


def course_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate enrolments, outcomes, pass rate, mean score and median clicks per course."""
    inputs = Inputs(spark, source)
    df = analytic_rows(inputs, [*COURSE_KEY, OUTCOME, "target_bin", SCORE, CLICKS])
    count_exprs = {
        "n_enrolments": F.count("*"),
        **{
            f"n_{outcome.lower()}": F.count_if(F.col(OUTCOME) == outcome)
            for outcome in OUTCOMES
        },
    }
    aggregated_df = df.groupBy(COURSE_KEY).agg(
        *(expr.alias(name) for name, expr in count_exprs.items()),
        F.avg("target_bin").alias("pass_rate"),
        F.avg(SCORE).alias("mean_score"),
    )
    medians = exact_quantiles(df, COURSE_KEY, CLICKS, {"median_clicks": 0.5})
    course_stats = aggregated_df.join(medians, COURSE_KEY)
    return (
        inputs.read(COURSES)
        .join(course_stats, COURSE_KEY, "full")
        .fillna(0, list(count_exprs))
    )


def course_describe(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise the study variables per course, including their correlation with passing."""
    df = analytic_rows(Inputs(spark, source), [*COURSE_KEY, *STUDY_VARIABLES])
    summary_df = statistics.describe(
        df, STUDY_VARIABLES, COURSE_KEY, correlate_with="target_bin"
    )
    return summary_df.withColumnRenamed("r", "r_pass")


def exploration_report(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Write the analytic table's statistics and chart tables, plus a combined report."""
    df = analytic_rows(
        Inputs(spark, source), [*ENROLMENT_KEY, OUTCOME, *STUDY_VARIABLES]
    )
    return explore(df, OutputFolder.open(spark, out_dir, "exploration_report"))


def explore(rows: DataFrame, out: OutputFolder) -> DataFrame:
    """Profile a materialised analytic table into ``out`` and return the long-format report."""

    def build_summary_tables() -> dict[str, DataFrame]:
        return {
            "outcomes": rows.groupBy(OUTCOME).agg(F.count("*").alias("n")),
            "describe": statistics.describe(rows, STUDY_VARIABLES),
            "shape": statistics.shape(rows, STUDY_VARIABLES),
            "correlation": statistics.correlations(rows, STUDY_VARIABLES),
        }

    def build_score_tables() -> dict[str, DataFrame]:
        distribution = charts.Distribution.of(rows, SCORE)
        return {
            "histogram": distribution.histogram(),
            "density": distribution.density(),
        }

    def build_click_tables() -> dict[str, DataFrame]:
        clicks_df = _with_click_fences(rows)
        return {
            "box": charts.box_summary(clicks_df, OUTCOME, CLICKS),
            "click_outliers": charts.box_outliers(
                clicks_df, [*ENROLMENT_KEY, OUTCOME], CLICKS
            ),
            "scatter_points": _select_scatter_points(rows),
        }

    tables = ChainMap(
        *run_in_parallel(
            out.spark, [build_summary_tables, build_score_tables, build_click_tables]
        )
    )
    return out.store("report", _build_long_report(out.store_all(tables)))


def _build_long_report(tables: dict[str, DataFrame]) -> DataFrame:
    def unpivot(
        section: str, id_column: str, value_columns: Sequence[str]
    ) -> DataFrame:
        return statistics.unpivot_variables(
            tables[section], value_columns, keep=[id_column]
        )

    def select_score_series(
        section: str, index_column: str, value_column: str
    ) -> DataFrame:
        item = F.col(index_column).cast("string")
        value = F.col(value_column).cast("double")
        return tables[section].select(F.lit(SCORE), item, value)

    sections = {
        "outcomes": unpivot("outcomes", OUTCOME, ["n"]),
        "describe": unpivot("describe", "variable", statistics.DESCRIBE_COLUMNS),
        "shape": unpivot("shape", "variable", ["kurtosis", "skew"]),
        "correlation": tables["correlation"].select("x", "y", "r"),
        "box": unpivot(
            "box", OUTCOME, [*QUARTILES, "whisker_low", "whisker_high", "n_outliers"]
        ),
        "histogram": select_score_series("histogram", "bin", "n"),
        "density": select_score_series("density", "point", "scaled_count"),
    }
    return union_by_name(
        df.toDF("name", "item", "value").select(F.lit(section).alias("section"), "*")
        for section, df in sections.items()
    )


def _study_variables(spark: SparkSession, source: Source) -> DataFrame:
    return analytic_rows(Inputs(spark, source), STUDY_VARIABLES)


def _score_distribution(spark: SparkSession, source: Source) -> charts.Distribution:
    return charts.Distribution.of(analytic_rows(Inputs(spark, source), [SCORE]), SCORE)


def _with_click_fences(rows: DataFrame) -> DataFrame:
    return charts.with_fences(rows, OUTCOME, OUTCOMES, CLICKS)


def _select_scatter_points(rows: DataFrame) -> DataFrame:
    return cleaning.filter_scored(rows).select(SCATTER_COLUMNS)


JOBS = (
    value_frequencies,
    outcome_association,
    describe_statistics,
    approx_quartiles,
    shape_report,
    correlation_matrix,
    score_histogram,
    score_density,
    clicks_box_summary,
    clicks_outliers,
    scatter_points,
    scatter_grid,
    course_summary,
    course_describe,
    exploration_report,
)
