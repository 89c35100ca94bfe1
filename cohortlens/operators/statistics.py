"""Descriptive statistics for many columns at once. Nulls are ignored per variable."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.moments import (
    pearson,
    sample_stddev,
    sample_kurtosis,
    sample_skewness,
    clip_correlation,
)
from cohortlens.functions.numeric import safe_ratio
from cohortlens.operators.combine import join_null_safe
from cohortlens.operators.ranking import QUARTILES, exact_quantiles, with_ranks
from cohortlens.runtime import materialise, create_local_df

DESCRIBE_COLUMNS = ["n", "mean", "std", "min_value", *QUARTILES, "max_value"]

# The relative rank error of Spark's quantile sketch is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


def unpivot_variables(
    df: DataFrame,
    variables: Sequence[str],
    keep: Sequence[str] = (),
    data_type: str = "double",
) -> DataFrame:
    """Unpivot ``variables`` into (``variable``, ``value``) rows, retaining the ``keep`` columns."""
    structs = (
        F.struct(
            F.lit(name).alias("variable"), F.col(name).cast(data_type).alias("value")
        )
        for name in variables
    )
    return df.select(*keep, F.inline(F.array(*structs)))


def median(df: DataFrame, variable: str) -> float | None:
    """Return the exact, interpolated median of a column, or None if it has no values."""
    row = exact_quantiles(
        unpivot_variables(df, [variable]), ["variable"], "value", {"q": 0.5}
    ).first()
    return None if row is None else row.q


def describe(
    df: DataFrame,
    variables: Sequence[str],
    group_cols: Sequence[str] = (),
    correlate_with: str | None = None,
) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles per group and variable.

    With ``correlate_with``, ``r`` is each variable's correlation with that column.
    Scans ``df`` twice.
    """
    corr_cols = [correlate_with] if correlate_with else []
    long_df = unpivot_variables(df, variables, [*group_cols, *corr_cols])
    keys = [*group_cols, "variable"]
    value = F.col("value")
    moments = long_df.groupBy(keys).agg(
        F.count(value).alias("n"),
        F.avg(value).alias("mean"),
        sample_stddev(value).alias("std"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        *(pearson(value, F.col(name)).alias("r") for name in corr_cols),
    )
    summary = join_null_safe(moments, exact_quantiles(long_df, keys, "value"), keys)
    summary = summary.select(*keys, *DESCRIBE_COLUMNS, *(["r"] if corr_cols else []))
    return summary if group_cols else _ensure_all_variables(summary, variables)


def shape(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Compute bias-corrected kurtosis and skewness per variable."""
    value = F.col("value")
    shape_stats = (
        unpivot_variables(df, variables)
        .groupBy("variable")
        .agg(
            F.count(value).alias("n"),
            sample_kurtosis(value).alias("kurtosis"),
            sample_skewness(value).alias("skew"),
        )
    )
    return _ensure_all_variables(shape_stats, variables)


def estimated_quartiles(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Compute approximate quartiles per variable in one pass, shuffling only the sketches."""
    fractions = list(QUARTILES.values())
    sketches = (
        unpivot_variables(df, variables)
        .groupBy("variable")
        .agg(
            F.count("value").alias("n"),
            F.percentile_approx("value", fractions, SKETCH_ACCURACY).alias("estimates"),
        )
    )
    percents = F.lit([int(100 * fraction) for fraction in fractions])
    return (
        _ensure_all_variables(sketches, variables)
        .select("*", F.posexplode(percents).alias("index", "percent"))
        .select(
            "variable", "percent", "n", F.get("estimates", "index").alias("estimate")
        )
    )


def correlations(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Compute Pearson's ``r`` for every ordered pair of variables, using pairwise-complete rows.

    One wide aggregation computes moments per null pattern. Each pair's moments are then pooled
    over the few patterns where both are non-null. The lower triangle mirrors the upper.
    """
    n = F.col("n")
    window = Window.partitionBy("i", "j")
    pooled_mean = {
        s: F.sum(n * F.col(f"{s}.mean")).over(window) / F.sum(n).over(window)
        for s in "ab"
    }

    def pool_comoment(cov_col: str, left: str, right: str) -> Column:
        return F.sum(
            n * (F.col(cov_col) + F.col(f"shift_{left}") * F.col(f"shift_{right}"))
        )

    sum_sq_product = pool_comoment("a.variance", "a", "a") * pool_comoment(
        "b.variance", "b", "b"
    )
    r = F.try_divide(pool_comoment("covariance", "a", "b"), F.sqrt(sum_sq_product))
    both_vary = (F.min("a.low") < F.max("a.high")) & (F.min("b.low") < F.max("b.high"))
    triangle = (
        _pair_moments(df, variables)
        .withColumns(
            {f"shift_{s}": F.col(f"{s}.mean") - mean for s, mean in pooled_mean.items()}
        )
        .groupBy("i", "j")
        .agg(F.sum(n).alias("n"), F.when(both_vary, clip_correlation(r)).alias("r"))
    )
    indexed_vars = list(enumerate(variables))
    matrix = create_local_df(
        df.sparkSession,
        [
            (x, y, min(i, j), max(i, j))
            for i, x in indexed_vars
            for j, y in indexed_vars
        ],
        "x string, y string, i int, j int",
    )
    return (
        matrix.join(triangle, ["i", "j"], "left")
        .select("x", "y", "n", "r")
        .fillna({"n": 0})
    )


def frequencies(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Count occurrences of each non-null value per variable, with values cast to string."""
    return (
        unpivot_variables(df, variables, data_type="string")
        .filter(F.col("value").isNotNull())
        .groupBy("variable", "value")
        .agg(F.count("*").alias("n"))
    )


def associations(
    df: DataFrame, variables: Sequence[str], label: str, classes: Mapping[str, str]
) -> DataFrame:
    """Cross-tabulate each variable with ``label``; ``classes`` maps label values to count columns.

    Returns one row per ``variable`` and ``level``. Pearson's ``chi_square``, its ``dof`` and
    ``cramers_v`` cover the variable's whole contingency table, excluding classes that never occur.
    """
    counts = materialise(
        unpivot_variables(df, variables, [label], data_type="string")
        .groupBy("variable", F.col("value").alias("level"))
        .agg(
            F.count("*").alias("n"),
            *(
                F.count_if(F.col(label) == value).alias(name)
                for value, name in classes.items()
            ),
        )
    )
    count_cols = list(classes.values())
    total = F.sum("n")
    n_classes = sum((F.sum(name) > 0).cast("int") for name in count_cols)
    marginals = counts.groupBy("variable").agg(
        F.array(*(F.sum(name) / total for name in count_cols)).alias("shares")
    )
    expected = (F.col("n") * F.col("shares")[i] for i in range(len(count_cols)))
    level_chi2 = sum(
        safe_ratio((F.col(name) - e) ** 2, e) for name, e in zip(count_cols, expected)
    )
    dof = (F.count("*") - 1) * (n_classes - 1)
    chi_square = F.when(dof > 0, F.sum(level_chi2)).otherwise(0.0)
    max_chi_square = total * (F.least(F.count("*"), n_classes) - 1)
    # Both broadcast tables have one row per variable.
    test_stats = (
        counts.join(F.broadcast(marginals), "variable")
        .groupBy("variable")
        .agg(
            chi_square.alias("chi_square"),
            dof.cast("int").alias("dof"),
            F.sqrt(F.try_divide(chi_square, max_chi_square)).alias("cramers_v"),
        )
    )
    return counts.join(F.broadcast(test_stats), "variable")


def ranked_counts(df: DataFrame, column: str) -> DataFrame:
    """Rank the values of ``column``, including null, by descending count. Ties share a rank."""
    counts = materialise(df.groupBy(column).agg(F.count("*").alias("n")))
    size_histogram = (
        counts.groupBy(F.lit(column), "n").count().toDF("variable", "size", "n")
    )
    n_larger = F.col("total") - F.col("through")
    ranks = with_ranks(size_histogram, ["variable"], "size").select(
        F.col("size").alias("n"), (n_larger + 1).cast("int").alias("size_rank")
    )
    return (
        counts.join(ranks, "n")
        .select(column, "n", "size_rank")
        .orderBy("size_rank", column)
    )


def _pair_moments(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Compute moments and covariance per null pattern and non-null variable pair ``i`` <= ``j``."""
    values = [F.col(name).cast("double") for name in variables]
    pairs = list(combinations(range(len(values)), 2))

    def aggregate_moments(value: Column) -> Column:
        agg_funcs = {"mean": F.avg, "variance": F.var_pop, "low": F.min, "high": F.max}
        return F.struct(*(func(value).alias(name) for name, func in agg_funcs.items()))

    patterns = df.groupBy(*(value.isNull() for value in values)).agg(
        F.count("*").alias("n"),
        F.array(*map(aggregate_moments, values)).alias("moments"),
        F.array(*(F.covar_pop(values[i], values[j]) for i, j in pairs)).alias(
            "covariances"
        ),
    )
    pairs += [(i, i) for i in range(len(values))]
    covariances = F.concat("covariances", "moments.variance")
    i, j = (F.lit(list(indices))[F.col("pair")] for indices in zip(*pairs))
    return (
        patterns.select(
            "n", "moments", F.posexplode(covariances).alias("pair", "covariance")
        )
        .withColumns(
            {"i": i, "j": j, "a": F.col("moments")[i], "b": F.col("moments")[j]}
        )
        .filter(F.isnotnull("a.mean") & F.isnotnull("b.mean"))
    )


def _ensure_all_variables(statistics: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Keep a row for each variable even if the input was empty."""
    variables_df = create_local_df(
        statistics.sparkSession, zip(variables), "variable string"
    )
    return variables_df.join(statistics, "variable", "left").fillna({"n": 0})
