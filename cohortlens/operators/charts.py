"""Data for exploratory charts: histogram, density curve, box plot and scatter grid."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.text import ordinal_encode
from cohortlens.operators.combine import union_by_name
from cohortlens.operators.ranking import QUARTILES, exact_quantiles
from cohortlens.operators.statistics import describe

# Floating-point error can put a mean that should lie on a bin edge just below it.
EDGE_TOLERANCE = 1e-9
DENSITY_POINTS = 200
IQR_MULTIPLIER = 1.5


def bin_index(value: Column, width: float, origin: float = 0.0) -> Column:
    """Return the index of the bin containing ``value``. Bins include their lower edge."""
    return F.floor((value - origin + EDGE_TOLERANCE) / width)


@dataclass(frozen=True)
class Distribution:
    """A column's non-null values and the summary statistics needed to chart them."""

    values: DataFrame
    n: int
    low: float = 0.0
    high: float = 0.0
    quartile_range: float = 0.0
    std: float = 0.0

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "Distribution":
        """Compute summary statistics for ``column``. Each chart rescans ``df``."""
        values = df.select(F.col(column).cast("double").alias("value")).dropna()
        stats = describe(values, ["value"]).first()
        if stats.n == 0:
            return cls(values, 0)
        iqr = stats.q75 - stats.q25
        return cls(
            values, stats.n, stats.min_value, stats.max_value, iqr, stats.std or 0.0
        )

    @property
    def span(self) -> float:
        return self.high - self.low

    @property
    def n_bins(self) -> int:
        """The larger of the Sturges and Freedman-Diaconis (capped at 2 * sqrt(n)) bin counts."""
        if self.span == 0:
            return min(self.n, 1)
        fd_width = 2 * self.quartile_range / self.n ** (1 / 3)
        fd_bins = self.span / fd_width if fd_width else math.inf
        return math.ceil(
            max(math.log2(self.n) + 1, min(fd_bins, 2 * math.sqrt(self.n)))
        )

    @property
    def bin_width(self) -> float:
        return self.span / self.n_bins if self.span else 1.0

    def histogram(self) -> DataFrame:
        """Count values in equal-width bins, including empty bins.

        A constant column gets a single bin of width 1 centred on its value.
        """
        start, end = (
            (self.low, self.high) if self.span else (self.low - 0.5, self.high + 0.5)
        )
        index, last_bin = F.col("bin"), self.n_bins - 1
        assigned_bin = F.least(
            bin_index(F.col("value"), self.bin_width, start), F.lit(last_bin)
        )
        binned = self.values.select(assigned_bin.alias("bin"), "value")
        all_bins = self.values.sparkSession.range(self.n_bins).toDF("bin")
        upper_edge = F.when(
            index < last_bin, start + (index + 1) * self.bin_width
        ).otherwise(end)
        return (
            union_by_name([binned, all_bins])
            .groupBy("bin")
            .agg(F.count("value").alias("n"))
            .select(
                index.cast("int").alias("bin"),
                (start + index * self.bin_width).alias("bin_low"),
                upper_edge.alias("bin_high"),
                "n",
            )
        )

    def density(self, n_points: int = DENSITY_POINTS) -> DataFrame:
        """Compute a Gaussian KDE with Scott's bandwidth. Returns no rows for zero variance.

        Each distinct value's kernel is evaluated on a fixed grid and summed before the shuffle.
        ``scaled_count`` is the density scaled to match the histogram counts.
        """
        bandwidth = self.std * max(self.n, 1) ** -0.2
        x = self.low + F.col("point") * (self.span / (n_points - 1))
        z = (x - F.col("value")) / bandwidth
        kernel_sum = F.sum(F.col("count") * F.exp(-z * z / 2))
        density = kernel_sum / (self.n * bandwidth * math.sqrt(2 * math.pi))
        return (
            self.values.filter(F.lit(bandwidth > 0))
            .groupBy("value")
            .count()
            .withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(n_points - 1))))
            .groupBy("point")
            .agg(
                x.alias("x"),
                density.alias("density"),
                (density * (self.n * self.bin_width)).alias("scaled_count"),
            )
        )


def with_fences(
    df: DataFrame, category: str, levels: Sequence[str], value: str
) -> DataFrame:
    """Filter to ``levels`` and add each level's position, quartiles and Tukey fences.

    Scans ``df`` twice. The broadcast table has one row per level.
    """
    df = df.filter(F.col(category).isin(*levels) & F.col(value).isNotNull())
    fence_margin = IQR_MULTIPLIER * (F.col("q75") - F.col("q25"))
    fences = exact_quantiles(df, [category], value).withColumns(
        {
            "position": ordinal_encode(F.col(category), levels),
            "fence_low": F.col("q25") - fence_margin,
            "fence_high": F.col("q75") + fence_margin,
        }
    )
    return df.join(F.broadcast(fences), category)


def box_summary(df: DataFrame, category: str, value: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts per level from ``with_fences`` output."""
    value_col = F.col(value).cast("double")
    low = F.col("fence_low")
    high = F.col("fence_high")
    return (
        df.groupBy(category, "position", *QUARTILES)
        .agg(
            F.count("*").alias("n"),
            F.least(F.min(F.when(value_col >= low, value_col)), "q25").alias(
                "whisker_low"
            ),
            F.greatest(F.max(F.when(value_col <= high, value_col)), "q75").alias(
                "whisker_high"
            ),
            F.count_if(~value_col.between(low, high)).alias("n_outliers"),
        )
        .select(
            category,
            "position",
            "n",
            *QUARTILES,
            "whisker_low",
            "whisker_high",
            "n_outliers",
        )
        .orderBy("position")
    )


def box_outliers(df: DataFrame, keep: Sequence[str], value: str) -> DataFrame:
    """Return ``with_fences`` rows strictly outside the fences, with the side and fence crossed."""
    low = F.col("fence_low")
    high = F.col("fence_high")
    is_low = F.col(value) < low
    return df.filter(~F.col(value).between(low, high)).select(
        *keep,
        value,
        F.when(is_low, "low").otherwise("high").alias("side"),
        F.when(is_low, low).otherwise(high).alias("fence"),
    )
