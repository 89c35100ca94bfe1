"""Exact-size train/test splits that are independent of row order and partitioning.

Each row gets a seeded hash of its key, and the lowest hashes in each class form the test set.
This needs no full sort or shuffle. Counts per hash bucket locate the bucket where a class reaches
its quota, only that bucket is ranked, and the resulting cutoff is inlined as a literal.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from cohortlens.domain import DEFAULTS, Settings
from cohortlens.functions.numeric import to_decimal
from cohortlens.operators.ranking import with_ranks
from cohortlens.runtime import materialise

TRAIN, TEST = "train", "test"

# The ranked bucket holds about 1/65,536 of a class, and a class has at most 65,536 bucket counts.
BUCKET_BITS = 16


def class_quotas(
    class_sizes: DataFrame, test_share: float = DEFAULTS.test_share
) -> DataFrame:
    """Allocate each ``target``'s test rows to its classes using the largest remainder method.

    ``class_sizes`` has ``target``, ``label`` and ``n_rows``. Stratification requires multiple
    classes and at least two rows for every label from 0 to the largest; otherwise
    ``stratified`` is false and ``n_test`` is null.
    """
    if not 0 < test_share < 1:
        raise ValueError(f"test_share must lie between 0 and 1, not {test_share}")
    share = Fraction(test_share).limit_denominator()
    target_window = Window.partitionBy("target")
    n_classes = F.count("*").over(target_window)
    total = F.col("total")
    numerator = to_decimal(F.col("n_rows")) * to_decimal(F.col("total_test"))
    n_unallocated = F.col("total_test") - F.sum("whole").over(target_window)
    rank = F.row_number().over(target_window.orderBy(F.desc("remainder"), "label"))
    return (
        class_sizes.withColumns(
            {
                "total": F.sum("n_rows").over(target_window),
                "stratified": (n_classes > 1)
                & (F.max("label").over(target_window) == n_classes - 1)
                & (F.min("n_rows").over(target_window) >= 2),
            }
        )
        .withColumn(
            "total_test",
            _integer_divide(
                to_decimal(total) * share.numerator + share.denominator - 1,
                share.denominator,
            ),
        )
        .withColumns(
            {"whole": _integer_divide(numerator, total), "remainder": numerator % total}
        )
        .select(
            *class_sizes.columns,
            "stratified",
            "total_test",
            F.when(
                F.col("stratified"),
                F.col("whole") + (rank <= n_unallocated).cast("int"),
            ).alias("n_test"),
        )
    )


def split_column(
    rows: DataFrame,
    key: Sequence[str],
    stratify: str | None = None,
    settings: Settings = DEFAULTS,
) -> Column:
    """Build an expression assigning each row to 'train' or 'test'. ``key`` must be unique.

    ``stratify`` names a column of class labels whose proportions are preserved where possible.
    Scans ``rows`` twice.
    """
    target = F.lit(stratify or "")
    key_hash = F.xxhash64(F.lit(settings.seed), target, *key)
    sort_key = F.struct(key_hash.alias("_draw"), *key)
    bucket = F.shiftright(key_hash, 64 - BUCKET_BITS).alias("bucket")
    label = F.col(stratify) if stratify else F.lit(0)

    counts = materialise(
        rows.groupBy(target.alias("target"), label.alias("label"), bucket).count()
    )
    class_sizes = counts.groupBy("target", "label").agg(F.sum("count").alias("n_rows"))
    quota_rows = class_quotas(class_sizes, settings.test_share).collect()
    if not quota_rows:
        return F.lit(TRAIN)
    if quota_rows[0].stratified:
        quotas = {row.label: row.n_test for row in quota_rows}
    else:
        label = F.lit(0)
        quotas = {0: quota_rows[0].total_test}
        pooled = counts.groupBy("target", label.alias("label"), "bucket")
        counts = pooled.agg(F.sum("count").alias("count"))

    hashed_df = rows.select(label.alias("label"), bucket, sort_key.alias("lot"))
    sort_key_type = hashed_df.schema["lot"].dataType.simpleString()
    is_test = F.lit(False)
    for cutoff in _find_test_cutoffs(hashed_df, counts, quotas):
        cutoff_key = F.struct(*map(F.lit, cutoff.lot)).cast(sort_key_type)
        is_test |= label.isin(cutoff.label) & (sort_key <= cutoff_key)
    return F.when(is_test, TEST).otherwise(TRAIN)


def assign_folds(rows: DataFrame, group_col: str, n_folds: int, seed: int) -> DataFrame:
    """Assign each distinct ``group_col`` value a ``fold``, round-robin in seeded hash order.

    Fold sizes differ by at most one group. Returns no rows if there are fewer groups than folds.
    """
    sort_key = F.struct(
        F.xxhash64(F.lit(seed), group_col).alias("draw"), group_col
    ).alias("lot")
    hashed_df = (
        rows.select(sort_key)
        .distinct()
        .withColumns({"deck": F.lit(group_col), "n": F.lit(1)})
    )
    return (
        with_ranks(hashed_df, ["deck"], "lot")
        .filter(F.col("total") >= n_folds)
        .select(
            f"lot.{group_col}", (F.col("below") % n_folds).cast("int").alias("fold")
        )
    )


def _find_test_cutoffs(
    hashed_df: DataFrame, counts: DataFrame, quotas: dict[int, int]
) -> list[Row]:
    """Return the sort key of the last test row for each label with a non-zero quota."""
    quota = F.coalesce(
        *(F.when(F.col("label") == label, n) for label, n in quotas.items())
    )
    cumulative_window = Window.partitionBy("target", "label").orderBy("bucket")
    rank_window = Window.partitionBy("label", "bucket").orderBy("lot")
    n_preceding = F.sum("count").over(cumulative_window) - F.col("count")
    cutoff_buckets = counts.withColumn("needed", quota - n_preceding).filter(
        F.col("needed").between(1, F.col("count"))
    )
    return (
        hashed_df.join(F.broadcast(cutoff_buckets), ["label", "bucket"])
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") == F.col("needed"))
        .select("label", "lot")
        .collect()
    )


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
