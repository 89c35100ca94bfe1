"""Tests that train/test splits are exactly sized, pseudorandom and determined by keys and seed."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from cohortlens.domain import Settings
from cohortlens.operators import splitting
from cohortlens.operators.splitting import class_quotas, split_column
from cohortlens.plans import features
from cohortlens.plans.features_sql import SPLIT_QUOTAS
from cohortlens.runtime import create_local_df
from tests.support import run_sql


def collect_test_split(df, *args, **kwargs) -> set[tuple]:
    split = split_column(df, ["id"], *args, **kwargs)
    return set(map(tuple, df.filter(split == "test").collect()))


@pytest.fixture(scope="module")
def population(spark):
    label = F.when(F.col("id") < 7000, 0).when(F.col("id") < 9990, 1).otherwise(2)
    return spark.range(10_001).withColumn("label", label)


@pytest.mark.parametrize(
    "sizes, quotas",
    [
        ({0: 10_156, 1: 7_052, 2: 12_361, 3: 3_024}, [2_539, 1_763, 3_091, 756]),
        ({0: 17_208, 1: 15_385}, [4_302, 3_847]),
        ({0: 2, 1: 2}, [1, 0]),
        ({0: 4 * 10**12, 1: 8 * 10**12 + 1}, [10**12, 2 * 10**12 + 1]),
        ({0: 2, 2: 2}, [None, None]),
        ({0: 2, 1: 1}, [None, None]),
        ({0: 9}, [None]),
    ],
)
def test_class_quotas_use_largest_remainder_method(spark, sizes, quotas):
    rows = [("y", label, n) for label, n in sizes.items()]
    counts_df = create_local_df(spark, rows, "target string, label int, n_rows bigint")
    assert [
        row.n_test for row in class_quotas(counts_df).orderBy("label").collect()
    ] == quotas


def test_stratified_split_meets_quotas_and_samples_ids_uniformly(population):
    test_rows = collect_test_split(population, "label")
    assert Counter(label for _, label in test_rows) == {0: 1750, 1: 748, 2: 3}
    block_counts = Counter(row_id // 1000 for row_id, _ in test_rows)
    assert all(200 < block_counts[block] < 300 for block in range(10))


def test_split_depends_on_seed_but_not_row_order_or_partitioning(population):
    shuffled_df = population.repartition(5).sortWithinPartitions(F.desc("id"))
    test_rows = collect_test_split(population, "label")
    assert collect_test_split(shuffled_df, "label") == test_rows
    assert collect_test_split(population, "label", Settings(seed=7)) != test_rows


def test_split_is_unchanged_with_fewer_buckets(population, monkeypatch):
    test_rows = collect_test_split(population, "label")
    monkeypatch.setattr(splitting, "BUCKET_BITS", 2)
    assert collect_test_split(population, "label") == test_rows


def test_non_contiguous_labels_fall_back_to_unstratified_split(population):
    assert (
        len(
            collect_test_split(
                population.withColumn("label", F.col("label") * 2), "label"
            )
        )
        == 2501
    )


def test_custom_test_fraction_rounds_up_without_floating_point_error(population):
    assert (
        len(
            collect_test_split(
                population.filter("id < 100"), settings=Settings(test_share=0.07)
            )
        )
        == 7
    )


def test_enrolment_splits_meet_their_quotas(spark, small_data):
    rows = features.stratified_split(spark, small_data).collect()
    actual = Counter(
        ("target_bin", row.target_bin) for row in rows if row.split_bin == "test"
    )
    actual += Counter(
        ("target_ord", row.target_ord) for row in rows if row.split_ord == "test"
    )
    quotas = run_sql(small_data, f"SELECT * FROM ({SPLIT_QUOTAS}) WHERE target <> 'y'")
    assert actual == {(row["target"], row["label"]): row["n_test"] for row in quotas}


def test_holdout_splits_only_the_scored_enrolments(spark, odd_data):
    rows = features.holdout_split(spark, odd_data).collect()
    assert Counter(row.split for row in rows) == {"train": 3, "test": 2}
