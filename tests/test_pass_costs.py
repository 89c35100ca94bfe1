"""Tests for the per-pass overhead of iterative models, such as serialisation and scheduling."""

import time
from concurrent.futures import ThreadPoolExecutor
from threading import Barrier
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark import cloudpickle

from cohortlens.domain import Settings
from cohortlens.models.binned import ensembles, histograms
from cohortlens.models.binned.rows import BinnedRows, Binning
from cohortlens.models.binned.tree import Tree
from cohortlens.models.segments import Segmentation


def test_tree_class_pickle_count_is_independent_of_boosting_stages(spark, monkeypatch):
    codes = np.arange(16, dtype=np.uint8)[None]
    blocks = spark.sparkContext.parallelize([(0, codes, np.arange(16.0) ** 2)], 1)
    train = BinnedRows(Binning([np.arange(15.0)], []), blocks)
    pickle_calls = []
    original_reducer = cloudpickle.Pickler.reducer_override

    def spy_reducer(pickler, obj):
        pickle_calls.append(obj is Tree)
        return original_reducer(pickler, obj)

    def count_tree_pickles(n_stages):
        pickle_calls.clear()
        ensembles.fit_boosted_trees(train, 0, Settings(boosting_stages=n_stages))
        return sum(pickle_calls)

    monkeypatch.setattr(cloudpickle.Pickler, "reducer_override", spy_reducer)
    assert count_tree_pickles(3) == count_tree_pickles(1) > 0


@pytest.mark.parametrize("n_tasks, at_a_time", [(4, 4), (12, 2), (50, 2)])
def test_concurrent_passes_saturate_cores_with_bounded_queueing(n_tasks, at_a_time):
    barrier = Barrier(at_a_time, timeout=30)
    running = []

    def fake_collect():
        running.append(1)
        barrier.wait()
        n_running = len(running)
        time.sleep(0.05)
        running.pop()
        return n_running

    fake_rdd = SimpleNamespace(
        context=SimpleNamespace(defaultParallelism=12), collect=fake_collect
    )
    with ThreadPoolExecutor(12) as pool:
        running_counts = pool.map(
            histograms.collect_in_turn, [fake_rdd] * 12, [n_tasks] * 12
        )
    assert max(running_counts) == at_a_time


def test_best_split_breaks_ties_by_feature_order_regardless_of_bin_count():
    layout = histograms.TargetSums(Binning([np.arange(3.0), np.arange(1.0)], [1]), 1)
    histogram = layout.empty()
    codes = np.array([[0, 3], [0, 1], [0, 1]], np.uint8)
    layout.add(histogram, codes, np.ones(2, int), np.array([1 + 2j, 1 + 6j]))
    splits = layout.best_splits(histogram, 1)
    assert [field.ravel().tolist() for field in splits] == [[8], [0], [0], [4, 2, 6]]


def test_segment_assignment_is_batched_and_prefers_first_centroid_on_ties(spark):
    df = spark.range(0, 3, 1, 4).selectExpr("array(3d * id, 4d * id) AS features")
    assigned_df = Segmentation([np.zeros(2), np.array([6.0, 8.0])]).assign(df)
    assert [row[1:] for row in assigned_df.collect()] == [(0, 0), (0, 5), (1, 0)]
    plan = assigned_df._jdf.queryExecution().executedPlan().toString()
    assert "lambdafunction" not in plan and plan.count("to_centres(") == 1
