"""Tests for the values and generated code size of the feature vector expression."""

import re

import numpy as np

from cohortlens.domain import Predictors
from cohortlens.operators.encoding import FeatureEncoder

JIT_HUGE_METHOD_LIMIT = 8000


def make_data_and_encoder(spark, n_numeric, cardinalities):
    numeric = {f"x{n}": f"nullif(id % {n + 3}, 0)" for n in range(n_numeric)}
    categorical = {
        f"c{n}": f"nullif(string(100 + id % {n}), '')" for n in cardinalities
    }
    columns = (f"{expr} AS {name}" for name, expr in (numeric | categorical).items())
    df = spark.range(120).selectExpr("id", *columns).repartition(2)
    return df, FeatureEncoder.fit(df, Predictors(tuple(numeric), tuple(categorical)))


def test_generated_code_stays_below_jit_method_size_limit(spark, capsys):
    df, encoder = make_data_and_encoder(spark, 8, [3, 4, 6, 15])
    df.localCheckpoint().select(encoder.scaled()).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < JIT_HUGE_METHOD_LIMIT


def test_one_hot_encodes_low_and_high_cardinality_columns(spark):
    df, encoder = make_data_and_encoder(spark, 0, [3, 40])
    actual = [row.features for row in sorted(df.select("id", encoder.raw()).collect())]
    expected = np.hstack([np.eye(n)[np.arange(120) % n, 1:] for n in (3, 40)])
    np.testing.assert_array_equal(actual, expected)
