from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from cohortlens.llm import corpus
from tests.support import get_executed_plan, session_settings


def test_lookup_table_is_broadcast_only_within_row_limit(spark, monkeypatch):
    monkeypatch.setattr(corpus, "BROADCAST_ROWS", 10)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        joins = [
            spark.range(99).join(corpus.prepare_lookup_table(spark.range(n)), "id")
            for n in (10, 11)
        ]
        assert ["Broadcast" in get_executed_plan(join) for join in joins] == [
            True,
            False,
        ]


def test_preparing_lookup_table_does_not_break_classifier_prediction(spark):
    features = array_to_vector(F.array(F.col("id").cast("double"))).alias("features")
    corpus.prepare_lookup_table(spark.range(1))
    train_df = spark.range(4).select(features, (F.col("id") % 2).alias("label"))
    assert (
        len(
            RandomForestClassifier(numTrees=1)
            .fit(train_df)
            .transform(train_df)
            .collect()
        )
        == 4
    )
