"""Read and write a small nested JSON document as a DataFrame with one row per leaf."""

import json
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import files

Key = str | Column


def to_leaves(
    df: DataFrame,
    parent_keys: Sequence[Key],
    fields: Iterable[tuple[Key, str | Column]],
) -> DataFrame:
    """Explode each row into one JSON leaf per entry in ``fields``, nested under ``parent_keys``.

    Each entry pairs a key (a literal or a column expression) with a scalar value column.
    """
    leaf_structs = (
        F.struct(
            F.array(
                *(F.lit(part).cast("string") for part in (*parent_keys, key))
            ).alias("keys"),
            (F.col(value) if isinstance(value, str) else value)
            .cast("variant")
            .alias("value"),
        )
        for key, value in fields
    )
    return df.select(F.inline(F.array(*leaf_structs)))


def write_document(
    path: str, leaves_df: DataFrame, sections: Sequence[Sequence[str]] = ()
) -> None:
    """Nest ``leaves_df`` by key path and write it as a single UTF-8 JSON file, preserving nulls.

    ``sections`` are included even when empty. Collecting to the driver is safe because the number
    of leaves depends on the features and models, not on the input row count.
    """
    document: dict = {}

    def ensure_section(keys: Sequence[str]) -> dict:
        return reduce(lambda node, key: node.setdefault(key, {}), keys, document)

    for keys in sections:
        ensure_section(keys)
    for keys, value in leaves_df.select("keys", F.to_json("value")).collect():
        ensure_section(keys[:-1])[keys[-1]] = json.loads(value or "null")
    text = json.dumps(
        document, indent=2, ensure_ascii=False, allow_nan=False, sort_keys=True
    )
    files.write_text(leaves_df.sparkSession, path, text + "\n")


def read_document(spark: SparkSession, path: str, depth: int) -> DataFrame:
    """Flatten a JSON file up to ``depth`` levels into ``path`` and ``number`` or ``label``."""
    value = F.col("value")
    nodes_df = spark.read.text(path, wholetext=True).select(
        F.lit(None).cast("string").alias("path"), F.parse_json(value).alias("value")
    )
    fields = value.try_cast("map<string, variant>")
    for _ in range(depth):
        nodes_df = (
            nodes_df.select("*", F.explode_outer(fields).alias("key", "child"))
            .filter(F.isnotnull("key") | fields.isNull())
            .select(
                F.concat_ws("/", "path", "key").alias("path"),
                F.when(F.isnull("key"), value).otherwise(F.col("child")).alias("value"),
            )
        )
    is_string = F.schema_of_variant(value) == "STRING"
    return nodes_df.select(
        "path",
        F.when(~is_string, value.cast("double")).alias("number"),
        F.when(is_string, value.cast("string")).alias("label"),
    )
