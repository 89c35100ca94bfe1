"""Synthetic text generators and edge-case DataFrames for the corpus tests."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.runtime import create_local_df

TEXT_SCHEMA = "doc_id long, text string"
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "n node digest size shard slot group salt lanes fingerprint spans entities prose term carried "
    "row document removed pos col ids part start score rank verdict rejected kept component_id "
    "place lists list key payload content record_id original excerpt"
).split()


def make_documents(
    spark, rows: Iterable[Sequence], schema: str = TEXT_SCHEMA
) -> DataFrame:
    """Create a DataFrame from ``rows``, with extra columns to expose name collisions."""
    df = create_local_df(spark, rows, schema).coalesce(3)
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("clash")))


def words(
    seed: int, count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def random_text(seed: int, count: int) -> str:
    return " ".join(words(seed, count))


def collect_by_id(df: DataFrame) -> dict:
    return {row[0]: row for row in df.collect()}


def make_edge_case_texts() -> list[str]:
    """Generate random texts that exercise the boundary cases of a tokenizer's split pattern."""
    fragments = ["\r\n", *"  \n\t\xa0\u2003\u3000\x85\x1c\0\ufeff"]
    fragments += (
        "the 's 'LL ' 12 ½ ... é e\u0301 漢字 😀 Жук <|endoftext|> — aaaa".split()
    )
    rng = random.Random(0)
    return ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1500)]
