"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the table folder. All but the last
return the columns of ``documents``; extra input columns are dropped regardless of their names.
Texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.corpus import DOCUMENT_COLUMNS, limit_arrow_batch_size, read_table
from cohortlens.llm.language import fit_dictionaries, identify_languages
from cohortlens.llm.line_dedup import remove_duplicate_spans
from cohortlens.llm.near_duplicates import drop_near_duplicates
from cohortlens.llm.queries import packing_manifest
from cohortlens.llm.sanitisation import sanitise
from cohortlens.sinks.folder import OutputFolder

NON_TEXT_COLUMNS = [name for name in DOCUMENT_COLUMNS if name != "text"]


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with an unidentified language, no text or no letters.

    The language dictionaries are fitted on the labelled documents. Null labels are filled with the
    prediction. Duplicate rows and rows with a null id are classified like any other.
    """
    limit_arrow_batch_size(spark)
    predictions = identify_languages(
        docs, fit_dictionaries(docs), carry=DOCUMENT_COLUMNS
    )
    identified_docs = predictions.filter(~F.col("rejected")).withColumn(
        "lang", F.coalesce("lang", "lang_pred")
    )
    return identified_docs.select(*DOCUMENT_COLUMNS)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id per near-duplicate cluster and drop duplicate rows.

    Documents with a null id or no words are always kept.
    """
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen lines and passages, and drop documents left blank as a result.

    Null and empty texts are kept. Null ids sort last, and duplicate rows get the same result.
    """
    limit_arrow_batch_size(spark)
    cleaned = remove_duplicate_spans(docs, carry=NON_TEXT_COLUMNS)
    is_modified = F.size("removed") > 0
    return _recompute_char_counts(
        cleaned.filter(~is_modified | F.col("text").rlike(r"(?U)\S"))
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and the terms that reveal it. All rows are kept, and null texts remain null."""
    return _recompute_char_counts(sanitise(docs, carry=NON_TEXT_COLUMNS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row's tokens into sequences. A null or empty text yields only the end token."""
    limit_arrow_batch_size(spark)
    return packing_manifest(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", keep_one_of_near_duplicates),
    ("substring_dedup", remove_repeated_lines),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result to a new folder and reading it back."""
    out = OutputFolder.open(spark, out_dir, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(out.path(name))
        docs = spark.read.parquet(out.path(name))
    return docs


def _recompute_char_counts(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )
