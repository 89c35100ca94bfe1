"""Hash-based deduplication of lines, paragraphs and passages across a corpus."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.arrays import run_start_mask, iter_chunks
from cohortlens.llm.corpus import sanitize_utf8
from cohortlens.llm.spans import replace_spans
from cohortlens.llm.units import extract_units

# Number of line feeds that separate two units.
LINES, PARAGRAPHS = 1, 2
MIN_WORDS = 5
MIN_CHARS = 20
# Maximum number of times a short line can occur in the corpus and still count as coincidental.
MAX_CHANCE_OCCURRENCES = 2
MAX_RANK = 2**63 - 1
DOCUMENT_KEY = ["rank", "version"]
UNIT_SCHEMA = (
    "rank long, version int, digest long, words int, start int, end int, head int, tail int, "
    "beaten boolean"
)


def remove_duplicate_spans(
    documents: DataFrame,
    unit: int = LINES,
    min_words: int = MIN_WORDS,
    rank: str | Column = "doc_id",
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``carry`` columns, deduplicated ``text`` and ``removed`` spans.

    Units are compared by 64-bit digest, ignoring case and whitespace. Only the first occurrence in
    the corpus is kept, ordered by integer ``rank`` and then by position in the document. Duplicate
    passages of 30 or more words are removed regardless of line boundaries, except for up to 18
    words at either end. Those of 16 to 29 words may also be removed. Span ``start`` and ``end`` are
    code point offsets into the original text.

    Short lines such as "Yes." can match by chance, so a contiguous run of duplicates is kept if it
    has fewer than ``min_words`` words and fewer than ``MIN_CHARS`` code points, and none of its
    units occurs more than ``MAX_CHANCE_OCCURRENCES`` times in the corpus. Set ``min_words=0`` to
    disable this exemption.

    Null and empty texts are unchanged, and long texts are not truncated. Null ranks sort last, and
    ties are broken by a hash of id and text. Rows with the same id, rank and text count as one
    document and each receives its result. Other columns are ignored, and empty input yields empty
    output.
    """
    keyed_documents = documents.select(
        F.coalesce(rank, F.lit(MAX_RANK)).cast("long").alias("rank"),
        F.hash("doc_id", "text").alias("version"),
        F.struct(*carry).alias("carried"),
        "text",
    )
    texts = keyed_documents.select(*DOCUMENT_KEY, sanitize_utf8().alias("text"))
    units = texts.mapInArrow(partial(_extract_unit_batches, unit), UNIT_SCHEMA)
    duplicate_spans = _merge_duplicate_spans(_find_duplicate_units(units), min_words)
    deduped_text = replace_spans(F.col("text"), F.col("removed"), lambda *_: F.lit(""))
    return keyed_documents.join(duplicate_spans, DOCUMENT_KEY, "left").select(
        "carried.*",
        deduped_text.alias("text"),
        F.coalesce("removed", F.array()).alias("removed"),
    )


def _extract_unit_batches(
    line_breaks: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the distinct unit occurrences in each batch.

    ``beaten`` flags units with over ``MAX_CHANCE_OCCURRENCES`` earlier occurrences in the batch.
    """
    for batch in batches:
        unit_batches = []
        for chunk in iter_chunks([batch], "text"):
            unit_columns = extract_units(chunk["text"], line_breaks)
            doc_keys = chunk.select(DOCUMENT_KEY).take(unit_columns.pop("row"))
            unit_batches.append(
                pa.record_batch(
                    {name: doc_keys[name] for name in DOCUMENT_KEY} | unit_columns
                )
            )
        sort_keys = ["digest", *DOCUMENT_KEY, "start"]
        units = pa.concat_batches(unit_batches).sort_by(
            [(name, "ascending") for name in sort_keys]
        )
        is_new_digest, *new_location_masks = (
            run_start_mask(units[name].to_numpy()) for name in sort_keys
        )
        distinct_mask = np.logical_or.reduce([is_new_digest, *new_location_masks])
        indices = np.arange(distinct_mask.sum())
        prior_counts = indices - np.maximum.accumulate(
            np.where(is_new_digest[distinct_mask], indices, 0)
        )
        yield units.filter(distinct_mask).append_column(
            "beaten", pa.array(prior_counts > MAX_CHANCE_OCCURRENCES)
        )


def _find_duplicate_units(units: DataFrame) -> DataFrame:
    """Return all but the first occurrence of each digest, flagging frequent digests as ``common``.

    Only the first few occurrences per batch are ranked globally, so a line found in most documents
    does not become a hot key. Known duplicates (``beaten``) are salted by document to avoid skew.
    """
    digest_window = Window.partitionBy("digest", "salt")
    return (
        units.withColumn("salt", F.when(F.col("beaten"), F.col("version")))
        .withColumn(
            "place", F.dense_rank().over(digest_window.orderBy(*DOCUMENT_KEY, "start"))
        )
        .filter(F.col("beaten") | (F.col("place") > 1))
        .withColumn(
            "common",
            F.col("beaten")
            | (F.max("place").over(digest_window) > MAX_CHANCE_OCCURRENCES),
        )
    )


def _merge_duplicate_spans(duplicates: DataFrame, min_words: int) -> DataFrame:
    """Merge each document's adjacent or overlapping duplicates into sorted ``removed`` spans.

    A duplicate row emits its units once per batch, so only units that extend a span count towards
    its word total.
    """
    doc_window = Window.partitionBy(DOCUMENT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    meets_min_length = (F.col("words") >= min_words) | (
        F.col("end") - F.col("start") >= MIN_CHARS
    )
    return (
        duplicates.withColumn("reach", F.coalesce(prev_max_end, F.lit(0)))
        .withColumn("run", F.count_if(F.col("start") > F.col("reach")).over(doc_window))
        .groupBy(*DOCUMENT_KEY, "run")
        .agg(
            F.min(F.col("start") + F.col("head")).alias("start"),
            F.max(F.col("end") - F.col("tail")).alias("end"),
            F.sum(F.when(F.col("end") > F.col("reach"), F.col("words"))).alias("words"),
            F.bool_or("common").alias("common"),
        )
        .filter(meets_min_length | F.col("common"))
        .groupBy(DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed"))
    )
