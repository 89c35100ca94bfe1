"""Jobs that apply each corpus operator to a whole table, given a session and a table folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import bpe, fingerprints, language, line_dedup, packing, warc
from cohortlens.llm.corpus import (
    limit_arrow_batch_size,
    read_table,
    text_or_empty,
    resolve_tokenizer_path,
)
from cohortlens.llm.near_duplicates import near_duplicate_classes
from cohortlens.llm.neighbours import nearest_neighbours
from cohortlens.llm.personal_data import KINDS
from cohortlens.llm.sharding import assign_shards
from cohortlens.sinks.folder import OutputFolder

NUM_SHARDS = 40
ROW_OVERHEAD_BYTES = 16
NUM_NEIGHBOURS = 20
QUERY_EVERY = 20
HOLD_OUT_EVERY = 5
PACKING_TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def paragraph_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an order-independent fingerprint of each document's paragraphs."""
    return fingerprints.document_fingerprints(read_table(spark, folder, "documents"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to shards of near-equal byte size, keeping identical texts together."""
    text_bytes = text_or_empty().cast("binary")
    assigned = assign_shards(
        read_table(spark, folder, "documents"),
        NUM_SHARDS,
        group=F.unhex(F.sha2(text_bytes, 256)),
        size=F.octet_length(text_bytes).cast("long") + ROW_OVERHEAD_BYTES,
        carry=["doc_id", F.crc32(text_bytes).alias("text_crc32")],
    )
    # Size-balanced sharding does not guarantee stable assignments when a shard is added.
    return assigned.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to keep."""
    return near_duplicate_classes(read_table(spark, folder, "documents"))


def archived_pages(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages to a WARC archive, read it back and describe each page's record."""
    archive_dir = OutputFolder.open(spark, out_dir, "archived_pages").root
    warc.write_archive(read_table(spark, folder, "pages"), archive_dir)
    return warc.describe_pages(warc.read_records(spark, archive_dir))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate lines and passages, keeping first occurrences, and list the removed spans."""
    deduplicated = line_dedup.remove_duplicate_spans(
        read_table(spark, folder, "documents")
    )
    removed_chars = F.aggregate(
        "removed", F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return deduplicated.select(
        "doc_id",
        F.size("removed").cast("long").alias("n_removed"),
        removed_chars.cast("long").alias("removed_chars"),
        "removed",
        "text",
    )


def packed_sequences(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the documents into training sequences and return each piece's location."""
    return packing_manifest(read_table(spark, folder, "documents"), tokenizer_dir)


def packing_manifest(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the pieces from ``packing.pack_documents`` with token ids replaced by a checksum."""
    pieces = packing.pack_documents(
        documents, resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours of every 20th embedding, searching all embeddings."""
    vectors = read_table(spark, folder, "embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_EVERY == 0)
    return nearest_neighbours(vectors, queries, NUM_NEIGHBOURS)


def token_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning hashes of the token ids and the decoded text."""
    limit_arrow_batch_size(spark)
    ranks = bpe.read_ranks(resolve_tokenizer_path(MULTILINGUAL_RANKS, tokenizer_dir))
    encoded = bpe.encode(read_table(spark, folder, "documents"), ranks)
    return bpe.decode(encoded, ranks, carry=["doc_id", "ids"]).select(
        "doc_id",
        bpe.token_count("ids").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Fit language dictionaries on 80% of the documents and predict every document's language."""
    documents = read_table(spark, folder, "documents")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % HOLD_OUT_EVERY
    dictionaries = language.fit_dictionaries(documents.filter(fold != 0))
    held_out = F.coalesce(fold == 0, F.lit(True)).alias("held_out")
    return language.identify_languages(
        documents, dictionaries, carry=["doc_id", held_out]
    )


JOBS = (
    paragraph_fingerprints,
    balanced_shards,
    near_duplicates,
    archived_pages,
    deduplicated_lines,
    packed_sequences,
    similar_embeddings,
    token_round_trip,
    predicted_languages,
)
