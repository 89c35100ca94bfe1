"""Read and write web archives as seekable Zstandard bundles, indexed by record id.

Tasks write bundles directly to the archive folder through PyArrow file systems, using file names
unique to each task attempt. The index is a Parquet table committed by Spark, and only the bundles
it references belong to the archive. Orphaned files from failed or duplicate task attempts are
therefore never read.
"""

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cohortlens import files
from cohortlens.llm import warc_records
from cohortlens.llm.arrays import CHUNK_BYTES, iter_chunks
from cohortlens.llm.corpus import prepare_lookup_table, text_or_empty
from cohortlens.llm.seekable import FrameReader, FrameWriter
from cohortlens.runtime import materialise, repartition_full_width

INDEX, BUNDLES = "index", "bundles"
INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
FRAMES_PER_READ = 16


@dataclass(frozen=True)
class ArchiveLayout:
    """Size, compression and deduplication settings for an archive.

    ``frame_bytes`` is the target uncompressed frame size, and ``bundle_bytes`` the target
    compressed bundle size. Payloads of at least ``revisit_bytes`` are deduplicated.
    """

    frame_bytes: int = 256 << 10
    bundle_bytes: int = 1 << 30
    level: int = 3
    revisit_bytes: int = 1000


def write_archive(
    pages: DataFrame,
    folder: str,
    layout: ArchiveLayout = ArchiveLayout(),
    captured_at: datetime | None = None,
) -> DataFrame:
    """Archive each row's ``page_id``, ``url`` and ``html`` in ``folder``, and return the index.

    Identical payloads of at least ``layout.revisit_bytes`` are deduplicated: the page with the
    largest id becomes the response record, and the others become revisit records. Ties are broken
    by record id, and null ids sort lowest. Null HTML becomes an empty payload, and a payload larger
    than a frame gets its own frame. A null URL becomes ``about:blank``, and invalid URL characters
    are percent-encoded. Duplicate rows produce duplicate records. Other columns are ignored, and
    empty input produces an empty index.

    ``captured_at`` is the record timestamp and defaults to now. A folder can hold only one archive.
    """
    spark = pages.sparkSession
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_bundles, _bundle_folder(spark, folder), layout, date
    )
    records = _resolve_revisits(pages, layout.revisit_bytes)
    index = records.mapInArrow(write_partition, from_arrow_schema(INDEX_SCHEMA))
    index.write.parquet(files.join(folder, INDEX))
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index, which maps each record to its bundle, frame and offset within the frame."""
    return spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(
        files.join(folder, INDEX)
    )


def read_records(
    spark: SparkSession, folder: str, where: Column | None = None
) -> DataFrame:
    """Read records with ``RECORD_SCHEMA``, optionally filtered by the index predicate ``where``.

    Only frames containing matching records are read. A revisit has a null payload and the
    response's record id in ``refers_to``. A corrupt bundle raises an error.
    """
    index = read_index(spark, folder)
    filtered_index = index if where is None else index.where(where)
    locations = filtered_index.select("bundle", "frame", "offset", "length")
    locations = locations.withColumn(
        "stretch", F.floor(F.col("frame") / FRAMES_PER_READ)
    )
    sorted_locations = repartition_full_width(
        locations, "bundle", "stretch"
    ).sortWithinPartitions("bundle", "frame", "offset")
    read_partition = partial(_read_bundles, _bundle_folder(spark, folder))
    return sorted_locations.mapInArrow(read_partition, from_arrow_schema(RECORD_SCHEMA))


def describe_pages(records: DataFrame) -> DataFrame:
    """Return each record's page id, payload size, digest, type and, for revisits, original page."""
    payload_size = F.octet_length("payload").cast("long").alias("payload_bytes")
    metadata = materialise(
        records.select(
            "record_id",
            "record_type",
            "refers_to",
            "page_id",
            "payload_digest",
            payload_size,
        )
    )
    responses = metadata.where(F.col("refers_to").isNull())
    originals = responses.select(
        F.col("record_id").alias("refers_to"),
        F.col("page_id").alias("original"),
        "payload_bytes",
    )
    revisits = metadata.drop("payload_bytes").join(originals.distinct(), "refers_to")
    return responses.unionByName(revisits, allowMissingColumns=True).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("original").alias("refers_to"),
    )


def _resolve_revisits(pages: DataFrame, revisit_bytes: int) -> DataFrame:
    """Assign each page a ``record_id``, and set ``refers_to`` to the original's id for revisits."""
    records = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("binary"),
        text_or_empty("html").cast("binary").alias("payload"),
    ).withColumn("content", F.unhex(F.sha2("payload", 256)))
    record_hash = F.md5(F.to_json(F.struct("page_id", "url", "content")))
    # Format the hash as a name-based (version 3) UUID, setting the version and variant digits.
    urn = F.regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "urn:uuid:$1-$2-3$3-8$4-$5"
    )
    records = records.withColumn("record_id", urn)
    originals = (
        records.where(F.octet_length("payload") >= revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(F.struct("page_id", "record_id")).alias("last"),
            F.count("*").alias("n"),
        )
        .where(F.col("n") > 1)
        .select("content", F.col("last.record_id").alias("original"))
    )
    return records.join(prepare_lookup_table(originals), "content", "left").select(
        "record_id",
        "page_id",
        "url",
        "payload",
        F.nullif(F.col("original"), F.col("record_id")).alias("refers_to"),
    )


def _write_bundles(
    folder: str, layout: ArchiveLayout, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = _file_system(folder)
    pages = (
        page for chunk in iter_chunks(batches, "payload") for page in chunk.to_pylist()
    )

    def write_and_index_pages() -> Iterator[dict]:
        for first_page in pages:
            bundle_name = f"{uuid.uuid4().hex}.warc.zst"
            file_system.create_dir(root)
            with file_system.open_output_stream(
                f"{root}/{bundle_name}", compression=None
            ) as sink:
                writer = FrameWriter(sink, layout.frame_bytes, layout.level)
                writer.append(warc_records.build_warcinfo_record(bundle_name, date))
                for page in chain([first_page], pages):
                    record = warc_records.build_page_record(page, date)
                    frame_index, offset = writer.append(record)
                    entry = (
                        page["record_id"],
                        page["page_id"],
                        bundle_name,
                        frame_index,
                        offset,
                        len(record),
                    )
                    yield dict(zip(INDEX_SCHEMA.names, entry))
                    if sink.tell() >= layout.bundle_bytes:
                        break
                writer.finish()

    return _iter_record_batches(write_and_index_pages(), INDEX_SCHEMA)


def _read_bundles(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = _file_system(folder)
    locations = (location for batch in batches for location in batch.to_pylist())

    def iter_records() -> Iterator[dict]:
        for bundle_name, bundle_locations in groupby(locations, itemgetter("bundle")):
            with file_system.open_input_file(f"{root}/{bundle_name}") as source:
                reader = FrameReader(source)
                for frame_index, frame_locations in groupby(
                    bundle_locations, itemgetter("frame")
                ):
                    frame = reader.frame(frame_index)
                    for location in frame_locations:
                        record = frame[
                            location["offset"] : location["offset"] + location["length"]
                        ]
                        yield location | warc_records.parse_page(record)

    return _iter_record_batches(iter_records(), RECORD_SCHEMA)


def _iter_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield batches whose records have a total ``length`` of about ``CHUNK_BYTES``."""
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += row["length"]
        if batch_bytes >= CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, batch_bytes = [], 0
    if batch:
        yield pa.RecordBatch.from_pylist(batch, schema)


def _bundle_folder(spark: SparkSession, folder: str) -> str:
    return files.qualify_path(spark, files.join(folder, BUNDLES))


def _file_system(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    scheme = urlsplit(uri).scheme
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem(), uri.removeprefix("file:")
    return pyarrow.fs.FileSystem.from_uri(uri.replace("s3a:", "s3:", 1))
