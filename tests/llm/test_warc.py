import hashlib
import re

import pytest
import zstandard
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from cohortlens.llm import warc
from tests.llm.support import NO_BROADCAST, make_documents, random_text
from tests.support import sort_rows, session_settings, collect_sorted

SCHEMA = "page_id long, url string, html string"
LARGE, SMALL = "é" * 500, "x" * 999
PAGES = [
    *((n, f"http://example.org/{n}", random_text(n, 200)) for n in range(60)),
    *((n, "http://example.org/copy", LARGE) for n in (None, 60, 61, 62, 62)),
    (63, None, SMALL),
    (64, "http://example.org/a b\r\nWARC-Type: é", SMALL),
    (65, "", None),
    (66, "http://example.org/", ""),
    (67, "http://example.org/", "\r\n\r\nWARC/1.1\r\n\r\n\0"),
    (68, "http://example.org/", random_text(1, 200_000)),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("an archive")
    with session_settings(spark, NO_BROADCAST):
        layout = warc.ArchiveLayout(frame_bytes=6000, bundle_bytes=15_000)
        warc.write_archive(
            make_documents(spark, PAGES, SCHEMA), str(archive_dir), layout
        )
    return archive_dir


def test_page_metadata_round_trips(spark, archive):
    def expected_metadata(page_id, _, html):
        payload = (html or "").encode()
        type_and_ref = (
            ("revisit", 62) if html == LARGE and page_id != 62 else ("response", None)
        )
        return page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref

    metadata_df = warc.describe_pages(warc.read_records(spark, str(archive)))
    assert collect_sorted(metadata_df) == sort_rows(
        expected_metadata(*page) for page in PAGES
    )


def test_reads_individual_records_by_id(spark, archive):
    index_df = spark.read.parquet(str(archive / "index"))
    ids = [
        row.record_id for row in index_df.filter("page_id IN (7, 64, 65, 67)").collect()
    ]
    records_df = warc.read_records(spark, str(archive), F.col("record_id").isin(ids))
    assert sorted(records_df.select("page_id", "url", "payload").collect()) == [
        (7, "http://example.org/7", random_text(7, 200).encode()),
        (64, "http://example.org/a%20b%0D%0AWARC-Type:%20%C3%A9", SMALL.encode()),
        (65, "about:blank", b""),
        (67, "http://example.org/", PAGES[-2][2].encode()),
    ]
    assert index_df.filter("frame > 0 AND offset > 0").count() > 0


def test_bundles_are_standard_zstd_compressed_warc_files(archive):
    bundles = list(archive.glob("bundles/*.warc.zst"))
    record_types = []
    for bundle in bundles:
        assert bundle.read_bytes().endswith(bytes.fromhex("b1ea928f"))
        reader = zstandard.ZstdDecompressor().stream_reader(bundle.read_bytes())
        stream = reader.readall()
        while stream:
            header, rest = stream.split(b"\r\n\r\n", 1)
            assert header.startswith(b"WARC/1.1\r\n")
            record_types.append(re.search(rb"\nWARC-Type: (\w+)", header)[1])
            stream = rest[int(re.search(rb"\nContent-Length: (\d+)", header)[1]) + 4 :]
    assert len(bundles) > 3
    counts = [
        record_types.count(record_type)
        for record_type in (b"warcinfo", b"response", b"revisit")
    ]
    assert counts == [len(bundles), len(PAGES) - 3, 3]


def test_ignores_orphan_files_and_raises_on_truncated_bundle(spark, tmp_path):
    warc.write_archive(make_documents(spark, PAGES[:1], SCHEMA), str(tmp_path))
    (bundle,) = tmp_path.glob("bundles/*")
    # Simulate incomplete writes by truncating the bundles.
    (tmp_path / "bundles" / "lost.warc.zst").write_bytes(bundle.read_bytes()[:-5])
    assert warc.read_records(spark, str(tmp_path)).count() == 1
    bundle.write_bytes(bundle.read_bytes()[:-5])
    with pytest.raises(PythonException, match="no seek table"):
        warc.read_records(spark, str(tmp_path)).collect()


def test_empty_input(spark, tmp_path):
    assert (
        warc.write_archive(make_documents(spark, [], SCHEMA), str(tmp_path)).count()
        == 0
    )
    assert warc.describe_pages(warc.read_records(spark, str(tmp_path))).collect() == []
