import base64
import gzip
import hashlib
from pathlib import Path

import pyarrow as pa
import pytest

from flagfall.llm import capture_index
from flagfall.llm.gzip_members import MemberReader, MemberWriter
from flagfall.llm.urls import url_key
from flagfall.llm.warc import write_archive
from flagfall.llm.warc_records import Record, build_page_record
from tests.llm.corpora import (
    sort_rows,
    make_df,
    generate_text,
    with_conflicting_columns,
)

PAGE_SCHEMA = "page_id bigint, url string, html string"

# Synthetic pages, including a payload and a URL that attempt WARC record and header injection.
ROWS = [
    *((i, f"https://s{i % 7}.example.org/{i}", f"<p>{i % 90}</p>") for i in range(100)),
    *((100 + i, "http://hot.example.com/", f"é {i}") for i in range(60)),
    (200, None, None),
    (201, "", ""),
    (202, "http://a.b/x y\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n\r\n\x00"),
    (203, "http://example.org/long\u2028", generate_text(0, 900_000)),
    (None, "http://example.organic/", "<p>1</p>"),
    *[(204, "http://twice.net/", "twice")] * 2,
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    pages = with_conflicting_columns(
        make_df(spark, ROWS, PAGE_SCHEMA), "payload", "hash"
    )
    return write_archive(
        pages, str(tmp_path_factory.mktemp("warc")), block_lines=4, page_blocks=5
    )


def test_all_pages_round_trip_through_index(spark, archive, small_batches):
    expected = []
    for page_id, url, html in ROWS:
        payload = (html or "").encode()
        original_id = max(
            i for i, _, other in ROWS if (other or "") == (html or "") and i is not None
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_fields = (
            ("response", None, payload)
            if page_id == original_id
            else ("revisit", original_id, None)
        )
        expected.append((page_id, url, len(payload), digest, *record_fields))
    records = archive.read(archive.find(make_df(spark, ROWS, PAGE_SCHEMA)))
    columns = (
        "page_id url payload_bytes payload_digest record_type refers_to payload".split()
    )
    assert sort_rows(records.select(*columns)) == sort_rows(expected)


def test_detects_revisits_without_broadcast(spark, tmp_path, nothing_is_small):
    payloads = ["same", "alone", "same", None, ""]
    pages = make_df(
        spark,
        [(i, f"http://a.b/{i}", html) for i, html in enumerate(payloads)],
        PAGE_SCHEMA,
    )
    archive = write_archive(pages, str(tmp_path / "warc"))
    records = archive.read(archive.find(pages)).select("page_id", "refers_to")
    assert sort_rows(records) == [(0, 2), (1, None), (2, None), (3, 4), (4, None)]


def test_files_start_with_warcinfo_and_references_resolve(archive):
    contents = [
        gzip.decompress(path.read_bytes())
        for path in Path(archive.folder).glob("records/*")
    ]
    assert all(
        content.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        for content in contents
    )
    lines = b"".join(contents).split(b"\r\n")
    record_ids, referenced_ids = (
        {line.split()[1] for line in lines if line.startswith(header)}
        for header in (b"WARC-Record-ID: ", b"WARC-Refers-To: ")
    )
    assert referenced_ids and referenced_ids <= record_ids


def test_domain_lookup_matches_only_domain_and_subdomains(spark, archive, monkeypatch):
    monkeypatch.setattr(capture_index, "PAGES_AT_ONCE", 4)
    domains = make_df(spark, zip(["Example.org", "no.net", None]), "domain string")
    matches = archive.find_domains(domains)
    assert sorted(row.page_id for row in matches.collect()) == [*range(100), 203]


def test_point_lookup_reads_one_block(spark, archive):
    key, reads = "org,example,s3)/52", []
    directory = spark.read.parquet(f"{archive.folder}/index/directory")
    (index_page,) = (
        directory.filter(f"'{key}' BETWEEN first_key AND last_key")
        .toArrow()
        .to_pylist()
    )
    bounds = {"low": [None, key], "high": [None, key]}
    batch = pa.record_batch({"blocks": [index_page["blocks"], None], **bounds})

    class CountingReader(MemberReader):
        def read(self, *location):
            reads.append(location)
            return super().read(*location)

    with CountingReader(f"{archive.folder}/index/blocks") as reader:
        assert [
            matched_key
            for matched_key, _ in capture_index._matching_lines([batch], reader)
        ] == [key]
    assert len(reads) == 1


def test_url_key_canonicalizes_urls(spark):
    expected = {
        "HTTPS://user@WWW.Example.org:8080/A b?q=1#top": "org,example)/a%20b?q=1",
        "http://blog.example.org.": "org,example,blog)/",
        None: ")/",
    }
    urls = make_df(spark, zip(expected), "url string")
    assert dict(urls.select("url", url_key(urls.url)).collect()) == expected


def test_members_roll_over_to_new_files(tmp_path):
    folder = tmp_path / "with a space"
    with MemberWriter(str(folder), ".gz", file_bytes=50) as writer:
        locations = [writer.append(b"%d" % i) for i in range(9)]
    with MemberReader(f"file:{folder}") as reader:
        assert [reader.read(*location) for location in locations] == [
            b"%d" % i for i in range(9)
        ]
    assert len(list(folder.iterdir())) == 3


def test_rejects_truncated_record():
    with pytest.raises(ValueError, match="not a whole WARC record"):
        Record.parse(
            build_page_record("2026-01-01T00:00:00Z", 1, "http://a/", b"text", None)[
                :-1
            ]
        )


def test_empty_archive_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    archive = write_archive(make_df(spark, [], PAGE_SCHEMA), str(tmp_path))
    assert (
        archive.read(archive.find(make_df(spark, ROWS[:3], PAGE_SCHEMA))).collect()
        == []
    )
    with pytest.raises(FileExistsError):
        write_archive(make_df(spark, [], PAGE_SCHEMA), str(tmp_path))
