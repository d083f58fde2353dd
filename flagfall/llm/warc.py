"""Write pages to WARC archives and read captures back through an index.

An archive is a directory. `records/` contains `.warc.gz` files with one gzip member per record, and
`index/` contains a two-level index of the records by URL key; see `capture_index`.
"""

import sys
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flagfall.llm import warc_records
from flagfall.llm.capture_index import search_index, write_index
from flagfall.llm.gzip_members import MemberReader, MemberWriter
from flagfall.llm.rows import join_decisions, utf8_bytes
from flagfall.llm.tasks import Batches, map_batches, repartition_for_compute
from flagfall.llm.texts import iter_text_slices
from flagfall.llm.urls import url_key
from flagfall.llm.warc_records import RESPONSE, Record
from flagfall.sources.filesystem import FileSystem
from flagfall.sources.scratch import materialize_to_parquet

_CAPTURE_SCHEMA = (
    "page_id bigint, url string, file string, offset bigint, length bigint"
)
_RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, refers_to bigint, refers_to_url string,"
    " payload_bytes bigint, payload_digest string, payload binary"
)

# Files are split into byte ranges of this size. One task reads a range's records in offset order.
_READ_SPAN_BYTES = 2**20
_OUTPUT_BYTES = 2**22


@dataclass(frozen=True)
class Archive:
    """A WARC archive on a file system accessible to both Spark and PyArrow."""

    folder: str

    def find(self, urls: DataFrame) -> DataFrame:
        """Look up captures by the `url_key` of each `url`; return each once, with its location."""
        key = url_key(F.col("url"))
        key_ranges = urls.select(key.alias("low"), key.alias("high"))
        return search_index(key_ranges, self.part(urls.sparkSession, "index"))

    def find_domains(self, domains: DataFrame) -> DataFrame:
        """Return the captures of each `domain` and its subdomains, once per matching domain."""
        host = F.substring_index(url_key(F.concat(F.lit("://"), "domain")), ")", 1)
        prefixes = F.array(F.concat(host, F.lit(")")), F.concat(host, F.lit(",")))
        bounds = domains.where("domain IS NOT NULL").select(
            F.explode(prefixes).alias("low")
        )
        high = F.concat("low", F.lit(chr(sys.maxunicode)))
        return search_index(
            bounds.withColumn("high", high), self.part(domains.sparkSession, "index")
        )

    def read(self, captures: DataFrame) -> DataFrame:
        """Fetch each capture's record with a byte-range read. A corrupt record fails the job.

        `payload_bytes` and `payload_digest` describe the full payload. A revisit record has a null
        `payload` and references the original response through `refers_to` and `refers_to_url`.
        """
        records_uri = self.part(captures.sparkSession, "records")
        schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

        def read_partition(batches: Batches) -> Batches:
            rows, n_bytes = [], 0
            with MemberReader(records_uri) as reader:
                for url, *location in (
                    r for b in batches for r in zip(*b.to_pydict().values())
                ):
                    content = reader.read(*location)
                    rows.append({"url": url, **_describe(Record.parse(content))})
                    n_bytes += len(content)
                    if n_bytes >= _OUTPUT_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, n_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

        locations = captures.select("url", "file", "offset", "length")
        locations = repartition_for_compute(
            locations, "file", F.floor(F.col("offset") / _READ_SPAN_BYTES)
        )
        return map_batches(
            locations.sortWithinPartitions("file", "offset"),
            read_partition,
            _RECORD_SCHEMA,
        )

    def part(self, spark: SparkSession, name: str) -> str:
        """Return a subdirectory's full URI, since executors would treat a bare path as local."""
        return FileSystem(spark).absolute(f"{self.folder}/{name}")


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    **index_options,
) -> Archive:
    """Write a record for each row of `page_id`, `url` and `html` to a new archive, and index it.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    ID is written as a response and the others as revisit records. Rows tied for that ID are all
    responses, and null IDs sort first. Null HTML becomes an empty payload, and a null URL is
    written as `about:blank`. Other columns are ignored. Pages are written by the tasks that scan
    them; only digests are aggregated.
    """
    spark = pages.sparkSession
    archive = Archive(folder)
    if FileSystem(spark).glob(f"{folder}/*"):
        raise FileExistsError(folder)
    records_uri = archive.part(spark, "records")
    index_uri = archive.part(spark, "index")
    date = (
        (captured_at or datetime.now()).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    schema = to_arrow_schema(StructType.fromDDL(_CAPTURE_SCHEMA))

    def write_page(writer: MemberWriter, page: dict) -> tuple:
        record = warc_records.build_page_record(date, **page)
        location = writer.append(
            record, preface=partial(warc_records.info_record, date)
        )
        return page["page_id"], page["url"], *location

    def write_partition(batches: Batches) -> Batches:
        with MemberWriter(records_uri, ".warc.gz") as writer:
            for batch in batches:
                for row_slice, _ in iter_text_slices(batch["payload"], _OUTPUT_BYTES):
                    captures = [
                        write_page(writer, page)
                        for page in batch[row_slice].to_pylist()
                    ]
                    yield pa.record_batch(list(zip(*captures)), schema=schema)

    captures = materialize_to_parquet(
        map_batches(
            _with_originals(pages, min_revisit_bytes), write_partition, _CAPTURE_SCHEMA
        )
    )
    write_index(
        captures.withColumn("key", url_key(F.col("url"))), index_uri, **index_options
    )
    return archive


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return `page_id`, `url`, `payload` and, for revisits, a reference to the `original` page."""
    pages = pages.select(
        F.col("page_id").cast("bigint"),
        F.make_valid_utf8("url").alias("url"),
        utf8_bytes("html").alias("payload"),
    ).withColumn("hash", F.unhex(F.sha2("payload", 256)))
    originals = (
        pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("hash")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("n_pages"),
        )
        .where("n_pages > 1")
    )
    is_revisit = ~F.col("page_id").eqNullSafe(F.col("original.page_id"))
    return join_decisions(pages, originals, "hash", "left").select(
        "page_id",
        "url",
        "payload",
        F.when(is_revisit, F.col("original")).alias("original"),
    )


def _describe(record: Record) -> dict:
    record_type = record.fields["warc-type"]
    digest = record.fields["warc-payload-digest"].removeprefix("sha1:")
    is_response = record_type == RESPONSE
    if is_response and warc_records.payload_digest(record.payload) != digest:
        raise ValueError(
            f"the payload of {record.fields['warc-record-id']} has another digest"
        )
    full_length = (
        len(record.payload)
        if is_response
        else int(record.http_fields["content-length"])
    )
    return {
        "page_id": record.number(warc_records.PAGE_ID),
        "record_type": record_type,
        "refers_to": record.number(warc_records.REFERS_TO_PAGE_ID),
        "refers_to_url": record.fields.get("warc-refers-to-target-uri"),
        "payload_bytes": full_length,
        "payload_digest": digest,
        "payload": record.payload if is_response else None,
    }
