"""A two-level index of web archive captures.

The lower level has one line per capture, `key {json}`, sorted by key and compressed in blocks. The
upper level is a sparse directory with the first and last key of each block. A lookup binary-searches
the directory for matching blocks, reads only their byte ranges, and binary-searches their lines.

The directory is stored in pages of consecutive blocks. Tasks receive only the pages they search,
and only the page key bounds are broadcast: by default, one pair per half a million captures.
"""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flagfall.llm.gzip_members import MemberReader, MemberWriter
from flagfall.llm.tasks import Batches, make_arrow_udf, map_batches
from flagfall.sources.filesystem import FileSystem

BLOCK_LINES = 512
PAGE_BLOCKS = 1024

# Maximum number of page bounds per broadcast. Larger directories are searched in chunks.
PAGES_AT_ONCE = 100_000

_KEY_BOUNDS_SCHEMA = "first_key string, last_key string"
_BLOCKS_TYPE = (
    f"array<struct<{_KEY_BOUNDS_SCHEMA}, file string, offset bigint, length bigint>>"
)
_DIRECTORY_SCHEMA = f"page string, {_KEY_BOUNDS_SCHEMA}, blocks {_BLOCKS_TYPE}"


def write_index(
    captures_df: DataFrame,
    folder: str,
    block_lines: int = BLOCK_LINES,
    page_blocks: int = PAGE_BLOCKS,
) -> None:
    """Write an index on `key` to a new folder. Keys must be strings without whitespace.

    Rows are range-partitioned and sorted on the full line, so a hot key spans multiple tasks.
    """
    page_schema = to_arrow_schema(StructType.fromDDL(_DIRECTORY_SCHEMA))

    def write_blocks(batches: Batches, writer: MemberWriter) -> Iterator[tuple]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for block in _batched(rows, block_lines):
            content = "".join(f"{key} {fields}\n" for key, fields in block).encode()
            yield block[0][0], block[-1][0], *writer.append(content)

    def write_pages(batches: Batches) -> Batches:
        with MemberWriter(f"{folder}/blocks", ".cdxj.gz") as writer:
            for blocks in _batched(write_blocks(batches, writer), page_blocks):
                (first_key, _, file, offset, _), (_, last_key, *_) = (
                    blocks[0],
                    blocks[-1],
                )
                page = [f"{file}@{offset}"], [first_key], [last_key], [blocks]
                yield pa.record_batch(list(page), schema=page_schema)

    fields_df = captures_df.drop("key")
    lines_df = captures_df.select(
        "key", F.to_json(F.struct(*fields_df.columns)).alias("fields")
    )
    sorted_df = lines_df.repartitionByRange("key", "fields").sortWithinPartitions(
        "key", "fields"
    )
    FileSystem(captures_df.sparkSession).write_text(
        f"{folder}/fields.json", fields_df.schema.json()
    )
    map_batches(sorted_df, write_pages, _DIRECTORY_SCHEMA).write.parquet(
        f"{folder}/directory"
    )


def search_index(ranges_df: DataFrame, folder: str) -> DataFrame:
    """Return indexed rows with a key in [`low`, `high`], once per distinct matching range.

    Ranges with a null bound match no rows.
    """
    spark = ranges_df.sparkSession
    directory_df = spark.read.schema(_DIRECTORY_SCHEMA).parquet(f"{folder}/directory")
    requests_df = _join_overlapping_pages(
        ranges_df.select("low", "high").dropna().distinct(), directory_df
    )

    def search_partition(batches: Batches) -> Batches:
        with MemberReader(f"{folder}/blocks") as reader:
            for matches in _batched(_matching_lines(batches, reader), 8 * BLOCK_LINES):
                yield pa.record_batch(list(zip(*matches)), names=["key", "fields"])

    # Page rows have null bounds and sort first, so each page's requests can be streamed after it.
    lookup_df = directory_df.select("page", "blocks").unionByName(
        requests_df, allowMissingColumns=True
    )
    lookup_df = lookup_df.repartition("page").sortWithinPartitions("page", "low")
    schema = StructType.fromJson(
        json.loads(FileSystem(spark).read_text(f"{folder}/fields.json"))
    )
    matches_df = map_batches(lookup_df, search_partition, "key string, fields string")
    return matches_df.select("key", F.inline(F.array(F.from_json("fields", schema))))


def _join_overlapping_pages(ranges_df: DataFrame, directory_df: DataFrame) -> DataFrame:
    """Return one row per overlapping (key range, page) pair."""
    spark = directory_df.sparkSession
    requests_df = None
    n_chunks = directory_df.count() // PAGES_AT_ONCE + 1
    for chunk in range(n_chunks):
        pages = directory_df.where(
            F.pmod(F.xxhash64("page"), F.lit(n_chunks)) == chunk
        ).drop("blocks")
        pages = pages.toArrow().sort_by(
            [("first_key", "ascending"), ("last_key", "ascending")]
        )

        def find_pages(
            lows, highs, pages_bc=spark.sparkContext.broadcast(pages.to_pydict())
        ):
            page_ids, first_keys, last_keys = pages_bc.value.values()
            bounds = zip(lows.to_pylist(), highs.to_pylist())
            matches = [
                page_ids[_find_overlapping_slice(first_keys, last_keys, *pair)]
                for pair in bounds
            ]
            yield pa.array(matches, pa.list_(pa.string()))

        page_ids_col = make_arrow_udf(spark, find_pages, "array<string>")("low", "high")
        joined_df = ranges_df.withColumn("page", page_ids_col).withColumn(
            "page", F.explode("page")
        )
        requests_df = joined_df if requests_df is None else requests_df.union(joined_df)
    return requests_df


def _matching_lines(
    batches: Batches, reader: MemberReader
) -> Iterator[tuple[str, str]]:
    @lru_cache(maxsize=8)
    def read_block(*location) -> tuple[tuple[str, ...], tuple[str, ...]]:
        lines = reader.read(*location).decode().split("\n")[:-1]
        return tuple(zip(*(line.split(" ", 1) for line in lines)))

    for row in (row for batch in batches for row in batch.to_pylist()):
        if row["blocks"]:
            blocks = row["blocks"]
            first_keys, last_keys = zip(
                *((b["first_key"], b["last_key"]) for b in blocks)
            )
            continue
        for block in blocks[
            _find_overlapping_slice(first_keys, last_keys, row["low"], row["high"])
        ]:
            keys, fields = read_block(block["file"], block["offset"], block["length"])
            line_slice = _find_overlapping_slice(keys, keys, row["low"], row["high"])
            yield from zip(keys[line_slice], fields[line_slice])


def _find_overlapping_slice(
    first_keys: Sequence[str], last_keys: Sequence[str], low: str, high: str
) -> slice:
    """Binary-search sorted key ranges for the slice that overlaps [`low`, `high`]."""
    return slice(bisect_left(last_keys, low), bisect_right(first_keys, high))


def _batched(items: Iterable, size: int) -> Iterator[list]:
    items = iter(items)
    while batch := list(islice(items, size)):
        yield batch
