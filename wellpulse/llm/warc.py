"""Write pages to WARC archives, and read plain or gzipped archives in parallel byte-range splits.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload, so
each task emits every *candidate* header in its split with the offset where the next record would
start. The real records are those reachable from the start of the file. Pointer jumping finds
them, first within each split and then across splits with a few small joins.

Tasks read byte ranges through pyarrow, so archives must be on a file system that it supports.
"""

import math
import re
import zlib
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wellpulse.llm.frames import find_duplicate_groups, materialize_lookup, materialise

# Literals of the WARC 1.1 format.
CRLF = "\r\n"
BLANK_LINE = b"\r\n\r\n"
MAGIC = re.compile(rb"WARC/1\.[01]\r\n")
FIELDS = re.compile(
    rb"(?:[^\r\n: \t][^\r\n:]*+:[^\r\n]*+\r\n(?:[ \t][^\r\n]*+\r\n)*+)*+"
)
CONTENT_LENGTH = re.compile(rb"^content-length:[ \t]*(\d{1,18})[ \t]*\r$", re.I | re.M)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Magic bytes of a DEFLATE-compressed gzip member.
GZIP_MAGIC = b"\x1f\x8b\x08"

UNKNOWN_DATE = datetime(1970, 1, 1, tzinfo=UTC)
READ_AHEAD_BYTES = 2**16
RECORDS = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    path: str,
    date: datetime = UNKNOWN_DATE,
    min_revisit_bytes: int = 1_000,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    largest id is a response and the others are revisits that refer to it. Spark's writer commits
    the archives.

    Null html becomes an empty payload, a null url becomes ``about:blank``, and line breaks in a
    url are percent-encoded. A page with a null id is always a response. Duplicate rows are all
    written, empty input produces an empty archive, and other columns are ignored.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    pages = pages.select(
        F.col("page_id").cast("long"),
        "url",
        html.alias("html"),
        F.sha1(html).alias("digest"),
    )
    large_pages = pages.where(F.octet_length("html") >= min_revisit_bytes).select(
        "page_id", "digest"
    )
    duplicates = find_duplicate_groups(
        materialise(large_pages), "digest", F.max("page_id").alias("original")
    )
    revisits = materialize_lookup(duplicates.where("page_id != original").distinct())
    annotated_pages = pages.join(revisits, ["page_id", "digest"], "left")
    annotated_pages.select(_format_record(date)).write.text(
        path, compression="none", lineSep=CRLF * 2
    )


def read_archives(
    spark: SparkSession, path: str, split_bytes: int = 16 * 2**20
) -> DataFrame:
    """Read the WARC records at ``path`` in parallel splits of ``split_bytes``.

    Returns each record's file ``path``, ``offset``, ``record_type``, ``headers`` keyed by
    lowercase name, and ``payload``, which is the content block without any HTTP header. If a
    file's record chain breaks, a single ``damaged`` row represents the rest of the file.

    Files may be gzipped per record, as web crawls are; ``offset`` is then the gzip member's.
    """
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .where("length > 0")
        .select("path", "length")
    )
    n_splits = F.ceil(F.col("length") / split_bytes)
    total_splits, max_splits = (
        n or 1 for n in files.agg(F.sum(n_splits), F.max(n_splits)).first()
    )
    n_partitions = max(
        min(total_splits, spark.sparkContext.defaultParallelism),
        math.ceil(total_splits / 8),
    )

    def map_splits(splits: DataFrame, read_fn, schema) -> DataFrame:
        def read_partition(batches):
            for row in (row for batch in batches for row in batch.to_pylist()):
                filesystem, file_path = FileSystem.from_uri(
                    quote(row["path"], safe=":/@")
                )
                with filesystem.open_input_file(file_path) as file:
                    stop = (row["offset"] // split_bytes + 1) * split_bytes
                    split_cls = (
                        GzipSplit
                        if file.read_at(len(GZIP_MAGIC), 0) == GZIP_MAGIC
                        else Split
                    )
                    yield read_fn(split_cls(row["path"], file, row["offset"], stop))

        return (
            splits.select("path", "offset")
            .repartition(n_partitions)
            .mapInArrow(read_partition, schema)
        )

    split_starts = F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    candidates = map_splits(
        files.withColumn("offset", F.explode(split_starts)),
        Split.candidates,
        "path string, offset long, target long",
    )
    entry_offsets = _find_reachable_offsets(files, materialise(candidates), max_splits)
    return map_splits(entry_offsets, Split.records, from_arrow_schema(RECORDS))


def page_records(records: DataFrame) -> DataFrame:
    """Parse ``page_id``, ``refers_to`` and other page fields from ``write_archives`` records."""

    def parse_page_id(header: str) -> Column:
        return F.regexp_extract(
            F.col("headers")[header], "^<urn:page:(.*)>$", 1
        ).try_cast("long")

    return records.select(
        parse_page_id("warc-record-id").alias("page_id"),
        F.col("headers")["warc-target-uri"].alias("url"),
        "record_type",
        parse_page_id("warc-refers-to").alias("refers_to"),
        F.col("headers")["warc-payload-digest"].alias("stated_digest"),
        "payload",
    )


def resolve_revisits(pages: DataFrame, **derived_columns: Column) -> DataFrame:
    """Replace the payload with ``derived_columns``, filling each revisit's from its response.

    The columns are computed from ``payload`` before the join, so only the results are shuffled.
    """
    pages = materialise(
        pages.withColumns(derived_columns).drop(*{"payload"} - set(derived_columns))
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = pages.where(is_revisit).drop(*derived_columns)
    non_revisits = pages.where(~is_revisit)
    join_keys = ["refers_to", "stated_digest"]
    responses = non_revisits.select(
        F.col("page_id").alias("refers_to"), "stated_digest", *derived_columns
    )
    referenced = materialise(
        responses.join(revisits.select(join_keys).distinct(), join_keys).distinct()
    )
    return non_revisits.unionByName(revisits.join(referenced, join_keys, "left"))


class Split:
    """A file's byte range from ``start`` to ``stop``, extended to complete any partial header."""

    magic = MAGIC

    def __init__(self, path: str, file: pa.NativeFile, start: int, stop: int):
        self.path = path
        self.file = file
        self.size = file.size()
        self.start, self.stop = start, min(stop, self.size)
        self.data = file.read_at(min(self._reach(), self.size) - start, start)

    def candidates(self) -> pa.RecordBatch:
        """Return each candidate's ``offset`` and the ``target`` where its chain exits the split.

        The target is null if the chain breaks within the split or ends at EOF.
        """
        match_offsets = (
            self.start + magic.start() for magic in self.magic.finditer(self.data)
        )
        candidate_links = (
            (offset, self._successor(offset))
            for offset in match_offsets
            if offset < self.stop
        )
        links = [
            (offset, successor) for offset, successor in candidate_links if successor
        ]
        offsets, successors = np.array(links, np.int64).reshape(-1, 2).T
        pointers = np.searchsorted(offsets, successors).clip(max=len(offsets) - 1)
        pointers = np.where(
            offsets[pointers] == successors, pointers, np.arange(len(offsets))
        )
        for _ in range(len(offsets).bit_length()):
            pointers = pointers[pointers]
        paths = pa.repeat(self.path, len(offsets))
        exit_offsets = successors[pointers]
        targets = pa.array(
            exit_offsets, mask=(exit_offsets < self.stop) | (exit_offsets == self.size)
        )
        return pa.record_batch({"path": paths, "offset": offsets, "target": targets})

    def records(self) -> pa.RecordBatch:
        """Read the records that begin in the split, assuming it starts on a record boundary."""
        return pa.RecordBatch.from_pylist(list(self._chain()), RECORDS)

    def _reach(self) -> int:
        """Return the offset to read up to so that every header starting in the split is complete."""
        for offset in range(self.stop, self.size, READ_AHEAD_BYTES):
            length = min(READ_AHEAD_BYTES + len(BLANK_LINE), self.size - offset)
            if BLANK_LINE in (chunk := self.file.read_at(length, offset)):
                return offset + chunk.index(BLANK_LINE) + len(BLANK_LINE)
        return self.size

    def _successor(self, offset: int) -> int | None:
        extent = self._extent(offset)
        return extent and extent[2] + len(BLANK_LINE)

    def _chain(self) -> Iterator[dict]:
        offset = self.start
        while offset < self.stop:
            location = {"path": self.path, "offset": offset}
            extent = self._extent(offset)
            block = extent and self._bytes(extent[1], extent[2] + len(BLANK_LINE))
            if not block or not block.endswith(BLANK_LINE):
                yield location | {"record_type": "damaged"}
                if not block:
                    return
            else:
                headers = _parse_fields(extent[0])
                payload = block[: -len(BLANK_LINE)]
                if headers.get("content-type", "").startswith("application/http"):
                    payload = payload.partition(BLANK_LINE)[2]
                record_type = headers.get("warc-type")
                yield location | {
                    "record_type": record_type,
                    "headers": headers,
                    "payload": payload,
                }
            offset = extent[2] + len(BLANK_LINE)

    def _extent(self, offset: int) -> tuple[bytes, int, int] | None:
        """Return the header fields and block bounds at ``offset``, or None if invalid or truncated."""
        magic = MAGIC.match(self.data, offset - self.start)
        fields = magic and FIELDS.match(self.data, magic.end())
        is_terminated = fields and self.data.startswith(CRLF.encode(), fields.end())
        length_match = is_terminated and CONTENT_LENGTH.search(fields[0])
        if not length_match:
            return None
        begin = self.start + fields.end() + len(CRLF)
        end = begin + int(length_match[1])
        return (fields[0], begin, end) if end + len(BLANK_LINE) <= self.size else None

    def _bytes(self, begin: int, end: int) -> bytes:
        if end > self.start + len(self.data):
            return self.file.read_at(end - begin, begin)
        return self.data[begin - self.start : end - self.start]


class GzipSplit(Split):
    """A split of a multi-member gzip file. Candidates are members with a valid checksum.

    A valid checksum does not prove a record boundary, since a gzipped payload can be stored
    verbatim inside its enclosing member.
    """

    magic = re.compile(re.escape(GZIP_MAGIC))

    def _reach(self) -> int:
        return self.stop + len(GZIP_MAGIC)

    def _successor(self, offset: int) -> int | None:
        return self._inflate(offset, lambda _: None)

    def _chain(self) -> Iterator[dict]:
        offset = self.start
        while offset < self.stop:
            location, content = {"path": self.path, "offset": offset}, bytearray()
            offset = self._inflate(offset, content.extend)
            if offset is None:
                yield location | {"record_type": "damaged"}
                return
            member = Split(self.path, pa.BufferReader(content), 0, len(content))
            yield from (record | location for record in member._chain())

    def _inflate(self, offset: int, on_chunk: Callable[[bytes], None]) -> int | None:
        """Decompress a member to ``on_chunk``. Return its end, or None if corrupt or truncated."""
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        for begin in range(offset, self.size, READ_AHEAD_BYTES):
            end = min(begin + READ_AHEAD_BYTES, self.size)
            try:
                on_chunk(decompressor.decompress(self._bytes(begin, end)))
            except zlib.error:
                return None
            if decompressor.eof:
                return end - len(decompressor.unused_data)
        return None


def _parse_fields(fields: bytes) -> dict[str, str]:
    unfolded = re.sub(r"\r\n[ \t]+", " ", fields.decode(errors="replace"))
    pairs = (line.partition(":") for line in unfolded.split(CRLF)[:-1])
    return {name.lower(): value.strip(" \t") for name, _, value in pairs}


def _find_reachable_offsets(
    files: DataFrame, candidates: DataFrame, max_splits: int
) -> DataFrame:
    """Find the offsets where each file's record chain enters a split, using pointer jumping.

    Each iteration marks the targets of the offsets reached so far and doubles the jump distance.
    """
    join_keys = ["path", "offset"]
    targets = candidates.select("path", F.col("target").alias("offset")).dropna()
    entry_offsets = targets.union(files.select("path", F.lit(0))).distinct()
    # Force a sort-merge join: the candidates compress so well that Spark would broadcast them.
    links = entry_offsets.join(candidates.hint("merge"), join_keys, "left")
    links = links.withColumn("reached", F.col("offset") == 0)
    for _ in range((max_splits - 1).bit_length()):
        links = materialise(links)
        reached_targets = links.where("reached").selectExpr(
            "path", "target AS offset", "true AS marked"
        )
        next_hops = links.selectExpr("path", "offset AS target", "target AS beyond")
        links = (
            links.join(reached_targets, join_keys, "left")
            .join(next_hops, ["path", "target"], "left")
            .selectExpr(
                *join_keys,
                "beyond AS target",
                "reached OR marked IS NOT NULL AS reached",
            )
        )
    return links.where("reached")


def _format_record(date: datetime) -> Column:
    """Format a page as a WARC record, without the trailing blank line."""

    def format_header(start_line: str, fields: dict[str, Column]) -> Column:
        field_lines = (
            F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()
        )
        return F.concat(
            F.concat_ws(CRLF, F.lit(start_line), *field_lines), F.lit(CRLF * 2)
        )

    def format_record_id(page_id: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), page_id, F.lit(">"))

    is_revisit = F.col("original").isNotNull()
    payload_size = F.octet_length("html")
    url = F.coalesce(F.col("url").cast("string"), F.lit("about:blank"))
    for character in CRLF:
        url = F.replace(url, F.lit(character), F.lit(quote(character)))
    http_header = format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": payload_size.cast("string"),
        },
    )
    block_size = F.octet_length(http_header) + F.when(is_revisit, 0).otherwise(
        payload_size
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": format_record_id(
            F.coalesce(F.col("page_id").cast("string"), F.lit("none"))
        ),
        "WARC-Date": F.lit(f"{date.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": format_record_id(F.col("original").cast("string")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": block_size.cast("string"),
    }
    payload = F.when(is_revisit, "").otherwise(F.col("html"))
    return F.concat(format_header("WARC/1.1", fields), http_header, payload).alias(
        "record"
    )
