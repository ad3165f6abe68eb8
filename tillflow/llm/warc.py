"""Write pages to WARC files, read WARC records, and group the records into captures.

All I/O goes through Spark's built-in data sources, so any Spark-supported storage works
and failed tasks leave no partial output.
"""

from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow import filesystem
from tillflow.llm import warc_format
from tillflow.llm.arrays import batch_by_size
from tillflow.llm.rows import broadcast_if_small
from tillflow.llm.tasks import Batches, map_batches
from tillflow.operators.skew import lookup_join
from tillflow.scratch import materialize
from tillflow.session import run_concurrently

_RESPONSE_FILTER = "record_type IN ('response', 'revisit')"
_REQUEST_METADATA_FILTER = "record_type IN ('request', 'metadata')"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_SCHEMA = (
    "file string, record_no long, record_type string, record_id string, concurrent_to array<string>, "
    "refers_to string, target_uri string, date string, http_head string, payload binary"
)
_BATCH_BYTES = 4 << 20


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    pages_per_file: int = 10_000,
    compression_level: int = 1,
) -> None:
    """Write request, response and metadata records for each (page_id, url, html) row to a new directory.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest ID (nulls last)
    stores the payload and the rest become revisit records. Null html is written as an empty payload and
    a null url as `about:blank`. Record IDs are derived from the content, so duplicate rows produce
    duplicate records. The page ID is stored in the metadata record. Other columns are ignored.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    captures = pages.select(
        "page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest")
    )
    captures = captures.withColumn(
        "capture", F.md5(F.to_json(F.struct("page_id", "url", "digest")))
    )
    originals = (
        captures.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.count("*").alias("pages"),
            F.expr(
                "min(struct(page_id IS NULL, page_id, capture)).capture AS original"
            ),
        )
        .filter("pages > 1")
    )
    warc_date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    records = lookup_join(
        captures, broadcast_if_small(originals.drop("pages")), "digest"
    ).select(*_build_capture_records(warc_date))

    def compress_batches(batches: Batches) -> Iterator[tuple]:
        captures = (
            [record.as_py() for record in row]
            for batch in batches
            for row in zip(*batch.columns)
        )
        lines = (
            warc_format.compress_as_line(capture, compression_level)
            for capture in captures
        )
        return ((chunk,) for chunk in batch_by_size(lines, len, _BATCH_BYTES))

    lines = map_batches(records, compress_batches, "line binary").select(
        F.col("line").cast("string")
    )
    lines.write.option("maxRecordsPerFile", pages_per_file).text(
        output_dir, compression="none", lineSep="\0"
    )
    spark = pages.sparkSession
    rename_tasks = {
        part_file: partial(
            filesystem.move,
            spark,
            part_file,
            f"{part_file.removesuffix('.txt')}.warc.gz",
        )
        for part_file in filesystem.find(spark, f"{output_dir}/part-*.txt")
    }
    run_concurrently(spark, rename_tasks)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read all records from the `.warc` and `.warc.gz` files at `path`, adding payload size and SHA-256 digest.

    Each file's raw bytes are loaded into memory by a single task. Payloads are returned as archived,
    without HTTP decoding. A corrupt file yields its records up to the error, followed by one record of
    type `damaged`. Missing record IDs are generated from the file path and record number.
    """

    def parse_batches(batches: Batches) -> Iterator[Iterator]:
        records = (
            (file.as_py(), record_no, *record)
            for batch in batches
            for file, content in zip(*batch.columns)
            for record_no, record in enumerate(
                warc_format.parse_records(memoryview(content.as_buffer()).cast("B")),
                start=1,
            )
        )
        return (
            zip(*chunk)
            for chunk in batch_by_size(
                records, lambda record: 1000 + len(record[-1]), _BATCH_BYTES
            )
        )

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )
    return map_batches(
        files.select("path", "content"), parse_batches, _RECORD_SCHEMA
    ).withColumns(
        {
            "record_id": F.coalesce("record_id", F.concat_ws("#", "file", "record_no")),
            "payload_bytes": F.length("payload").cast("long"),
            "payload_digest": F.sha2("payload", 256),
        }
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Group records across files into one nested (capture_id, response, requests, metadata) row per capture.

    A capture is a response or revisit record plus the request and metadata records linked to it by
    `WARC-Concurrent-To`. Links may point either way, and metadata may link via the request. A record
    linked to several captures is assigned to the one fewest hops away, with ties broken by lowest ID.
    An unmatched record becomes a capture with a null response. Records are deduplicated by ID.
    `records` is scanned twice.
    """
    is_request_or_metadata = F.expr(_REQUEST_METADATA_FILTER)
    record = F.struct(*records.columns)
    record_index = materialize(
        records.filter(f"{_RESPONSE_FILTER} OR {_REQUEST_METADATA_FILTER}").select(
            "record_id",
            "concurrent_to",
            "record_type",
            F.when(is_request_or_metadata, record).alias("record"),
        )
    )
    related_records = (
        lookup_join(
            record_index.filter(is_request_or_metadata).dropDuplicates(["record_id"]),
            _map_records_to_captures(record_index),
            "record_id",
        )
        .groupBy(F.coalesce("capture_id", "record_id").alias("capture_id"))
        .agg(
            F.expr(
                "sort_array(collect_list(record) FILTER (WHERE record_type = 'request')) AS requests"
            ),
            F.expr(
                "sort_array(collect_list(record) FILTER (WHERE record_type = 'metadata')) AS metadata"
            ),
        )
    )
    responses = records.filter(_RESPONSE_FILTER).select(
        F.col("record_id").alias("capture_id"), record.alias("response")
    )
    captures = responses.dropDuplicates(["capture_id"]).join(
        related_records, "capture_id", "full"
    )
    return captures.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("requests", "metadata")}
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add `original`, the capture storing the payload: the referenced capture for a revisit, otherwise itself."""
    responses = captures.filter("response.record_type = 'response'")
    originals = responses.selectExpr("capture_id AS holder", "struct(*) AS original")
    keyed_captures = captures.withColumn(
        "holder", F.coalesce("response.refers_to", "capture_id")
    )
    return lookup_join(keyed_captures, originals, "holder").drop("holder")


def extract_page_id(metadata_col: str) -> Column:
    """Extract the page ID written by `write_archives` from a capture's metadata records."""
    fields = F.array_join(F.col(metadata_col)["payload"].cast("array<string>"), "\n")
    return F.regexp_extract(fields, r"(?m)^page-id: (\S+)", 1).try_cast("long")


def _map_records_to_captures(record_index: DataFrame) -> DataFrame:
    """Return (record_id, capture_id) for records one or two hops from a response."""
    edges = record_index.selectExpr(
        "record_id AS one", "explode(concurrent_to) AS other"
    ).selectExpr("stack(2, one, other, other, one) AS (record_id, via)")
    responses = record_index.filter(_RESPONSE_FILTER).selectExpr("record_id AS via")
    one_hop = (
        lookup_join(edges, responses, "via", "semi")
        .groupBy("record_id")
        .agg(F.min("via").alias("capture_id"))
    )
    two_hop = lookup_join(
        edges, one_hop.toDF("via", "capture_id"), "via", "inner"
    ).filter("record_id <> capture_id")
    paths = one_hop.selectExpr("*", "1 AS steps").union(
        two_hop.selectExpr("record_id", "capture_id", "2")
    )
    return paths.groupBy("record_id").agg(
        F.expr("min(struct(steps, capture_id)).capture_id AS capture_id")
    )


def _build_capture_records(warc_date: str) -> list[Column]:
    """Build binary columns for a capture's request, response and metadata records."""
    uri = F.coalesce(F.nullif("url", F.lit("")), F.lit("about:blank"))
    for character in " \t\r\n":
        uri = F.replace(uri, F.lit(character), F.lit(f"%{ord(character):02X}"))

    def build_record(
        role: str,
        record_type: Column,
        content_type: str,
        block: Column,
        fields: dict[str, Column],
    ) -> Column:
        header = {
            "WARC-Type": record_type,
            "WARC-Record-ID": _record_id("capture", role),
            "WARC-Date": F.lit(warc_date),
            "WARC-Target-URI": uri,
            **fields,
            "Content-Type": F.lit(content_type),
            "Content-Length": F.length(block),
        }
        return F.concat(
            _format_header(F.lit("WARC/1.1"), header), block, F.lit(b"\r\n\r\n")
        ).alias(role)

    is_revisit = F.coalesce(F.col("original") != F.col("capture"), F.lit(False))
    host, target = (
        F.regexp_extract(uri, r"^[^/]*//([^/?#]*)/?([^#]*)", group) for group in (1, 2)
    )
    request = _format_header(
        F.concat(F.lit("GET /"), target, F.lit(" HTTP/1.1")), {"Host": host}
    )
    http_fields = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.length("payload"),
    }
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    response = F.concat(_format_header(F.lit("HTTP/1.1 200 OK"), http_fields), body)
    response_fields = {
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Refers-To": F.when(is_revisit, _record_id("original", "response")),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
    }
    page_id = F.concat(
        F.lit("page-id: "), F.col("page_id").cast("string"), F.lit("\r\n")
    )
    metadata = F.coalesce(page_id, F.lit("")).cast("binary")
    concurrent_to = {"WARC-Concurrent-To": _record_id("capture", "response")}
    response_type = F.when(is_revisit, "revisit").otherwise("response")
    return [
        build_record(
            "request",
            F.lit("request"),
            "application/http; msgtype=request",
            request,
            concurrent_to,
        ),
        build_record(
            "response",
            response_type,
            "application/http; msgtype=response",
            response,
            response_fields,
        ),
        build_record(
            "metadata",
            F.lit("metadata"),
            "application/warc-fields",
            metadata,
            concurrent_to,
        ),
    ]


def _format_header(start_line: Column, fields: dict[str, Column]) -> Column:
    """Serialize a start line and the non-null header fields, terminated by a blank line."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws("\r\n", start_line, *lines, F.lit("\r\n")).cast("binary")


def _record_id(capture_col: str, role: str) -> Column:
    """Build a name-based UUID from an MD5 digest by setting the version and variant digits."""
    digest = F.md5(F.concat(capture_col, F.lit(role)))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-a$4-$5>"
    )
