"""Build, write and read WARC 1.1 records.

A record has two binary columns. ``head`` holds the raw bytes before the payload: the WARC header
and, for HTTP records, the HTTP header. ``payload`` holds the rest of the record's content block.
"""

import re
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_END = "\r\n"
HEADER_TERMINATOR = b"\r\n\r\n"


def render_header(start_line: str, fields: Mapping[str, Column | str]) -> Column:
    """Render a WARC or HTTP header with its terminating blank line. Null fields are omitted."""
    lines = [
        F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"))
        for name, value in fields.items()
    ]
    return F.concat_ws(LINE_END, F.lit(start_line), *lines, F.lit(LINE_END)).cast(
        "binary"
    )


def get_header_field(head: Column | str, name: str) -> Column:
    """Return the value of a WARC header field, or null if it is missing or empty."""
    header = F.substring_index(head, HEADER_TERMINATOR.decode(), 1)
    return F.nullif(
        F.regexp_extract(header, rf"(?i)\r\n{re.escape(name)}:[ \t]*([^\r]*)", 1),
        F.lit(""),
    )


def make_record_id(*key_parts: Column | str) -> Column:
    """Build a deterministic, UUID-formatted record id by hashing the columns that identify the record."""
    digest = F.sha2(F.to_json(F.struct(*key_parts)), 256)
    return F.regexp_replace(
        digest, "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-a$4-$5>"
    )


def write_warc(records: DataFrame, path: str) -> None:
    """Write records to a new directory as gzipped WARC files, one per partition."""
    # Spark's text sink writes bytes without validation and supports every file system with atomic task commits.
    serialized = records.select(F.concat("head", "payload").cast("string"))
    writer = serialized.write.option("zlib.compress.level", "BEST_SPEED")
    writer.text(path, compression="gzip", lineSep=HEADER_TERMINATOR.decode())


def _find_payload_bounds(buffer: bytearray, start: int) -> tuple[int, int] | None:
    """Return the payload's start and end offsets for the record at ``start``, or ``None`` if more data is needed."""
    header_end = buffer.find(HEADER_TERMINATOR, start)
    if header_end < 0:
        return None
    header = bytes(buffer[start:header_end]).lower()
    block_start = header_end + len(HEADER_TERMINATOR)
    length_match = re.search(rb"\r\ncontent-length:[ \t]*(\d+)", header)
    if not header.startswith(b"warc/") or length_match is None:
        raise ValueError(f"Not a WARC header: {header[:80]!r}")
    end = block_start + int(length_match[1])
    if len(buffer) < end + len(HEADER_TERMINATOR):
        return None
    if not buffer.startswith(HEADER_TERMINATOR, end):
        raise ValueError(
            f"A WARC record does not end where its header says: {header[:200]!r}"
        )
    if re.search(rb"\r\nwarc-type:[ \t]*revisit", header):
        return end, end
    if not re.search(rb"\r\ncontent-type:[ \t]*application/http", header):
        return block_start, end
    http_end = buffer.find(HEADER_TERMINATOR, block_start, end)
    return (end if http_end < 0 else http_end + len(HEADER_TERMINATOR)), end


def _parse_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = bytearray()
    for batch in batches:
        buffer += b"\n".join([*batch[0].to_pylist(), b""])
        heads, payloads, start = [], [], 0
        while bounds := _find_payload_bounds(buffer, start):
            heads.append(buffer[start : bounds[0]])
            payloads.append(buffer[bounds[0] : bounds[1]])
            start = bounds[1] + len(HEADER_TERMINATOR)
        del buffer[:start]
        yield pa.record_batch(
            [pa.array(heads, pa.binary()), pa.array(payloads, pa.binary())],
            ["head", "payload"],
        )
    if buffer:
        raise ValueError(f"A WARC file ends inside a record: {bytes(buffer[:200])!r}")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read records from gzipped WARC files, compressed either per file or per record.

    Each task streams its files sequentially, so there is no file size limit. A corrupt file fails the job.
    """
    lines = spark.read.text(path, lineSep="\n").select(F.col("value").cast("binary"))
    return lines.mapInArrow(_parse_lines, "head binary, payload binary")
