"""A content-addressed web archive that deduplicates payloads and can restore the original WARC records.

An archive consists of two directories of WARC files. ``payloads`` has one resource record per distinct payload,
addressed as ``urn:sha256:DIGEST``. ``headers`` has one metadata record per original record, which holds its exact
headers and references its payload by that address. Digests are verified twice: payloads with the same digest are
compared byte by byte before they are written, and every payload is rehashed on read.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from recordnest.execution import materialize
from recordnest.llm.spread import salted_left_join
from recordnest.llm.warc import (
    render_header,
    get_header_field,
    read_warc,
    make_record_id,
    write_warc,
)
from recordnest.llm.words import encode_utf8

VERSION = "WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTML_TYPE = "text/html; charset=utf-8"
PAGE_FIELD = "Page-ID"
REFERS_TO_PAGE_FIELD = "Refers-To-Page-ID"
DEFAULT_TIMESTAMP = datetime(1970, 1, 1, tzinfo=UTC)
# Maximum number of duplicate payload addresses to broadcast so that unique payloads can skip the shuffle.
BROADCAST_ADDRESSES = 200_000


def _address(payload: Column | str) -> Column:
    return F.concat(F.lit("urn:sha256:"), F.sha2(payload, 256)).alias("address")


def _format_warc_date(timestamp: datetime) -> str:
    return f"{timestamp.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"


def _assert_rows(rows: DataFrame, condition: Column, message: str) -> DataFrame:
    return rows.filter(
        F.when(condition, True).otherwise(
            F.raise_error(F.concat_ws(" ", F.lit(message), "address"))
        )
    )


def _wrap_as_warc_records(
    rows: DataFrame, content: str, record_type: str, stored_at: datetime
) -> DataFrame:
    """Build a WARC record for each row, with ``content`` as the block and ``address`` as the target URI."""
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": make_record_id(
            F.lit(record_type), "address", F.xxhash64(content)
        ),
        "WARC-Date": _format_warc_date(stored_at),
        "WARC-Target-URI": F.col("address"),
        "Content-Type": "application/octet-stream",
        "Content-Length": F.length(content),
    }
    return rows.select(
        render_header(VERSION, fields).alias("head"), F.col(content).alias("payload")
    )


def _deduplicate_payloads(
    payloads: DataFrame, duplicate_addresses: DataFrame
) -> DataFrame:
    """Deduplicate byte-identical payloads, map-side first. If few addresses repeat, shuffle only their payloads."""
    if duplicate_addresses.count() > BROADCAST_ADDRESSES:
        return payloads.distinct()
    join_condition = payloads["address"].eqNullSafe(duplicate_addresses["address"])
    deduplicated = payloads.join(
        F.broadcast(duplicate_addresses), join_condition, "left_semi"
    ).distinct()
    return payloads.join(
        F.broadcast(duplicate_addresses), join_condition, "left_anti"
    ).union(deduplicated)


def _write_archive(
    headers: DataFrame, payloads: DataFrame, path: str, stored_at: datetime
) -> None:
    """Write the deduplicated payloads, then the headers (``head``, ``address``) that reference them."""
    ref_counts = materialize(headers.groupBy("address").count(), "addresses")
    observation = Observation()
    deduplicated = _deduplicate_payloads(
        payloads.select(_address("payload"), "payload"),
        ref_counts.filter(F.col("count") > 1),
    )
    write_warc(
        _wrap_as_warc_records(deduplicated, "payload", "resource", stored_at).observe(
            observation, F.count("*")
        ),
        f"{path}/payloads",
    )
    if sum(observation.get.values()) != ref_counts.count():
        raise ValueError("Different payloads share a digest, or the input has changed")
    write_warc(
        _wrap_as_warc_records(headers, "head", "metadata", stored_at), f"{path}/headers"
    )


def archive_records(
    records: DataFrame, path: str, stored_at: datetime = DEFAULT_TIMESTAMP
) -> None:
    """Write WARC records, as returned by :func:`recordnest.llm.warc.read_warc`, to a new archive."""
    headers = materialize(records.select("head", _address("payload")), "heads")
    _write_archive(headers, records, path, stored_at)


def _target_uri(url: str) -> Column:
    """Percent-encode whitespace that would break a header line. A null or empty URL becomes ``about:blank``."""
    uri = F.coalesce(F.nullif(url, F.lit("")), F.lit("about:blank"))
    for character in " \t\r\n":
        uri = F.replace(uri, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return uri


def _render_page_header(captured_at: datetime) -> Column:
    """Render the WARC and HTTP headers of a ``page``, as a revisit if its payload's ``original`` is another page."""
    page, original = F.col("page"), F.col("original")
    is_revisit = F.isnotnull(original) & (original != page)
    http_header = render_header(
        "HTTP/1.1 200 OK", {"Content-Type": HTML_TYPE, "Content-Length": F.col("bytes")}
    )
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(original.alias("page"), "address"),
        "WARC-Refers-To-Target-URI": original["uri"],
        "WARC-Refers-To-Date": _format_warc_date(captured_at),
        REFERS_TO_PAGE_FIELD: original["page_id"],
    }
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": make_record_id("page", "address"),
        "WARC-Date": _format_warc_date(captured_at),
        "WARC-Target-URI": page["uri"],
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "sha1"),
        PAGE_FIELD: page["page_id"],
        **{name: F.when(is_revisit, value) for name, value in revisit_fields.items()},
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.length(http_header)
        + F.when(is_revisit, 0).otherwise(F.col("bytes")),
    }
    return F.concat(render_header(VERSION, fields), http_header)


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime = DEFAULT_TIMESTAMP,
) -> None:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a new archive.

    The payload is the UTF-8 encoded HTML, or empty if null. Among pages with identical payloads of at least
    ``min_revisit_bytes``, the one with the highest id (nulls lowest, ties broken by highest URL) is a response record
    and the rest are revisit records referring to it. All other pages are responses. Duplicate rows produce duplicate
    records, a null id is omitted from the header, and empty input produces an empty archive.
    """
    payload = encode_utf8("html").alias("payload")
    captures = pages.select(
        F.struct("page_id", _target_uri("url").alias("uri")).alias("page"),
        _address(payload),
        F.sha1(payload).alias("sha1"),
        F.length(payload).alias("bytes"),
    )
    captures = materialize(captures, "captures")
    large_captures = captures.filter(F.col("bytes") >= min_revisit_bytes)
    groups = large_captures.groupBy("address").agg(
        F.max("page").alias("original"), F.count("*").alias("copies")
    )
    joined = salted_left_join(
        captures, groups.filter(F.col("copies") > 1), "address", spread_by="page"
    )
    headers = materialize(
        joined.select(_render_page_header(captured_at).alias("head"), "address"),
        "heads",
    )
    _write_archive(headers, pages.select(payload), path, captured_at)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Join every stored ``head`` to its full ``payload``, resolving page revisits to the payload they refer to.

    The job fails if a payload is missing or does not match its digest.
    """
    address = get_header_field("head", "WARC-Target-URI").alias("address")
    headers = read_warc(spark, f"{path}/headers").select(
        address, F.col("payload").alias("head")
    )
    payloads = read_warc(spark, f"{path}/payloads").select(address, "payload")
    verified = _assert_rows(
        payloads, _address("payload") == F.col("address"), "Damaged payload"
    )
    joined = salted_left_join(
        materialize(headers, "heads"), verified, "address", spread_by="head"
    )
    return _assert_rows(joined, F.isnotnull("payload"), "Missing payload").select(
        "head", "payload"
    )


def restore_records(spark: SparkSession, path: str) -> DataFrame:
    """Restore an archive's original records byte for byte, ready for :func:`recordnest.llm.warc.write_warc`."""
    is_revisit = get_header_field("head", "WARC-Type") == "revisit"
    return read_archive(spark, path).withColumn(
        "payload", F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    )
