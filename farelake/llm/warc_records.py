"""Build WARC 1.1 records from crawled pages, and parse record headers."""

from collections.abc import Mapping
from typing import BinaryIO

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm.runtime import stored
from farelake.operators.sizing import broadcast_if_small

MIN_REVISIT_BYTES = 1000
RECORD_END = b"\r\n\r\n"
MAX_HEADER_BYTES = 1024 * 1024

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNKNOWN_DATE = "1970-01-01T00:00:00Z"


class CorruptArchiveError(ValueError):
    """Raised when an archive contains a malformed or truncated record."""


def build_page_records(
    pages: DataFrame,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    crawled_at: str = _UNKNOWN_DATE,
) -> DataFrame:
    """Build a binary WARC `record` from each row's `page_id`, `url` and `html`.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the highest id becomes
    a response record, and its duplicates become revisits that reference it and omit the payload.

    Null HTML becomes an empty payload and a null URL becomes `about:blank`; whitespace in URLs is
    escaped. Null ids sort lowest, and rows tied for the highest id all become responses. Other
    columns are ignored.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload"))
    pages = pages.withColumn("digest", F.sha1("payload"))
    canonical_pages = stored(
        pages.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    is_revisit = F.expr("original is not null and not original <=> page_id")
    http_header = _build_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": F.length("payload"),
        },
    )
    block = F.when(is_revisit, http_header).otherwise(F.concat(http_header, "payload"))
    url = F.regexp_replace(
        F.coalesce("url", F.lit("about:blank")), r"[\x00-\x20]", "%20"
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _build_record_id("page_id"),
        "WARC-Date": F.lit(crawled_at),
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _build_record_id("original")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length("block"),
    }
    return (
        pages.join(broadcast_if_small(canonical_pages), "digest", "left")
        .withColumn("block", block)
        .select(
            F.concat(
                _build_header("WARC/1.1", fields), "block", F.lit(RECORD_END)
            ).alias("record")
        )
    )


def extract_page_id(record_id_col: str) -> Column:
    """Extract the page id from a `build_page_records` record id, or null if it doesn't match."""
    return F.regexp_extract(record_id_col, r"^<urn:page:(-?\d+):", 1).try_cast("bigint")


def _build_record_id(page_id_col: str) -> Column:
    return F.concat(
        F.concat_ws(":", F.lit("<urn:page"), page_id_col, "digest"), F.lit(">")
    )


def _build_header(start_line: str, fields: Mapping[str, Column]) -> Column:
    """Build a header from a start line and the non-null fields, terminated by an empty line."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws("\r\n", F.lit(start_line), *lines, F.lit("\r\n")).cast("binary")


def read_header(stream: BinaryIO) -> tuple[bytes, dict[str, str]]:
    """Read the next WARC or HTTP header, returning its raw bytes and fields by lowercase name.

    Leading empty lines are skipped. Returns an empty header at the end of the stream.
    """
    while (line := stream.readline(MAX_HEADER_BYTES)) in (b"\r\n", b"\n"):
        pass
    header, fields, name = bytearray(line), {}, ""
    while line and line not in (b"\r\n", b"\n"):
        line = stream.readline(MAX_HEADER_BYTES - len(header))
        if not line:
            raise CorruptArchiveError("a header is cut short or too long")
        header += line
        text = line.decode(errors="replace").strip(" \t\r\n")
        if line.startswith((b" ", b"\t")) and name:
            fields[name] += f" {text}"
        elif text:
            name, _, value = text.partition(":")
            name = name.lower()
            fields[name] = value.lstrip(" \t")
    return bytes(header), fields


def parse_block_length(header: bytes, fields: Mapping[str, str]) -> int:
    """Validate a WARC header and return the length of its content block in bytes."""
    length = fields.get("content-length", "")
    if not header.startswith(b"WARC/") or not length.isdecimal():
        raise CorruptArchiveError(f"no record starts with {header[:40]!r}")
    return int(length)
