"""Derive metadata and plain-text conversion records from the responses of a web archive (WARC 1.1)."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from loanloom.functions.columns import column
from loanloom.llm.batches import make_text_udf
from loanloom.llm.frames import make_unique_column_name, bind_once, with_struct_fields
from loanloom.llm.web_responses import headers_to_dict, describe_response, split_message
from loanloom.sources.files import escape_glob

CRLF = "\r\n"
RECORDS_PER_BATCH = 256
# Records that declare a larger Content-Length are reported as corrupt, so no task allocates that much memory.
MAX_RECORD_BYTES = 1 << 30

# The base32 alphabets used by Spark's `conv` and by RFC 4648.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

_HEADERS_TYPE = "array<struct<name: string, value: string>>"
_RESPONSE_SCHEMA = (
    f"type string, id string, uri string, date string, headers {_HEADERS_TYPE}, block_digest string, "
    f"status_line string, http_headers {_HEADERS_TYPE}, payload_digest string, digests_match boolean, "
    "title string, links array<string>, text string, problem string"
)


def derive_records(records: DataFrame, record_column: str = "record") -> DataFrame:
    """Derive a `metadata` record from each response, plus a `conversion` record for HTML or plain text.

    The metadata is JSON with the source's WARC and HTTP headers in their original order, its digests, title
    and links. The conversion is the page's full visible text. Both refer to the source's record id, keep
    its target URI and date, and reference each other through `WARC-Concurrent-To`. Their ids are derived
    from the source id, so reruns and duplicate rows produce identical records.

    Each output row has the remaining source columns, followed by `warc_type`, `record_id`, `refers_to`,
    `target_uri`, `source_payload_digest`, `source_digests_match`, `block_digest`, `content_length`, the
    serialized `record` and `problem`. Existing columns with these names are overwritten.

    Other record types are skipped. A null, empty or malformed record yields one row with `problem` set and
    a null `record`; a response with unreadable content yields its metadata with `problem` set. A mismatched
    digest is kept and flagged. An empty page yields an empty conversion, and empty input yields no rows.
    """
    arrow_type = to_arrow_type(StructType.fromDDL(_RESPONSE_SCHEMA))
    parse_udf = make_text_udf(
        lambda raw: pa.array(list(map(describe_response, raw.to_pylist())), arrow_type),
        _RESPONSE_SCHEMA,
    )
    source_column = make_unique_column_name(records, "source")
    derived_column = make_unique_column_name(records, "part")
    source = F.col(source_column)
    derived = F.col(derived_column)
    derived_df = (
        records.withColumn(
            source_column, parse_udf(column(record_column).cast("binary"))
        )
        .drop(record_column)
        .where(F.coalesce(source["type"] == "response", F.lit(True)))
        .withColumn(derived_column, F.explode_outer(_build_derived_fields(source)))
    )
    headers = {
        "WARC-Type": derived["type"],
        "WARC-Record-ID": derived["id"],
        "WARC-Date": source["date"],
        "WARC-Target-URI": source["uri"],
        "WARC-Refers-To": source["id"],
        "WARC-Concurrent-To": derived["sibling"],
        "WARC-Block-Digest": derived["digest"],
        "Content-Type": derived["content_type"],
    }
    result = F.struct(
        derived["type"].alias("warc_type"),
        derived["id"].alias("record_id"),
        source["id"].alias("refers_to"),
        source["uri"].alias("target_uri"),
        source["payload_digest"].alias("source_payload_digest"),
        source["digests_match"].alias("source_digests_match"),
        derived["digest"].alias("block_digest"),
        F.length(derived["block"]).cast("long").alias("content_length"),
        serialize_record(headers, derived["block"]).alias("record"),
        source["problem"].alias("problem"),
    )
    return with_struct_fields(derived_df, result).drop(source_column, derived_column)


def _build_derived_fields(source: Column) -> Column:
    """Build an array with the type, ids, block and digest of each record derived from a parsed response."""
    has_text = source["text"].isNotNull()
    ids = {
        warc_type: make_record_id(F.concat(F.lit(warc_type), source["id"]))
        for warc_type in ("metadata", "conversion")
    }

    def build_record(
        warc_type: str, sibling_id: Column, content_type: str, content: Column
    ) -> Column:
        fields = {
            "type": F.lit(warc_type),
            "id": ids[warc_type],
            "sibling": sibling_id,
            "content_type": F.lit(content_type),
        }
        return bind_once(
            content.cast("binary"),
            lambda block: _to_named_struct(
                **fields, block=block, digest=sha1_digest(block)
            ),
        )

    metadata_struct = _to_named_struct(
        warc=_to_named_struct(
            headers=source["headers"], block_digest=source["block_digest"]
        ),
        http=_to_named_struct(
            status_line=source["status_line"],
            headers=source["http_headers"],
            payload_digest=source["payload_digest"],
        ),
        digests_match=source["digests_match"],
        page=_to_named_struct(title=source["title"], links=source["links"]),
    )
    metadata = build_record(
        "metadata",
        F.when(has_text, ids["conversion"]),
        "application/json",
        F.to_json(metadata_struct),
    )
    conversion = build_record(
        "conversion", ids["metadata"], "text/plain; charset=utf-8", source["text"]
    )
    return F.array_compact(
        F.array(
            F.when(source["headers"].isNotNull(), metadata),
            F.when(has_text, conversion),
        )
    )


def _to_named_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def serialize_record(headers: dict[str, Column], block: Column) -> Column:
    """Serialize a WARC record to bytes.

    Null headers are omitted, and line breaks in header values become spaces to prevent header injection.
    """
    lines = [
        F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"[\r\n]", " "))
        for name, value in headers.items()
    ]
    length_line = F.concat(F.lit("Content-Length: "), F.length(block))
    header = F.concat_ws(CRLF, F.lit("WARC/1.1"), *lines, length_line, F.lit(CRLF))
    return F.concat(header.cast("binary"), block, F.lit(2 * CRLF).cast("binary"))


def sha1_digest(content: Column) -> Column:
    """Return the SHA-1 digest in the conventional WARC format, `sha1:<base32>`."""

    def hex_to_base32(hex_digest: Column) -> Column:
        return F.concat(
            *(
                F.lpad(F.conv(hex_digest.substr(start, 10), 16, 32), 8, "0")
                for start in (1, 11, 21, 31)
            )
        )

    return F.concat(
        F.lit("sha1:"),
        F.translate(
            bind_once(F.sha1(content), hex_to_base32), _CONV_DIGITS, _BASE32_DIGITS
        ),
    )


def make_record_id(name: Column) -> Column:
    """Build a deterministic record id from a hash of `name`, formatted as a version 8 UUID."""
    return F.regexp_replace(
        F.sha1(name),
        "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*",
        "<urn:uuid:$1-$2-8$3-a$4-$5>",
    )


def write_archives(
    records: DataFrame, output_dir: str, compression: str = "gzip"
) -> None:
    """Write the non-null values of the `record` column to a new directory, one archive per task."""
    # The text writer passes bytes through unchanged and appends each record's final newline.
    trimmed_record = F.substring("record", 1, F.length("record") - 1).cast("string")
    records.dropna(subset="record").select(trimmed_record).write.text(
        output_dir, compression, lineSep="\n"
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped archives under `path` into rows of file `path` and `record` bytes.

    A task holds one raw file in memory and decompresses it record by record. Spark rejects files over 2 GB,
    twice the typical archive size. The start of each corrupt section is emitted as a row, which
    `derive_records` reports. Reading resumes at the next record unless the gzip stream itself is corrupt.
    """

    def split_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                records = _iter_records(content.as_buffer())
                while chunk := list(islice(records, RECORDS_PER_BATCH)):
                    yield pa.record_batch(
                        {"path": [file_path] * len(chunk), "record": chunk}
                    )

    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(escape_glob(path))
    )
    return files.select("path", "content").mapInArrow(
        split_archives, "path string, record binary"
    )


def _iter_records(content: pa.Buffer) -> Iterator[bytes]:
    stream = io.BufferedReader(pa.BufferReader(content))
    if stream.peek(2).startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    lines: list[bytes] = []
    in_corrupt_record = False
    try:
        for line in stream:
            if line.startswith(b"WARC/"):
                if lines:
                    yield b"".join(lines)
                lines, in_corrupt_record = [line], False
            elif lines and line in (b"\n", b"\r\n"):
                header = b"".join([*lines, line])
                block = _read_block(stream, header)
                lines, in_corrupt_record = [], block is None
                yield header if in_corrupt_record else header + block + b"\r\n\r\n"
            elif lines or (line.strip() and not in_corrupt_record):
                lines.append(line)
    except (EOFError, gzip.BadGzipFile, zlib.error):
        lines.append(b"")
    if lines:
        yield b"".join(lines)


def _read_block(stream: io.BufferedIOBase, header: bytes) -> bytes | None:
    """Read the content block. Return None if `header` or its Content-Length is invalid, or the file is truncated."""
    length = headers_to_dict(split_message(header)[1]).get("content-length", "")
    if (
        not header.startswith(b"WARC/")
        or not re.fullmatch(r"\d{1,20}", length)
        or int(length) > MAX_RECORD_BYTES
    ):
        return None
    block = stream.read(int(length))
    return block if len(block) == int(length) else None
