"""WARC archives that store each payload once: repeated captures become revisit records.

Headers (ids, sizes and digests) are grouped by payload digest, every repeated
payload is resolved to one original response, and fresh records are written; the
payloads stay where they are read unless very many of them repeat.  Payloads are UTF-8 text and a
WARC record ends with two line ends, so Spark's text writer, with that line end,
writes the archives to any storage it knows.  They are read back record by
record, by the lengths their headers state.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from periodica.llm.batches import joinable
from periodica.operators.joins import broadcast_if_bounded

END = "\r\n"
RECORD_END = END * 2
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ID_PREFIX = "urn:capture:"
RECORD_DDL = ("record_id string, url string, record_type string, refers_to string, "
              "payload_bytes bigint, payload_digest string")
RECORD = pa.schema([("record_id", pa.string()), ("url", pa.string()), ("record_type", pa.string()),
                    ("refers_to", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])


def resolve_revisits(pages: DataFrame, min_bytes: int = 1000, id_col: str = "page_id", url_col: str = "url",
                     html_col: str = "html") -> DataFrame:
    """Captures (id, url, payload, bytes, digest) with ``original``: the id of the response that a revisit repeats.

    Of captures with one payload of at least ``min_bytes`` bytes the largest id is
    the response; ``original`` is null for it and for all smaller payloads.
    """
    payload = F.coalesce(F.col(html_col).cast("string"), F.lit(""))
    captures = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"),
                            F.octet_length(payload).cast("bigint").alias("bytes"), F.sha1(payload.cast("binary")).alias("digest"))
    originals = (captures.filter(F.col("bytes") >= min_bytes).groupBy("digest")
                 .agg(F.max("id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n").checkpoint())
    return (captures.join(broadcast_if_bounded(joinable(originals), max_rows=500_000), "digest", "left")
            .withColumn("original", F.when(F.col("id") != F.col("first"), F.col("first"))).drop("first"))


def record_text(date: str | None = None) -> Column:
    """A capture (columns of ``resolve_revisits``) as one WARC record without its final line ends."""
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    revisit = F.col("original").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "),
                    F.col("bytes").cast("string"), F.lit(RECORD_END))
    length = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("bytes"))

    def field(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{END}{name}: "), value), F.lit(""))

    # A line end inside a URL would end its header early.
    url = F.regexp_replace("url", r"[\x00-\x20\x7F]+", "%20")
    return F.concat(
        F.lit("WARC/1.1"),
        field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", F.concat(F.lit(f"<{ID_PREFIX}"), F.col("id").cast("string"), F.lit(">"))),
        field("WARC-Date", F.lit(date)),
        field("WARC-Target-URI", url),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        field("WARC-Refers-To", F.concat(F.lit(f"<{ID_PREFIX}"), F.col("original").cast("string"), F.lit(">"))),
        field("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
        field("Content-Type", F.lit("application/http; msgtype=response")),
        field("Content-Length", length.cast("string")),
        F.lit(RECORD_END), http, F.when(revisit, "").otherwise(F.col("payload")))


def write_archives(captures: DataFrame, path: str, records_per_file: int = 1000, bytes_per_file: int = 512 << 20) -> None:
    """Write resolved captures as gzip-compressed WARC files below ``path``, a folder that must not exist yet.

    A file takes fewer records if they are so large that it might pass ``bytes_per_file``.
    """
    largest = captures.agg(F.max("bytes")).first()[0] or 0
    records_per_file = max(1, min(records_per_file, bytes_per_file // max(largest, 1)))
    (captures.select(record_text().alias("value")).write.option("lineSep", RECORD_END)
     .option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(path))


def parse_records(archive: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields in lower case, block) of every record, by the lengths stated in the headers."""
    while version := archive.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {version[:80]!r}")
        fields = {}
        while line := archive.readline().rstrip(b"\r\n"):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.lower()] = value.strip()
        block = archive.read(int(fields["content-length"]))
        if archive.read(len(RECORD_END)) != RECORD_END.encode():
            raise ValueError(f"record {fields.get('warc-record-id')} is longer or shorter than its header says")
        yield fields, block


def _id(value: str | None) -> str | None:
    return value.removeprefix(f"<{ID_PREFIX}").removesuffix(">") if value else None


def summarize(fields: dict[str, str], block: bytes) -> tuple:
    """The columns of ``RECORD``; a response's size and digest are taken from its payload, a revisit's from its headers."""
    http, _, payload = block.partition(RECORD_END.encode())
    revisit = fields["warc-type"] == "revisit"
    size = int(http.rpartition(b"Content-Length: ")[2]) if revisit else len(payload)
    digest = fields["warc-payload-digest"].removeprefix("sha1:") if revisit else hashlib.sha1(payload).hexdigest()
    return (_id(fields["warc-record-id"]), fields.get("warc-target-uri"), fields["warc-type"],
            _id(fields.get("warc-refers-to")), size, digest)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives below ``path``: ids, URL, type, payload size and digest."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                with gzip.open(io.BytesIO(content.as_py())) as archive:
                    rows = [summarize(*record) for record in parse_records(archive)]
                yield pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in
                                                  zip(zip(*rows), RECORD, strict=True)] if rows else
                                                 [pa.array([], field.type) for field in RECORD], schema=RECORD)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(read, RECORD_DDL)


def archive_pages(pages: DataFrame, path: str, min_bytes: int = 1000, **columns: str) -> DataFrame:
    """Write every page to deduplicated archives below ``path`` and return what the archives hold.

    Null html is an empty payload; a null URL leaves out its header; repeated
    rows are records of their own; an empty table makes an archive without records.
    """
    write_archives(resolve_revisits(pages, min_bytes, **columns), path)
    return read_archives(pages.sparkSession, path)
