"""Write, normalise and read web archives.

An archive stored as a single gzip stream is not splittable: one task must read it from the start.
Normalising decompresses it once, rewrites each record as a separate gzip member, and stores the
member offsets in a sidecar index. Any task can then fetch any record, and filtering the index
avoids reading unneeded records.

Folders must be shared by all executors, on a file system that both Spark and PyArrow can access.
"""

import gzip
import hashlib
import io
import json
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain, groupby
from typing import BinaryIO

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.llm import warc_format
from reelwise.llm.batches import map_partition_rows
from reelwise.llm.expressions import null_to_empty
from reelwise.llm.warc_format import DamagedArchiveError
from reelwise.session import full_width
from reelwise.sources import files
from reelwise.sources.sinks import literal_frame, saved

INDEX_SUFFIX = ".index.jsonl"
_IDENTITY_SCHEMA = "record_type string, record_id string, url string"
_INDEX_SCHEMA = f"archive string, offset long, length long, {_IDENTITY_SCHEMA}"
_RECORD_SCHEMA = f"""{_IDENTITY_SCHEMA}, page_id long, refers_to_record string,
    payload binary, payload_bytes long, payload_digest string"""
# The standard WARC profile for a revisit whose payload is identical to an earlier record's.
_REVISIT_PROFILE_URI = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 2**30,
    level: int = 1,
) -> DataFrame:
    """Write one record per page to a new folder, as single-stream archives at gzip ``level``.

    Returns ``path, n_records`` per archive. Files roll over after ``archive_bytes`` uncompressed
    bytes. Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    largest ``page_id`` is written as a response and the others as revisits of it, with no payload.

    The payload is the full HTML in UTF-8, or empty if null. A null id or URL omits that header,
    and null ids sort lowest. Every row produces a record; rows tied for the largest id are all
    responses. Other columns are ignored, and empty input writes no archive.
    """
    if files.list_folder(pages.sparkSession, folder):
        raise FileExistsError(f"{folder} is not empty")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for file_index, first_row in enumerate(rows):
            path = f"{folder}/pages-{TaskContext.get().partitionId():06d}-{file_index:04d}.warc.gz"
            n_records = n_bytes = 0
            with (
                warc_format.published(path) as out,
                gzip.GzipFile("", "wb", level, out) as stream,
            ):
                for row in chain([first_row], rows):
                    n_records, n_bytes = n_records + 1, n_bytes + stream.write(
                        _format_page_record(row, date)
                    )
                    if n_bytes >= archive_bytes:
                        break
            yield {"path": path, "n_records": n_records}

    marked_pages = _mark_revisits(pages, min_revisit_bytes)
    return saved(
        map_partition_rows(marked_pages, write_partition, "path string, n_records long")
    )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path`` of every ``.warc`` and ``.warc.gz`` file under a folder."""
    options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": True}
    return spark.read.load(folder, "binaryFile", **options).select("path")


def normalise_archives(archives: DataFrame, folder: str, level: int = 4) -> DataFrame:
    """Rewrite and index the archives at ``path`` into ``folder``, with one gzip member per record.

    Returns ``source, path, n_records, error``. Headers and blocks are copied byte for byte, and a
    task holds one compressed record in memory at a time. For a corrupt archive, records before the
    corruption are kept and ``error`` describes the failure; otherwise ``error`` is null. An empty
    file produces an empty archive. Null and duplicate paths are skipped, other columns are ignored,
    and a rerun overwrites its own output files.
    """

    def normalise_partition(rows: Iterator[dict]) -> Iterator[dict]:
        return (_normalise_archive(row["path"], folder, level) for row in rows)

    paths = archives.select("path").dropna().distinct()
    repartitioned = paths.repartition(full_width(archives.sparkSession))
    schema = "source string, path string, n_records long, error string"
    return saved(map_partition_rows(repartitioned, normalise_partition, schema))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``path, offset, length, record_type, record_id, url`` for each normalised record."""
    if files.exists(spark, folder):
        options = {"pathGlobFilter": f"*{INDEX_SUFFIX}", "mode": "FAILFAST"}
        entries = spark.read.load(folder, "json", _INDEX_SCHEMA, **options)
    else:
        entries = literal_frame(spark, [], _INDEX_SCHEMA)
    path = F.concat(F.lit(f"{folder}/"), "archive")
    return entries.select(path.alias("path"), "*").drop("archive")


def read_records(index: DataFrame, with_payload: bool = True) -> DataFrame:
    """Fetch the records referenced by the given index rows.

    Returns ``record_type, record_id, url, page_id, refers_to_record, payload`` and the
    ``payload_bytes`` and ``payload_digest`` of the stored payload, which is empty for a revisit.
    """

    def read_partition(entries: Iterator[dict]) -> Iterator[dict]:
        for path, members in groupby(entries, lambda entry: entry["path"]):
            with warc_format.open_file(path) as archive:
                for member in members:
                    record = _parse_member(
                        archive.read_at(member["length"], member["offset"])
                    )
                    yield record if with_payload else record | {"payload": None}

    return map_partition_rows(
        index.select("path", "offset", "length"), read_partition, _RECORD_SCHEMA
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return ``page_id, payload_bytes, payload_digest, record_type, refers_to, url`` per capture.

    A revisit takes its size and digest from the referenced response, and ``refers_to`` is that
    response's page id; all three are null if the response is missing. Records other than responses
    and revisits are dropped.
    """
    records = saved(records.drop("payload"))
    responses = records.filter("record_type = 'response'")
    originals = responses.selectExpr(
        "record_id AS refers_to_record",
        "page_id AS refers_to",
        "payload_bytes",
        "payload_digest",
    )
    revisits = records.filter("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    resolved = revisits.join(saved(originals.distinct()), "refers_to_record", "left")
    return responses.unionByName(resolved, allowMissingColumns=True).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def _mark_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return ``page_id, url, payload`` and, for revisits, the ``original`` page's id."""
    payloads = pages.select(
        "page_id", "url", null_to_empty("html").cast("binary").alias("payload")
    )
    payloads = payloads.withColumn("digest", F.unhex(F.sha2("payload", 256)))
    duplicate_digests = (
        payloads.filter(F.length("payload") >= min_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("largest"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    return payloads.join(
        saved(duplicate_digests.drop("n")), "digest", "left"
    ).selectExpr(
        "page_id",
        "url",
        "payload",
        "IF(largest <=> page_id, NULL, largest) AS original",
    )


def _format_page_record(row: dict, date: str) -> bytes:
    payload = row["payload"]
    original_id = row["original"]
    digest = warc_format.payload_digest(payload)

    def make_record_id(page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}.{digest}').urn}>"

    headers = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": make_record_id(row["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": row["url"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": row["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    http_headers += b"Content-Length: %d\r\n\r\n" % len(payload)
    if original_id is None:
        return warc_format.format_record(headers, http_headers + payload)
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE_URI,
        "WARC-Refers-To": make_record_id(original_id),
    }
    return warc_format.format_record(headers | revisit_headers, http_headers)


def _normalise_archive(source: str, folder: str, level: int) -> dict:
    # Add a hash of the source path, since archives in different folders may share a name.
    stem = (
        source.rpartition("/")[2].removesuffix(".gz").removesuffix(".warc").lstrip("._")
    )
    name = f"{stem}-{hashlib.sha256(source.encode()).hexdigest()[:16]}.warc.gz"
    path = f"{folder}/{name}"
    offset = 0
    n_records = 0
    error = None
    with (
        warc_format.inflated(source) as stream,
        warc_format.published(path + INDEX_SUFFIX) as index,
        warc_format.published(path) as archive,
    ):
        try:
            for fields, member in _iter_gzip_members(stream, level):
                location = {"archive": name, "offset": offset, "length": len(member)}
                index.write(
                    json.dumps(location | _extract_identity_fields(fields)).encode()
                    + b"\n"
                )
                offset, n_records = offset + archive.write(member), n_records + 1
        except (DamagedArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
            error = str(exc)
    return {"source": source, "path": path, "n_records": n_records, "error": error}


def _iter_gzip_members(
    stream: BinaryIO, level: int
) -> Iterator[tuple[dict[str, str], bytes]]:
    while header := warc_format.read_header(stream):
        raw, fields = header
        compressor = zlib.compressobj(level, wbits=16 + zlib.MAX_WBITS)
        chunks = chain(
            [raw], warc_format.read_block(stream, fields), [warc_format.END_OF_RECORD]
        )
        yield fields, b"".join([*map(compressor.compress, chunks), compressor.flush()])


def _extract_identity_fields(fields: dict[str, str]) -> dict:
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "url": fields.get("warc-target-uri"),
    }


def _parse_member(member: bytes) -> dict:
    stream = io.BytesIO(gzip.decompress(member))
    if not (header := warc_format.read_header(stream)):
        raise DamagedArchiveError("the index points beyond the end of its archive")
    fields = header[1]
    payload = warc_format.extract_payload(
        b"".join(warc_format.read_block(stream, fields)), fields
    )
    return _extract_identity_fields(fields) | {
        "page_id": int(fields["page-id"]) if "page-id" in fields else None,
        "refers_to_record": fields.get("warc-refers-to"),
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": warc_format.payload_digest(payload),
    }
