"""Web archives: write pages as WARC records, make each record its own gzip member, index and read them.

Archives that were compressed as one gzip stream cannot be read from the middle.  ``normalise`` inflates each such
file once, writes every record again as a member of its own and keeps a table of their places.
Files are opened through Arrow's file systems, so archives may be on any store that these reach.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import ExitStack

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillsight.llm.durable import durable, small_side

CHUNK = 1 << 20
INDEX = "archive string, position long, length long, record_id string, record_type string"
RECORD = "record_id string, record_type string, target_uri string, payload_bytes long, payload_digest string, refers_to string"


@F.arrow_udf(StringType())
def base32(digests: pa.Array) -> pa.Array:
    """Hexadecimal digests as upper-case base32."""
    return pa.array([None if x is None else base64.b32encode(bytes.fromhex(x)).decode() for x in digests.to_pylist()], pa.string())


def _line(name: str, value: Column) -> Column:
    """A header line, or nothing if the value is null; white space and control characters cannot stand in a value."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"[\x00-\x20\x7F]", ""), F.lit("\r\n")), F.lit(""))


def write_archives(pages: DataFrame, path: str, date: str, least_bytes: int = 0) -> None:
    """Write one WARC record per page, each file as a single gzip stream.

    ``pages`` has ``page_id``, ``url`` and ``html``.  A null html is an empty payload, a null url is left out.
    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the smallest id is a response,
    and the others are revisits that refer to it and leave the payload out.  ``date`` is the capture time.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.octet_length(html).alias("size"), base32(F.sha1(html.cast("binary"))).alias("digest"))
    same = pages.where(F.col("size") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    same = durable(same.where("n > 1").drop("n"))
    joined = pages.join(small_side(same, same.count()), "digest", "left")
    revisit = F.coalesce(F.col("first") != F.col("page_id"), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"), _line("Content-Length", F.col("size").cast("string")), F.lit("\r\n"))
    name = lambda page: F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        _line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _line("WARC-Record-ID", name(F.col("page_id"))),
        _line("WARC-Date", F.lit(date)),
        _line("WARC-Target-URI", F.col("url")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        _line("WARC-Refers-To", F.when(revisit, name(F.col("first")))),
        _line("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.concat(F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("size")), F.lit("\r\n\r\n")),
        http,
        F.when(revisit, "").otherwise(F.col("html")),
    )
    joined.select(record).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def _open(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a path, which may be written as Hadoop does, with one slash after ``file:``."""
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path.removeprefix("file:")
    return pafs.FileSystem.from_uri(path)


def _headers(stream) -> tuple[bytes, dict[str, str]]:
    """The raw header block up to its empty line, and its fields by lower-case name."""
    raw, fields = b"", {}
    while line := stream.readline():
        raw += line
        name, colon, value = line.decode("utf-8", "replace").partition(":")
        if colon and len(raw) > len(line):
            fields[name.strip().lower()] = value.strip()
        if not line.strip() and raw.strip():
            break
        if not raw.strip():
            raw = b""
    return raw, fields


def _rewrite(source: str, folder: str) -> Iterator[tuple]:
    """Rewrite one archive; a second attempt at it writes the same bytes to the same final name."""
    store, path = _open(source)
    target_store, target = _open(f"{folder}/{path.rsplit('/', 1)[-1].split('.')[0]}.warc.gz")
    part = f"{target}.{uuid.uuid4().hex}"
    target_store.create_dir(target.rsplit("/", 1)[0], recursive=True)
    rows = []
    with store.open_input_stream(path, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream, target_store.open_output_stream(part, compression=None) as out:
        while (found := _headers(stream))[0]:
            head, fields = found
            member, start = zlib.compressobj(6, zlib.DEFLATED, 31), out.tell()
            out.write(member.compress(head))
            left = int(fields.get("content-length", 0))
            while left:
                chunk = stream.read(min(left, CHUNK))
                if not chunk:
                    raise ValueError(f"{source}: the record {fields.get('warc-record-id')} is cut off")
                left -= len(chunk)
                out.write(member.compress(chunk))
            out.write(member.compress(b"\r\n\r\n") + member.flush())
            rows.append((f"{folder}/{target.rsplit('/', 1)[-1]}", start, out.tell() - start, fields.get("warc-record-id"), fields.get("warc-type")))
    target_store.move(part, target)
    return iter(rows)


def _table(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(columns, schema, strict=True)], schema=schema)


_INDEX_SCHEMA = pa.schema([("archive", pa.string()), ("position", pa.int64()), ("length", pa.int64()), ("record_id", pa.string()), ("record_type", pa.string())])
_RECORD_SCHEMA = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.string())])


def normalise(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Rewrite all archives in ``source`` to ``folder`` with one gzip member per record; returns the index.

    The index has a row per record: its archive, the position and length of its member, its id and type.  It is
    also written to ``folder``/index as Parquet.  Each file is read as a stream by one task, of which only a
    chunk is held at a time.  Archives that already have a member per record come out the same way.
    """

    def rewrite(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                yield _table(_rewrite(path, folder), _INDEX_SCHEMA)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path")
    names = durable(files)
    spread = names.repartitionByRange(max(1, names.count()), "path")
    spread.mapInArrow(rewrite, INDEX).write.parquet(f"{folder}/index")
    return spark.read.schema(INDEX).parquet(f"{folder}/index")


def _read(rows: Iterable[dict]) -> Iterator[tuple]:
    with ExitStack() as files:
        name, source = None, None
        for row in rows:
            if row["archive"] != name:
                files.close()
                name = row["archive"]
                store, path = _open(name)
                source = files.enter_context(store.open_input_file(path))
            source.seek(row["position"])
            with gzip.GzipFile(fileobj=pa.BufferReader(source.read(row["length"]))) as stream:
                _, fields = _headers(stream)
                block = stream.read(int(fields.get("content-length", 0)))
            head, _, payload = block.partition(b"\r\n\r\n") if "application/http" in fields.get("content-type", "") else (b"", b"", block)
            size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
            stated = fields.get("warc-payload-digest", "").removeprefix("sha1:")
            if fields.get("warc-type") == "revisit":
                lengths = [x.split(b":")[1] for x in head.split(b"\r\n") if x.lower().startswith(b"content-length:")]
                size, digest = int(lengths[0]) if lengths else None, stated or None
            elif stated and stated != digest:
                raise ValueError(f"{name}: the payload of {fields.get('warc-record-id')} does not match its digest")
            yield fields.get("warc-record-id"), fields.get("warc-type"), fields.get("warc-target-uri"), size, digest, fields.get("warc-refers-to")


def read_records(index: DataFrame) -> DataFrame:
    """Read the records that ``index`` lists, each from its own gzip member, and check their digests.

    Returns each record's id, type, address, the size and SHA-1 digest (base32) of its full payload, and the record
    it refers to.  For a revisit, size and digest are those that it states for the payload it left out.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _table(_read(batch.to_pylist()), _RECORD_SCHEMA)

    return index.select("archive", "position", "length").mapInArrow(read, RECORD)
