"""Web pages as WARC archives that can be read record by record.

Crawlers often compress a whole archive as one gzip stream, which can only be read from its start. The
normaliser inflates such a stream once, writes every record as a gzip member of its own and puts the
members' offsets into an index file beside the archive (``.idx``, one JSON object a line). Afterwards any
record can be read alone.

Pages with equal payloads are stored once: the page with the smallest id as ``response``, the others as
``revisit`` records that refer to it and carry its digest and length, but no payload.

Tasks open archives through Arrow's file systems, so they may lie in any shared store Arrow knows. A
task that runs twice writes under another name; only the files named in the returned tables count.
Memory is bounded by the longest record.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdrecon.llm.common import order_id, slices, written
from herdrecon.session import fresh_path

GZIP = 31  # zlib's window bits for a gzip header
ARCHIVE_BYTES = 256 << 20  # records' bytes per archive, before compression
LEAST_SHARED_BYTES = 100
_READ = 1 << 20
_END = b"\r\n\r\n"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record: the HTTP header and, unless it is a revisit, the payload."""
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode() + _END
    block = http if refers_to is not None else http + payload
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": name(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url or name(page_id)[1:-1]),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        head |= {"WARC-Refers-To": name(refers_to),
                 "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    return "\r\n".join(["WARC/1.1", *(f"{k}: {v}" for k, v in head.items())]).encode() + _END + block + _END


def _headers(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def _written_archives(batches: Iterator[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    """Write the pages of a task as archives of one gzip stream each."""
    stream, paths = None, []
    for batch in slices(batches, "html"):
        for row in batch.to_pylist():
            if stream is None:
                system, root = _open(folder)
                system.create_dir(root, recursive=True)
                name, size, packer = f"pages-{uuid.uuid4().hex}.warc.gz", 0, zlib.compressobj(1, wbits=GZIP)
                stream = system.open_output_stream(f"{root}/{name}", compression=None)
            data = record(row["page_id"], row["url"], (row["html"] or "").encode(), row["digest"], row["refers_to"], date)
            stream.write(packer.compress(data))
            size += len(data)
            if size >= ARCHIVE_BYTES:
                stream.write(packer.flush())
                stream.close()
                stream = None
                paths.append(f"{folder}/{name}")
    if stream is not None:
        stream.write(packer.flush())
        stream.close()
        paths.append(f"{folder}/{name}")
    yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string())], names=["path"])


def inflated(file) -> Iterator[bytes]:
    """The content of a gzip file of one or several members, piece by piece."""
    unpacker, data = zlib.decompressobj(GZIP), b""
    while data := data or file.read(_READ):
        if unpacker.eof:
            unpacker = zlib.decompressobj(GZIP)
        piece = unpacker.decompress(data, _READ)
        data = unpacker.unused_data if unpacker.eof else unpacker.unconsumed_tail
        yield piece
    if not unpacker.eof:
        yield unpacker.flush()
        if not unpacker.eof:
            raise EOFError("the archive ends inside a gzip member")


def records(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Each record of an inflated archive with its headers; its bytes are passed on unchanged."""
    kept = bytearray()
    for piece in pieces:
        kept += piece
        start = 0
        while (at := kept.find(_END, start)) >= 0:
            headers = _headers(bytes(kept[start:at]))
            end = at + 2 * len(_END) + int(headers["Content-Length"])
            if len(kept) < end:
                break
            yield headers, bytes(kept[start:end])
            start = end
        del kept[:start]
    if kept:
        raise EOFError("the archive ends inside a record")


def _normalised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rewrite archives with one member per record and an index beside them."""
    for batch in batches:
        done = []
        for path in batch.column("path").to_pylist():
            system, source = _open(path)
            name = f"{path.removesuffix('.warc.gz')}-records-{uuid.uuid4().hex[:8]}.warc.gz"
            target, offset = _open(name)[1], 0
            with (system.open_input_stream(source, compression=None) as file,
                  system.open_output_stream(target, compression=None) as out,
                  system.open_output_stream(f"{target}.idx") as index):
                for headers, data in records(inflated(file)):
                    packer = zlib.compressobj(6, wbits=GZIP)
                    member = packer.compress(data) + packer.flush()
                    out.write(member)
                    entry = {"record": headers["WARC-Record-ID"], "offset": offset, "length": len(member)}
                    index.write(json.dumps(entry).encode() + b"\n")
                    offset += len(member)
            done.append(name)
        yield pa.RecordBatch.from_arrays([pa.array(done, pa.string())], names=["path"])


def indexed_records(path: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Read every record of a normalised archive by its index entry."""
    system, source = _open(path)
    with system.open_input_stream(f"{source}.idx") as index, system.open_input_file(source) as file:
        rest = b""
        while piece := index.read(_READ):
            *lines, rest = (rest + piece).split(b"\n")
            for entry in map(json.loads, lines):
                file.seek(entry["offset"])
                yield next(records(iter([zlib.decompress(file.read(entry["length"]), GZIP)])))


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = lambda name: int(name[10:-1]) if len(name) > 11 else None
    columns = {"page_id": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(),
               "record_type": pa.string(), "refers_to": pa.int64()}
    schema, rows = pa.schema(list(columns.items())), []
    for batch in batches:
        for path in batch.column("path").to_pylist():
            for headers, data in indexed_records(path):
                block = data[data.index(_END) + len(_END):-len(_END)]
                http, _, payload = block.partition(_END)
                kind, digest = headers["WARC-Type"], headers["WARC-Payload-Digest"].removeprefix("sha256:")
                if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
                    raise ValueError(f"{path}: the payload of {headers['WARC-Record-ID']} doesn't match its digest")
                rows.append((number(headers["WARC-Record-ID"]), int(_headers(http)["Content-Length"]), digest, kind,
                             number(headers["WARC-Refers-To"]) if kind == "revisit" else None))
                if len(rows) == 10_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
                    rows = []
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)


def write_archives(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write all pages (``page_id``, ``url``, ``html``) as one-stream archives; returns their ``path``s.

    Payloads of fewer than ``LEAST_SHARED_BYTES`` bytes are never shared. A null html is an empty
    payload. A page without an id is written after all others in rank; repeated rows of the smallest id are all
    responses. Other columns are ignored.
    """
    hashed = pages.select("page_id", order_id("page_id").alias("id"), "url", "html",
                          F.sha2(F.coalesce("html", F.lit("")).cast("binary"), 256).alias("digest"),
                          F.coalesce(F.octet_length("html"), F.lit(0)).alias("bytes"))
    shared = written(hashed.where(F.col("bytes") >= LEAST_SHARED_BYTES).groupBy("digest")
                     .agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
                     .where("last_id > first_id").select("digest", "first_id"), "shared-payloads")
    refers = F.when(F.col("id") > F.col("first_id"), F.col("first_id"))
    rows = hashed.join(shared, "digest", "left").select("page_id", "url", "html", "digest", refers.alias("refers_to"))
    return written(rows.mapInArrow(lambda it: _written_archives(it, folder, date), "path string"), "archives")


def normalise_archives(archives: DataFrame) -> DataFrame:
    """Rewrite the archives at ``path`` so that each record can be read alone; returns the new ``path``s."""
    spread = archives.select("path").repartition(max(1, archives.count()))
    return written(spread.mapInArrow(_normalised, "path string"), "normalised-archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per record: ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``.

    Payloads are checked against their digests; a mismatch or a cut file fails the job.
    """
    return archives.select("path").mapInArrow(
        _read_back, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archived(pages: DataFrame) -> DataFrame:
    """Write the pages to new archives below the work folder, normalise them and read all records back."""
    folder = fresh_path(pages.sparkSession, "warc")
    return read_archives(normalise_archives(write_archives(pages, folder)))
