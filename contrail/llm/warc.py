"""Write web archives, make them seekable, and read them back.

Archives are first written as one gzip stream per file, as many crawlers do. The normaliser
inflates such a stream once, from start to end, and rewrites every record as a gzip member
of its own, with a sidecar file that lists where each one lies. Single records can then be read by offset.
"""

from __future__ import annotations

import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.columns import persisted
from contrail.session import fresh_folder
from contrail.sources.files import open_folder

#: Payloads of fewer bytes are stored again, not replaced by a reference.
MIN_REVISIT_BYTES = 1000
_GZIP = 16 + zlib.MAX_WBITS
_LEVEL = 3
_BUFFER = 1 << 20
_ID = "urn:record:"
_DATE = "1970-01-01T00:00:00Z"


def _record(row: dict) -> bytes:
    """One WARC record; a revisit keeps the HTTP head with the length of the payload it refers to."""
    payload = b"" if row["refers_to"] is not None else row["payload"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    fields = [("WARC-Type", "response" if row["refers_to"] is None else "revisit"),
              ("WARC-Record-ID", f"<{_ID}{'' if row['id'] is None else row['id']}>"), ("WARC-Date", _DATE),
              ("WARC-Target-URI", " ".join((row["url"] or "").split())), ("WARC-Payload-Digest", f"sha1:{row['payload_digest']}")]
    if row["refers_to"] is not None:
        fields += [("WARC-Refers-To", f"<{_ID}{row['refers_to']}>"),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(http) + len(payload)))]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    return head.encode() + http + payload + b"\r\n\r\n"


def _inflated(stream: BinaryIO) -> Iterator[bytes]:
    """Decompressed parts of a gzip file of one or many members, in bounded pieces."""
    inflater = zlib.decompressobj(_GZIP)
    while data := stream.read(_BUFFER):
        while data:
            yield inflater.decompress(data, _BUFFER)
            data = inflater.unconsumed_tail or inflater.unused_data
            if inflater.eof:
                inflater = zlib.decompressobj(_GZIP)


def _split_records(parts: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and whole bytes of each record of an inflated archive."""
    held = bytearray()
    needed, fields = 0, {}
    for part in parts:
        held += part
        while True:
            if not needed:
                end = held.find(b"\r\n\r\n")
                if end < 0:
                    break
                lines = held[:end].decode().split("\r\n")[1:]
                fields = dict(line.split(": ", 1) if ": " in line else (line.rstrip(":"), "") for line in lines)
                needed = end + 4 + int(fields["Content-Length"]) + 4
            if len(held) < needed:
                break
            yield fields, bytes(held[:needed])
            del held[:needed]
            needed = 0
    if held:
        raise ValueError("archive ends inside a record")


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write one single-stream archive per partition; returns the ``path`` of each.

    ``records`` has ``id``, ``url``, ``payload`` (binary), ``payload_bytes``, ``payload_digest`` and ``refers_to``. A repeated task
    writes to a new name, and only names that a finished task has reported are ever read.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        store.create_dir(root, recursive=True)
        path = f"{root}/{uuid.uuid4().hex}.warc.gz"
        deflater = zlib.compressobj(_LEVEL, zlib.DEFLATED, _GZIP)
        with store.open_output_stream(path, compression=None) as out:
            for batch in batches:
                for row in batch.to_pylist():
                    out.write(deflater.compress(_record(row)))
            out.write(deflater.flush())
        yield pa.RecordBatch.from_arrays([pa.array([path])], names=["path"])

    return persisted(records.mapInArrow(write, "path string"), "archive-list")


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite every record of the archives as its own gzip member.

    Returns the index: ``path`` of the new archive, ``offset`` and ``length`` of each member. The same lines
    are written beside each archive, to a file with the ending ``.index``.
    """
    def normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = open_folder(folder)
        for path in (value.as_py() for batch in batches for value in batch.column("path")):
            target = f"{path.removesuffix('.warc.gz')}-{uuid.uuid4().hex}.members.warc.gz"
            offset, places = 0, []
            with (store.open_input_stream(path, compression=None) as stream,
                  store.open_output_stream(target, compression=None) as out,
                  store.open_output_stream(f"{target}.index", compression=None) as index):
                for fields, record in _split_records(_inflated(stream)):
                    deflater = zlib.compressobj(_LEVEL, zlib.DEFLATED, _GZIP)
                    member = deflater.compress(record) + deflater.flush()
                    out.write(member)
                    line = {"id": fields["WARC-Record-ID"], "type": fields["WARC-Type"], "offset": offset, "length": len(member)}
                    index.write((json.dumps(line) + "\n").encode())
                    places.append((offset, len(member)))
                    offset += len(member)
            yield pa.RecordBatch.from_arrays([pa.array([target] * len(places), pa.string()), pa.array([a for a, _ in places], pa.int64()),
                                              pa.array([b for _, b in places], pa.int64())], names=["path", "offset", "length"])

    spread = archives.repartition(max(1, archives.count()))
    return persisted(spread.mapInArrow(normalise, "path string, offset long, length long"), "archive-index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the indexed members one by one.

    Returns ``id``, ``url``, ``record_type``, ``refers_to``, ``payload`` (null for revisits), ``payload_bytes`` and ``payload_digest``;
    length and digest of a response are taken from the payload itself.
    """
    def parse(member: bytes) -> dict:
        ((fields, record),) = _split_records(iter([zlib.decompress(member, _GZIP)]))
        http = record.index(b"\r\n\r\n") + 4
        body = record.index(b"\r\n\r\n", http) + 4
        revisit = fields["WARC-Type"] == "revisit"
        payload = None if revisit else record[body:-4]
        stated = int(record[http:body].split(b"Content-Length: ")[1].split(b"\r\n")[0])
        return {"id": fields["WARC-Record-ID"][1 + len(_ID):-1] or None, "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
                "refers_to": fields["WARC-Refers-To"][1 + len(_ID):-1] if revisit else None, "payload": payload,
                "payload_bytes": stated if revisit else len(payload),
                "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else hashlib.sha1(payload).hexdigest()}

    schema = pa.schema([(name, pa.string()) for name in ("id", "url", "record_type", "refers_to")]
                       + [("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = open_folder(folder)
        current, source = None, None
        for batch in batches:
            rows, size = [], 0
            for place in batch.to_pylist():
                if place["path"] != current:
                    if source:
                        source.close()
                    current, source = place["path"], store.open_input_file(place["path"])
                source.seek(place["offset"])
                rows.append(parse(source.read(place["length"])))
                size += rows[-1]["payload_bytes"]
                if size > 16 * _BUFFER:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    return index.mapInArrow(read, "id string, url string, record_type string, refers_to string, payload binary, payload_bytes long, payload_digest string")


def archive_pages(pages: DataFrame, page: str = "html", page_id: str = "page_id", url: str = "url") -> DataFrame:
    """Archive all pages, normalise the archives and return what :func:`read_records` finds in them.

    Of pages with equal content of at least ``MIN_REVISIT_BYTES`` the one with the largest id holds the
    content and the others refer to it. Null content is an empty payload; a page without id is
    stored as a response unless another page with its content has one; an empty table gives no records.
    """
    payload = F.coalesce(pages[page], F.lit("")).cast("binary")
    records = pages.select(pages[page_id].cast("string").alias("id"), pages[page_id].alias("number"), pages[url].cast("string").alias("url"),
                           payload.alias("payload"), F.octet_length(payload).cast("long").alias("payload_bytes"), F.sha1(payload).alias("payload_digest"))
    holders = persisted(records.where(F.col("payload_bytes") >= MIN_REVISIT_BYTES).groupBy("payload_digest")
                        .agg(F.max("number").alias("holder"), F.count("*").alias("copies")).where("copies > 1 and holder is not null")
                        .select("payload_digest", "holder"), "payload-holders")
    placed = (records.join(holders, "payload_digest", "left")
              .select("id", "url", "payload", "payload_bytes", "payload_digest",
                      F.when(~F.col("number").eqNullSafe(F.col("holder")), F.col("holder").cast("string")).alias("refers_to")))
    folder = fresh_folder(pages.sparkSession, "archives")
    return read_records(normalise_archives(write_archives(placed, folder), folder), folder)
