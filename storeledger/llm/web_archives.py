"""Web pages as WARC archives that can be read from any record on.

Pages are first written as whole-file gzip streams, one HTTP response record per page.
The normaliser then inflates each stream once and writes every record as a gzip member
of its own, with a sidecar index of where each member starts. On the way, records whose
payload is stored elsewhere become revisit records without a payload. Readers take
ranges of an archive from its index, so one large archive is read by many tasks.

Every task writes files under new names and returns these names; a list of the files of
finished tasks is stored as a table. Files of tasks that were lost are never listed.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import itertools
import json
import uuid
import zlib
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from typing import BinaryIO
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CHUNK = 1 << 20
_ID = "urn:page:"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _open(folder: str, name: str, mode: str) -> BinaryIO:
    fs, root = pafs.FileSystem.from_uri(folder)
    if mode == "w":
        fs.create_dir(root, recursive=True)
        return fs.open_output_stream(f"{root}/{name}", compression=None)
    return fs.open_input_file(f"{root}/{name}")


def _head(fields: dict[str, str]) -> bytes:
    # White space in an address would end its header line.
    lines = [f"{k}: {''.join(quote(c) if c.isspace() or c < ' ' else c for c in v) if k.endswith('URI') else v}" for k, v in fields.items()]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode()


def page_record(page_id: str, url: str | None, payload: bytes, digest: str, date: str) -> Iterator[bytes]:
    """A response record, in parts."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {"WARC-Type": "response", "WARC-Record-ID": f"<{_ID}{quote(page_id)}>", "WARC-Date": date}
    fields |= {"WARC-Target-URI": url} if url else {}
    fields |= {"WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(http) + len(payload))}
    yield from (_head(fields), http, payload, b"\r\n\r\n")


def read_fields(stream: BinaryIO) -> dict[str, str] | None:
    """The header fields of the next record, or None at the end."""
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"not a WARC record: {line[:40]!r}")
    fields = {}
    while (line := stream.readline()).strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip()] = value.strip()
    return fields


def _parts(stream: BinaryIO, size: int) -> Iterator[bytes]:
    while size:
        part = stream.read(min(size, _CHUNK))
        if not part:
            raise ValueError("the archive ends within a record")
        size -= len(part)
        yield part


def _http_head(stream: BinaryIO) -> bytes:
    head = b""
    while (line := stream.readline()).strip():
        head += line
    return head + line


def normalise_stream(source: BinaryIO, write: Callable[[bytes], object], revisits: dict[int, str], level: int = 6) -> Iterator[dict]:
    """Rewrite a gzip stream of WARC records with one member per record; yields the index line of each.

    ``revisits`` names, by record number, the records whose payload is that of another
    record, and that record's id. Memory does not grow with the stream or a record.
    """
    offset, number = 0, 0
    with gzip.GzipFile(fileobj=source) as stream:
        while (fields := read_fields(stream)) is not None:
            size = int(fields["Content-Length"])
            parts, refers_to = _parts(stream, size), revisits.get(number)
            if refers_to is not None:
                http = _http_head(stream)
                for _ in _parts(stream, size - len(http)):
                    pass
                fields |= {"WARC-Type": "revisit", "WARC-Profile": _REVISIT, "WARC-Refers-To": f"<{_ID}{quote(refers_to)}>", "Content-Length": str(len(http))}
                parts = iter([http])
            packer, length = zlib.compressobj(level, wbits=31), 0
            for part in itertools.chain([_head(fields)], parts, [b"\r\n\r\n"]):
                packed = packer.compress(part)
                length += len(packed)
                write(packed)
            packed = packer.flush()
            length += len(packed)
            write(packed)
            yield {"offset": offset, "length": length, "type": fields["WARC-Type"], "id": fields.get("WARC-Record-ID"), "digest": fields.get("WARC-Payload-Digest")}
            offset, number = offset + length, number + 1


def write_streams(pages: DataFrame, folder: str, id_col: str, url_col: str, text_col: str, stream_bytes: int, date: str) -> DataFrame:
    """Write whole-file gzip archives; returns one row per record: archive, number, id, digest, bytes."""
    rows = pages.select(pages[id_col].alias("id"), pages[id_col].cast("string").alias("name"), pages[url_col].cast("string").alias("url"), pages[text_col].alias("text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, number, size, out, packer = None, 0, 0, None, None
        for batch in batches:
            found = []
            for name, url, text in zip(*(batch.column(c) for c in ("name", "url", "text"))):
                if out is None:
                    archive, number, size = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    out, packer = _open(folder, archive, "w"), zlib.compressobj(6, wbits=31)
                payload = (text.as_py() or "").encode()
                digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                for part in page_record(name.as_py() or "", url.as_py(), payload, digest, date):
                    out.write(packer.compress(part))
                found.append((archive, number, digest, len(payload)))
                number, size = number + 1, size + len(payload)
                if size >= stream_bytes:
                    out.write(packer.flush())
                    out.close()
                    out = None
            columns = [pa.array(c, t) for c, t in zip(list(zip(*found)) or [[]] * 4, (pa.string(), pa.int32(), pa.string(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([columns[0], columns[1], batch.column("id"), *columns[2:]], ["archive", "number", "id", "digest", "bytes"])
        if out is not None:
            out.write(packer.flush())
            out.close()

    return rows.mapInArrow(write, f"archive string, number int, id {rows.schema['id'].dataType.simpleString()}, digest string, bytes long")


def normalise_archives(archives: DataFrame, source: str, target: str) -> DataFrame:
    """Normalise archives of folder ``source`` into ``target``; returns one row per new archive: archive, index, records, bytes.

    ``archives`` has one row per file: ``archive`` (its name) and ``revisits`` (number,
    refers_to). The index of an archive is a file of JSON lines.
    """

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                name = f"{uuid.uuid4().hex}.warc.gz"
                revisits = {r["number"]: r["refers_to"] for r in row["revisits"] or ()}
                records = size = 0
                with _open(source, row["archive"], "r") as old, _open(target, name, "w") as new, _open(target, f"{name}.index", "w") as index:
                    for line in normalise_stream(old, new.write, revisits):
                        index.write(json.dumps(line).encode() + b"\n")
                        records, size = records + 1, line["offset"] + line["length"]
                yield pa.RecordBatch.from_pylist([{"archive": name, "index": f"{name}.index", "records": records, "bytes": size}])

    return archives.mapInArrow(rewrite, "archive string, index string, records long, bytes long")


def archive_pages(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", text_col: str = "html", least_bytes: int = 0, stream_bytes: int = 256 << 20) -> DataFrame:
    """Write ``pages`` to WARC archives below ``folder``, equal payloads once; returns the stored list of archives.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the
    largest id keeps the payload and the others refer to it. Rows that share that id all
    keep it; so do rows without an id where no equal page has one. A null text is an
    empty payload. Other columns are ignored; an empty table gives no archive.
    ``folder`` must be new and shared by all executors. A task never packs much more
    than ``stream_bytes`` of text into one archive.
    """
    spark, date = pages.sparkSession, datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    write_streams(pages, f"{folder}/streams", id_col, url_col, text_col, stream_bytes, date).write.parquet(f"{folder}/records")
    records = spark.read.parquet(f"{folder}/records")
    equal = records.where(F.col("bytes") >= least_bytes).groupBy("digest").agg(F.max("id").alias("keeper"), F.count("*").alias("n")).where("n > 1")
    copies = records.join(equal, "digest").where(~F.col("id").eqNullSafe(F.col("keeper")) & (F.col("bytes") >= least_bytes))
    copies = copies.groupBy("archive").agg(F.collect_list(F.struct("number", F.col("keeper").cast("string").alias("refers_to"))).alias("revisits"))
    archives = records.select("archive").distinct()
    # One archive is one piece of work, however little the list itself weighs.
    work = archives.join(copies, "archive", "left").repartition(max(1, archives.count()))
    normalise_archives(work, f"{folder}/streams", f"{folder}/archives").write.parquet(f"{folder}/list")
    return spark.read.parquet(f"{folder}/list")


def read_archives(archives: DataFrame, folder: str, payloads: bool = True, range_bytes: int = 64 << 20) -> DataFrame:
    """The records of the archives listed by :func:`archive_pages`: id, url, type, refers_to, digest, bytes and payload.

    Ids are text. ``digest`` and ``bytes`` are those of the whole payload: counted from
    what was read, or, for a revisit record, as its headers state them. A payload that
    does not match its stated digest is an error. ``payload`` is null for revisit records
    and, to save memory, wherever ``payloads`` is false.
    """
    source = f"{folder}/archives"

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, index in zip(batch.column("archive").to_pylist(), batch.column("index").to_pylist()):
                found = []
                with _open(source, index, "r") as lines:
                    for line in map(json.loads, _lines(lines)):
                        if not found or line["offset"] - found[-1]["start"] >= range_bytes:
                            found.append({"archive": archive, "start": line["offset"], "size": 0})
                        found[-1]["size"] = line["offset"] + line["length"] - found[-1]["start"]
                if found:
                    yield pa.RecordBatch.from_pylist(found)

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in batch.to_pylist():
                with _open(source, piece["archive"], "r") as file:
                    file.seek(piece["start"])
                    rows, size = [], 0
                    with gzip.GzipFile(fileobj=_Limited(file, piece["size"])) as stream:
                        while (fields := read_fields(stream)) is not None:
                            rows.append(_row(fields, stream, payloads))
                            size += rows[-1]["bytes"] if payloads else 0
                            if len(rows) >= 5000 or size >= 16 << 20:
                                yield pa.RecordBatch.from_pylist(rows, _ROW)
                                rows, size = [], 0
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, _ROW)

    total = archives.agg(F.sum(F.ceil(F.col("bytes") / range_bytes))).first()[0]
    pieces = archives.select("archive", "index").mapInArrow(ranges, "archive string, start long, size long").repartition(max(1, int(total or 0)))
    return pieces.mapInArrow(records, "id string, url string, type string, refers_to string, digest string, bytes long, payload binary")


_ROW = pa.schema([(c, pa.string()) for c in ("id", "url", "type", "refers_to", "digest")] + [("bytes", pa.int64()), ("payload", pa.binary())])


def _row(fields: dict[str, str], stream: BinaryIO, payloads: bool) -> dict:
    http = _http_head(stream)
    size, stated = int(fields["Content-Length"]) - len(http), fields["WARC-Payload-Digest"].removeprefix("sha1:")
    row = {"id": _page_id(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"), "type": fields["WARC-Type"], "refers_to": None, "digest": stated, "payload": None}
    if row["type"] == "revisit":
        length = next(x for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
        return row | {"refers_to": _page_id(fields["WARC-Refers-To"]), "bytes": int(length.split(b":")[1])}
    state, kept = hashlib.sha1(), []
    for part in _parts(stream, size):
        state.update(part)
        if payloads:
            kept.append(part)
    if base64.b32encode(state.digest()).decode() != stated:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} does not match its digest")
    return row | {"bytes": size, "payload": b"".join(kept) if payloads else None}


def _page_id(uri: str) -> str | None:
    return unquote(uri.strip("<>").removeprefix(_ID)) or None


def _lines(file: BinaryIO) -> Iterator[bytes]:
    rest = b""
    while part := file.read(_CHUNK):
        *lines, rest = (rest + part).split(b"\n")
        yield from lines


class _Limited:
    """A part of a file, for readers that read on to the end."""

    def __init__(self, file: BinaryIO, size: int):
        self.file, self.left = file, size

    def read(self, size: int = -1) -> bytes:
        part = self.file.read(self.left if size < 0 else min(size, self.left))
        self.left -= len(part)
        return part
