"""WARC archives: written, normalised to one gzip member per record, and read back.

Some crawls arrive as one gzip stream per file, in which no record can be read
without inflating all before it.  The normaliser inflates such a stream once,
writes every record as a gzip member of its own and lists offsets in a sidecar
index.  On the way, a record whose payload another page already holds becomes a
revisit, which keeps the headers and leaves the payload out.

Of records with equal payloads of at least 100 bytes the smallest page id keeps
the payload.  A null payload counts as empty, a null address is left out, and a
page without an id is written but never referred to.  Rows equal in id and
payload are all kept as responses.  An empty table gives no archive.

Archives lie under the shared checkpoint folder and are reached through Arrow's
file systems.  Every task attempt writes files of its own names, and only those
of finished tasks are listed, so a lost executor leaves nothing half written in
the result.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.session import scratch_path, staged
from riskframe.sources.tables import read_table

MIN_REVISIT_BYTES = 100
#: Payload bytes after which a new archive is begun.
ARCHIVE_BYTES = 64 << 20
GZIP = 31
CHUNK = 1 << 20
DATE = "1970-01-01T00:00:00Z"


def record_bytes(page_id: str | None, url: str | None, digest: str, size: int, payload: bytes | None,
                 refers_to: str | None = None) -> bytes:
    """A response record, or a revisit record where ``refers_to`` names the page with the payload."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: {size}\r\n\r\n".encode()
    if refers_to is None:
        block += payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {DATE}",
             f"WARC-Payload-Digest: sha256:{digest}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"\s", "%20", url))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def inflated(stream) -> Iterator[bytes]:
    """Chunks of a gzip file of one or many members."""
    member = zlib.decompressobj(GZIP)
    while data := stream.read(CHUNK):
        while data:
            yield member.decompress(data)
            data = member.unused_data
            if member.eof:
                member = zlib.decompressobj(GZIP)


def records(chunks: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of a plain WARC stream, one in memory at a time."""
    held, done = bytearray(), False

    def fill(least: int) -> bool:
        nonlocal done
        while len(held) < least and not done:
            part = next(chunks, None)
            done = part is None
            held.extend(part or b"")
        return len(held) >= least

    while fill(1):
        while (end := held.find(b"\r\n\r\n")) < 0:
            if not fill(len(held) + 1):
                raise ValueError("a record ends within its header")
        lines = held[:end].decode().split("\r\n")[1:]
        fields = dict(line.split(": ", 1) for line in lines)
        size = int(fields["Content-Length"])
        if not fill(end + 8 + size):
            raise ValueError("a record ends within its block")
        yield fields, bytes(held[end + 4:end + 4 + size])
        del held[:end + 8 + size]


def _page(value: str | None) -> str | None:
    """The page id in a record's name."""
    return value[len("<urn:page:"):-1] or None if value else None


def write_monolithic(pages: DataFrame, folder: str, id_col: str = "page_id", payload_col: str = "html",
                     url_col: str = "url") -> DataFrame:
    """Write whole-file gzip archives; one row per record: archive, record, page_id, payload_digest, payload_bytes."""
    id_type = pages.select(id_col).schema[0].dataType.simpleString()

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out = None
        for batch in batches:
            rows = []
            for page_id, named, url, html in batch.itertuples(index=False):
                payload = html.encode() if isinstance(html, str) else b""
                if out is None or written > ARCHIVE_BYTES:
                    if out is not None:
                        out.write(gzip.flush())
                        out.close()
                    name, record, written = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                    gzip = zlib.compressobj(1, wbits=GZIP)
                digest = hashlib.sha256(payload).hexdigest()
                out.write(gzip.compress(record_bytes(named if isinstance(named, str) else None,
                                                     url if isinstance(url, str) else None,
                                                     digest, len(payload), payload)))
                rows.append((name, record, None if pd.isna(page_id) else page_id, digest, len(payload)))
                record += 1
                written += len(payload)
            yield pd.DataFrame(rows, columns=["archive", "record", "page_id", "payload_digest", "payload_bytes"],
                               dtype=object)
        if out is not None:
            out.write(gzip.flush())
            out.close()

    rows = pages.select(F.col(id_col).alias("page_id"), F.col(id_col).cast("string").alias("named"),
                        F.col(url_col).cast("string").alias("url"), F.col(payload_col).cast("string").alias("html"))
    return rows.mapInPandas(write, f"archive string, record long, page_id {id_type}, payload_digest string, "
                                   "payload_bytes long")


def normalise(archives: DataFrame, source: str, target: str) -> DataFrame:
    """Rewrite archives so that every record is a gzip member, with a sidecar index beside each.

    ``archives`` has a row per file: its name, and ``revisits``, which maps the
    number of a record to the page that it repeats.  Returns the new files.
    """

    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(source)
        into, to = fs.FileSystem.from_uri(target)
        into.create_dir(to, recursive=True)
        for batch in batches:
            for archive, revisits in zip(batch["archive"], batch["revisits"]):
                repeats = {r["record"]: r["refers_to"] for r in revisits} if revisits is not None else {}
                name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                with (store.open_input_stream(f"{root}/{archive}", compression=None) as stream,
                      into.open_output_stream(f"{to}/{name}", compression=None) as out,
                      into.open_output_stream(f"{to}/{name}.index", compression=None) as index):
                    for number, (fields, block) in enumerate(records(inflated(stream))):
                        head = block.index(b"\r\n\r\n") + 4
                        page = _page(fields["WARC-Record-ID"])
                        gzip = zlib.compressobj(4, wbits=GZIP)
                        member = gzip.compress(record_bytes(
                            page, fields.get("WARC-Target-URI"), fields["WARC-Payload-Digest"][7:],
                            len(block) - head, block[head:], repeats.get(number))) + gzip.flush()
                        out.write(member)
                        index.write(json.dumps({"page": page, "offset": offset, "length": len(member)}).encode() + b"\n")
                        offset += len(member)
                yield pd.DataFrame({"archive": pd.Series([name], dtype=object)})

    return archives.mapInPandas(rewrite, "archive string")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Records of normalised archives, each read alone at its offset in the sidecar index.

    The digest of a response is taken from the payload that was read, and must
    equal the one in its header.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for archive in batch["archive"]:
                with store.open_input_stream(f"{root}/{archive}.index", compression=None) as index:
                    entries = [json.loads(line) for line in index.read().splitlines()]
                rows = []
                with store.open_input_file(f"{root}/{archive}") as data:
                    for entry in entries:
                        data.seek(entry["offset"])
                        member = zlib.decompress(data.read(entry["length"]), wbits=GZIP)
                        fields, block = next(records(iter([member])))
                        head = block.index(b"\r\n\r\n") + 4
                        size = int(re.search(rb"Content-Length: (\d+)", block[:head])[1])
                        digest = fields["WARC-Payload-Digest"][7:]
                        if fields["WARC-Type"] == "response" and hashlib.sha256(block[head:]).hexdigest() != digest:
                            raise ValueError(f"{archive}: the payload at {entry['offset']} differs from its digest")
                        rows.append((_page(fields["WARC-Record-ID"]), size, digest, fields["WARC-Type"],
                                     _page(fields.get("WARC-Refers-To")), archive, entry["offset"]))
                yield pd.DataFrame(rows, dtype=object, columns=["page_id", "payload_bytes", "payload_digest",
                                                                "record_type", "refers_to", "archive", "offset"])

    return archives.mapInPandas(read, "page_id string, payload_bytes long, payload_digest string, record_type string, "
                                      "refers_to string, archive string, offset long")


def archive_pages(pages: DataFrame, id_col: str = "page_id", payload_col: str = "html",
                  url_col: str = "url") -> tuple[DataFrame, str]:
    """Write pages as normalised archives; returns the table of their names, and their folder."""
    source, target = (scratch_path(pages.sparkSession, name) for name in ("warc-streams", "warc-records"))
    written = staged(write_monolithic(pages, source, id_col, payload_col, url_col), "warc-manifest")
    large = written.where(F.col("payload_bytes") >= MIN_REVISIT_BYTES)
    first = (large.groupBy("payload_digest").agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
             .where("n > 1 and first_id is not null").drop("n"))
    first = staged(first, "first-payloads")
    repeats = large.join(first, "payload_digest").where(~F.col("page_id").eqNullSafe(F.col("first_id")))
    per_archive = repeats.groupBy("archive").agg(F.collect_list(
        F.struct("record", F.col("first_id").cast("string").alias("refers_to"))).alias("revisits"))
    archives = staged(written.select("archive").distinct().join(per_archive, "archive", "left"), "warc-archives")
    count = max(1, archives.count())
    return staged(normalise(archives.repartition(count), source, target), "warc-names"), target


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written as archives and read back, one row per record."""
    archives, where = archive_pages(read_table(spark, folder, "pages"))
    rows = read_archives(archives.repartition(max(1, archives.count())), where)
    return rows.select(F.col("page_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                       F.col("refers_to").cast("long").alias("refers_to"))
