"""Web archives written and read as tables of record chunks.

Pages become WARC records in gzip-compressed archives, one member per record.
A payload that equals one already archived becomes a revisit record that refers
to it.  Archives are read as a stream: each payload arrives as rows of record
id and chunk number with the digest so far, so no task ever holds a whole
record of an archive, whatever its size.

Archives are opened with pyarrow's file systems, so the folder can be any URI
that these support and all executors reach.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskpulse.llm.joins import join_salted
from taskpulse.session import shared_dir

CHUNK_BYTES = 1 << 20
ARCHIVE_BYTES = 1 << 30
#: Payloads under this size are never turned into revisits.
MIN_REVISIT_BYTES = 0
CHUNKS = "page_id long, record_type string, refers_to long, chunk int, last boolean, payload_bytes long, payload_digest string"


def _opened(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> Iterator[bytes]:
    """The parts of one record, the payload in chunks."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _urn(page_id),
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": quote(url or "about:blank", safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": f"sha1:{_base32(hashlib.sha1(payload).digest())}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(http) + (0 if revisit else len(payload))),
    }
    if revisit:
        fields["WARC-Refers-To"] = _urn(refers_to)
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    yield "WARC/1.1\r\n".encode() + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n" + http
    if not revisit:
        for at in range(0, len(payload), CHUNK_BYTES):
            yield payload[at : at + CHUNK_BYTES]
    yield b"\r\n\r\n"


def revisits(pages: DataFrame, id_col: str, payload_col: str, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """``page_id``, ``digest`` and ``refers_to`` of every payload that equals
    that of a page with a larger id."""
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    light = pages.select(F.col(id_col).cast("long").alias("page_id"), F.sha1(payload).alias("digest"), F.octet_length(payload).alias("n"))
    light = light.filter(F.col("n") >= min_bytes).select("page_id", "digest")
    repeated = light.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1").drop("n")
    return join_salted(light, repeated, "digest").filter("not (page_id <=> refers_to)").distinct()


def write_archives(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", min_bytes: int = MIN_REVISIT_BYTES
) -> DataFrame:
    """Write every page to archives under ``folder`` and return their
    ``path`` and number of ``records``.

    A repeated task writes new files and only those of the task that counts
    are listed.  A NULL payload is empty; rows that repeat an id and a payload
    are each archived as a response.
    """
    shared_dir(pages.sparkSession)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = _opened(folder)
        store.create_dir(root, recursive=True)
        name, out, records, size = "", None, 0, 0
        for batch in batches:
            for page_id, url, payload, refers_to in zip(batch["page_id"], batch["url"], batch["payload"], batch["refers_to"]):
                if out is None:
                    name, records, size = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                member = zlib.compressobj(1, zlib.DEFLATED, 31)
                number = lambda x: None if x is None or pd.isna(x) else int(x)
                for part in _record(number(page_id), url, (payload or "").encode("utf-8", "surrogatepass"), number(refers_to)):
                    size += out.write(member.compress(part)) or 0
                out.write(member.flush())
                records, size = records + 1, out.tell()
                if size >= ARCHIVE_BYTES:
                    out.close()
                    yield pd.DataFrame({"path": [f"{folder}/{name}"], "records": [records]})
                    out = None
        if out is not None:
            out.close()
            yield pd.DataFrame({"path": [f"{folder}/{name}"], "records": [records]})

    payload = F.coalesce(F.col(payload_col), F.lit(""))
    rows = pages.select(
        F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), payload.alias("payload"), F.sha1(payload).alias("sha")
    )
    known = revisits(pages, id_col, payload_col, min_bytes)
    found = rows.join(known, rows["id"].eqNullSafe(known["page_id"]) & (rows["sha"] == known["digest"]), "left")
    # Ids travel as text: NULLs among numbers would turn large ids into floats.
    found = found.select(F.col("id").cast("string").alias("page_id"), "url", "payload", F.col("refers_to").cast("string").alias("refers_to"))
    return found.mapInPandas(write, "path string, records long").checkpoint()


def read_chunks(archives: DataFrame, with_data: bool = True) -> DataFrame:
    """Every record of ``archives.path`` as chunks in order: ``page_id``,
    ``record_type``, ``refers_to``, ``chunk``, ``last``, ``payload_bytes`` and
    ``payload_digest`` so far, and unless left out the chunk's ``data``.

    A revisit has one chunk without data that carries the length and digest of
    the payload it refers to.  A payload that does not match its recorded
    digest raises an error.
    """

    def number(urn: str | None) -> str | None:
        return (urn or "").removeprefix("<urn:page:").removesuffix(">") or None

    def records(path: str) -> Iterator[tuple]:
        store, at = _opened(path)
        with store.open_input_stream(at, compression=None) as raw, gzip.GzipFile(fileobj=raw) as lines:
            while lines.readline():
                head = dict(iter(lambda: tuple(lines.readline().decode().strip().partition(": ")[::2]), ("", "")))
                left = int(head["Content-Length"])
                http = {}
                while (line := lines.readline()) != b"\r\n":
                    left -= len(line)
                    key, _, value = line.decode().strip().partition(": ")
                    http[key] = value
                left -= 2
                kind, digest = head["WARC-Type"], head["WARC-Payload-Digest"].removeprefix("sha1:")
                start = (number(head["WARC-Record-ID"]), kind, number(head.get("WARC-Refers-To")))
                if kind == "revisit":
                    yield (*start, 0, True, int(http["Content-Length"]), digest, b"")
                else:
                    state, size, chunk = hashlib.sha1(), 0, 0
                    while True:
                        data = lines.read(min(left - size, CHUNK_BYTES))
                        state.update(data)
                        size += len(data)
                        last = size == left
                        if not last and not data:
                            raise ValueError(f"{path} ends inside record {start[0]}")
                        yield (*start, chunk, last, size, _base32(state.digest()), data)
                        if last:
                            break
                        chunk += 1
                    if _base32(state.digest()) != digest:
                        raise ValueError(f"record {start[0]} of {path} does not match its digest")
                lines.read(4)

    names = ["page_id", "record_type", "refers_to", "chunk", "last", "payload_bytes", "payload_digest", "data"]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                rows, held = [], 0
                for row in records(path):
                    rows.append(row if with_data else row[:-1])
                    held += len(row[-1]) if with_data else 1
                    if held >= 16 * CHUNK_BYTES or len(rows) >= 10_000:
                        yield pd.DataFrame(rows, columns=names[: len(rows[0])])
                        rows, held = [], 0
                if rows:
                    yield pd.DataFrame(rows, columns=names[: len(rows[0])])

    kinds = CHUNKS.replace("page_id long", "page_id string").replace("refers_to long", "refers_to string")
    chunks = archives.select("path").mapInPandas(read, kinds + ", data binary" * with_data)
    return chunks.withColumns({"page_id": F.col("page_id").cast("long"), "refers_to": F.col("refers_to").cast("long")})
