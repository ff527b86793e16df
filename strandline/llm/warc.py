"""WARC archives: writing, normalising whole-file compression, and reading by offset.

Some writers compress an archive as one gzip stream. It is small but can only be read from
its start. The normaliser inflates such a file once, from first to last byte, writes every
record again as a gzip member of its own, and notes in a sidecar index where each member
begins. From then on a record can be read by itself. Files that have several members
already are normalised in the same way.

Records of web pages hold an HTTP response. Of pages with equal payloads, one has the
payload and the others are revisits of it, which keep only the HTTP header.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.llm.storage import new_file, open_input, open_output, written
from strandline.session import new_run_folder

LEAST_REVISIT = 100  # bytes from which a repeated payload is a revisit
ARCHIVE_BYTES = 1 << 28  # record bytes after which a task begins another archive
CHUNK = 1 << 20
GZIP = 31  # zlib's window size for a gzip header and trailer
ID = "urn:page:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(page_id: int | str | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
           date: str) -> bytes:
    """One WARC record of a page; a revisit where ``refers_to`` is given.

    The record of a page without an id is named at random.
    """
    name = uuid.uuid4().urn if page_id is None else f"{ID}{page_id}"
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    fields = {"WARC-Type": "response" if refers_to is None else "revisit",
              "WARC-Record-ID": f"<{name}>", "WARC-Date": date}
    if url:  # a line break in an address would end the field
        fields["WARC-Target-URI"] = "%0A".join(url.replace("\r", "%0D").split("\n"))
    fields["WARC-Payload-Digest"] = f"sha256:{digest}"
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<{ID}{refers_to}>", "WARC-Profile": PROFILE}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode("utf-8", "replace") + block + b"\r\n\r\n"


def parse_record(raw: bytes) -> tuple[dict[str, str], bytes]:
    """The named fields, in lower case, and the block of one record."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    return fields, rest[:int(fields["content-length"])]


def inflate(source) -> Iterator[bytes]:
    """The uncompressed bytes of a gzip file, whether of one member or many."""
    stream, data = zlib.decompressobj(GZIP), source.read(CHUNK)
    while data:
        out = stream.decompress(data, CHUNK)
        if out:
            yield out
        if stream.eof:
            data = stream.unused_data or source.read(CHUNK)
            stream = zlib.decompressobj(GZIP)
        else:
            data = stream.unconsumed_tail or source.read(CHUNK)


def split_records(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """The records in a run of bytes; one record is held at a time."""
    held = bytearray()
    need = 0  # length of the record at the start of ``held``, once its head is complete
    for chunk in chunks:
        held += chunk
        start = 0
        while True:
            if not need:
                end = held.find(b"\r\n\r\n", start)
                if end < 0:
                    break
                fields, _ = parse_record(bytes(held[start:end + 4]))
                need = end - start + 4 + int(fields["content-length"]) + 4
            if len(held) - start < need:
                break
            yield bytes(held[start:start + need])
            start, need = start + need, 0
        del held[:start]
    if held.strip():
        raise ValueError("the archive ends within a record")


def write_archives(pages: DataFrame, date: str | None = None, id_column: str = "page_id",
                   url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Write all pages to archives that are one gzip stream each; returns ``archive``.

    The payload is the page in UTF-8, empty for a null. Of equal payloads of at least
    ``LEAST_REVISIT`` bytes the page with the smallest id is the response and the others
    revisit it. Repeated rows of one id are alike in kind. A page without an id is always a
    response, which no other page revisits. ``date`` is when the pages were fetched, by
    default now. Other columns are ignored; an empty table gives no archives.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    folder = new_run_folder(pages.sparkSession, "archives")
    html = F.coalesce(F.col(html_column), F.lit(""))
    rows = pages.select(F.col(id_column).cast("long").alias("page_id"), F.col(url_column).alias("url"),
                        html.alias("html"), F.sha2(html, 256).alias("digest"))
    # Only ids and digests meet by digest, where one page may fill a third of the table;
    # the pages themselves are dealt out by id.
    known = rows.where(F.octet_length("html") >= LEAST_REVISIT).select("page_id", "digest")
    firsts = known.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
    firsts = firsts.where(F.col("refers_to") != F.col("last")).drop("last")
    revisits = (known.join(firsts, "digest").where(F.col("page_id") != F.col("refers_to"))
                .select("page_id", "digest", "refers_to").distinct())

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, files, size = None, [], 0
        for batch in batches:
            for page_id, url, text, digest, refers_to in batch.itertuples(index=False, name=None):
                if out is None:
                    files.append(new_file(folder, "pages", ".warc.gz"))
                    out, stream, size = open_output(files[-1]), zlib.compressobj(6, zlib.DEFLATED, GZIP), 0
                one = record(page_id, url, text.encode("utf-8", "replace"), digest,
                             None if refers_to is None else int(refers_to), date)
                out.write(stream.compress(one))
                size += len(one)
                if size >= ARCHIVE_BYTES:
                    out.write(stream.flush())
                    out.close()
                    out = None
        if out is not None:
            out.write(stream.flush())
            out.close()
        yield pd.DataFrame({"archive": files}, dtype="object")

    return written(rows.join(revisits, ["page_id", "digest"], "left")
                   .select(F.col("page_id").cast("string"), "url", "html", "digest",
                           F.col("refers_to").cast("string"))
                   .mapInPandas(write, "archive string"), "archive-list")


def normalise_archives(archives: DataFrame) -> DataFrame:
    """Rewrite every archive with a gzip member per record; returns ``archive, index``.

    ``index`` names the sidecar file: a line per record with offset, length, kind and id.
    """
    folder = new_run_folder(archives.sparkSession, "normalised")

    def normalise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive in batch["archive"]:
                file, at = new_file(folder, "pages", ".warc.gz"), 0
                with open_input(archive) as source, open_output(file) as out, \
                        open_output(file + ".index") as index:
                    for raw in split_records(inflate(source)):
                        stream = zlib.compressobj(6, zlib.DEFLATED, GZIP)
                        member = stream.compress(raw) + stream.flush()
                        out.write(member)
                        fields, _ = parse_record(raw)
                        index.write(f"{at}\t{len(member)}\t{fields['warc-type']}\t"
                                    f"{fields['warc-record-id']}\n".encode())
                        at += len(member)
                yield pd.DataFrame({"archive": [file], "index": [file + ".index"]})

    n = max(1, archives.count())
    return written(archives.repartition(n).mapInPandas(normalise, "archive string, index string"),
                   "normalised-list")


def read_member(source, offset: int, length: int) -> tuple[dict[str, str], bytes]:
    """One record of a normalised archive, by its place in the index."""
    return parse_record(zlib.decompress(source.read_at(length, offset), GZIP))


def _page(reference: str | None) -> int | None:
    name = (reference or "").strip("<>")
    return int(name.removeprefix(ID)) if name.startswith(ID) else None


def read_pages(archives: DataFrame) -> DataFrame:
    """``page_id, url, payload, payload_bytes, payload_digest, record_type, refers_to``.

    Reads each record by its index entry. Size and digest are those of the full payload;
    ``payload`` is null for a revisit, whose response has it; ``page_id`` is null for a page
    that had none. A response whose payload does
    not match its digest fails the job.
    """
    columns = ["page_id", "url", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to"]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive, index in zip(batch["archive"], batch["index"]):
                with open_input(index) as f:
                    entries = f.read().decode().splitlines()
                rows, size = [], 0
                with open_input(archive) as source:
                    for entry in entries:
                        offset, length, kind, name = entry.split("\t")
                        fields, block = read_member(source, int(offset), int(length))
                        http, _, payload = block.partition(b"\r\n\r\n")
                        digest = fields["warc-payload-digest"].partition(":")[2]
                        if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
                            raise ValueError(f"the payload of {name} is damaged")
                        rows.append((_page(name), fields.get("warc-target-uri"),
                                     payload if kind == "response" else None,
                                     int(http.rpartition(b"Content-Length: ")[2]), digest, kind,
                                     _page(fields.get("warc-refers-to"))))
                        size += len(payload)
                        if size > CHUNK * 16:
                            yield _frame(rows, columns)
                            rows, size = [], 0
                yield _frame(rows, columns)

    n = max(1, archives.count())
    return archives.repartition(n).mapInPandas(
        read, "page_id long, url string, payload binary, payload_bytes long, payload_digest string, "
              "record_type string, refers_to long")


def _frame(rows: list[tuple], columns: list[str]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=columns, dtype="object")
    return frame.astype({"page_id": "Int64", "payload_bytes": "int64", "refers_to": "Int64"})
