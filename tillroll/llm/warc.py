"""Writing WARC archives, and reading them back even where they are damaged."""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.corpus import read_corpus, scratch_folder, settled

MEMBER, VERSION = b"\x1f\x8b\x08", b"WARC/1."
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = (
    "archive string, start long, length long, record_type string, reason string, page_id long, "
    "url string, payload binary, payload_bytes long, payload_digest string, refers_to long"
)


class Damaged(Exception):
    """What stands at this place isn't a whole, valid record."""


class Record(NamedTuple):
    headers: dict[str, str]
    block: bytes


def record_bytes(headers: dict[str, str], block: bytes) -> bytes:
    """A record as one gzip member, with its length and block digest."""
    headers = headers | {
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    packer = zlib.compressobj(6, wbits=31)
    body = b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"
    return packer.compress(body) + packer.flush()


def _parse(data: bytes, at: int) -> tuple[Record, int]:
    """The plain record at ``at`` and its end."""
    top = data.find(b"\r\n\r\n", at)
    if not data.startswith(VERSION, at) or top < 0:
        raise Damaged("no record header")
    lines = data[at:top].decode("utf-8", "replace").split("\r\n")[1:]
    headers = {k.strip(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    size = headers.get("Content-Length", "")
    end = top + 4 + int(size) if size.isascii() and size.isdigit() else -1
    if end < 0 or data[end : end + 4] != b"\r\n\r\n":
        raise Damaged("wrong length")
    block = data[top + 4 : end]
    if digest := headers.get("WARC-Block-Digest"):
        if digest != f"sha256:{hashlib.sha256(block).hexdigest()}":
            raise Damaged("wrong digest")
    return Record(headers, block), end + 4


def _unpack(data: bytes, at: int) -> tuple[bytes, int, str]:
    """What the gzip member at ``at`` holds, its end, and what is wrong with it, if anything."""
    unpacker, parts, fed, step = zlib.decompressobj(wbits=31), [], at, 65536
    while not unpacker.eof and fed < len(data):
        before = unpacker.copy()
        try:
            parts.append(unpacker.decompress(data[fed : fed + step]))
        except zlib.error:
            if step == 1:
                return b"".join(parts), fed, "broken member"
            unpacker, step = before, 1  # up to the very byte that is wrong
            continue
        fed += step
    end = min(fed, len(data)) - len(unpacker.unused_data)
    return b"".join(parts), end, "" if unpacker.eof else "cut off member"


def _read(data: bytes, at: int) -> tuple[list[Record | str], int, str]:
    """The records and gaps at ``at``, plain or a gzip member, their end, and the member's damage."""
    if not data.startswith(MEMBER, at):
        record, end = _parse(data, at)
        return [record], end, ""
    body, end, damage = _unpack(data, at)
    inside = list(salvage(body, members=False))
    if damage:  # what the unpacked bytes end with can't be trusted
        inside = [found for found in inside if found[1] < len(body)]
    found = [record for _, _, record in inside]
    if all(isinstance(record, str) for record in found):
        raise Damaged(damage or (found[0] if found else "no record header"))
    return found, end, damage


def salvage(data: bytes, members: bool = True) -> Iterator[tuple[int, int, Record | str]]:
    """(start, end, record) of all valid records, and (start, end, reason) of the gaps.

    After a failed check the search goes on at the next gzip member or version
    line; the bytes up to the next valid record are one gap.  What a member
    holds is searched in the same way, and its records and gaps all have the
    member's place.  Of a damaged member the records before the damage are read,
    and a gap from its start follows them.  Without ``members`` only plain
    records are looked for.
    """
    at, gap, reason = 0, None, ""
    likely = re.compile((re.escape(MEMBER) + b"|") * members + re.escape(VERSION))
    while at < len(data):
        try:
            if members:
                found, end, damage = _read(data, at)
            else:
                (record, end), damage = _parse(data, at), ""
                found = [record]
        except Damaged as error:
            found, end, damage = [], at, str(error)
        if found and gap is not None:
            yield gap, at, reason
            gap = None
        for record in found:
            yield at, end, record
        if damage:
            if gap is None:
                gap, reason = at, damage
            following = likely.search(data, at + 1)
            end = following.start() if following else len(data)
        at = end
    if gap is not None:
        yield gap, len(data), reason


def open_folder(folder: str):
    """(file system, path) of a folder; executors and the Spark driver must both reach it."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = 64 * 2**20) -> DataFrame:
    """Write a record per page (page_id, url, html) and return the archives' names.

    Of pages with equal payloads of at least 100 bytes, the one with the smallest
    page_id is a response and the others revisit it.  Null html is an empty
    payload, a null url an empty target.  Pages with a null id are responses.
    Each task writes its own files under fresh names, so a repeated task leaves
    an unlisted file and no double record.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    digested = pages.select(
        F.col("page_id").cast("long"), "url", "html", F.sha2(payload, 256).alias("digest")
    )
    firsts = (
        digested.where(F.octet_length("html") >= 100)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("pages"))
        .where("pages > 1")
        .drop("pages")
    )

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, base = open_folder(folder)
        system.create_dir(base, recursive=True)
        part, out, names, written = TaskContext.get().partitionId(), None, [], 0
        for frame in frames:
            for page, url, html, digest, first in frame.itertuples(index=False, name=None):
                body = (html or "").encode("utf-8", "surrogatepass")
                known, repeated = not pd.isna(page), not pd.isna(first)
                headers = {
                    "WARC-Type": "response",
                    "WARC-Record-ID": f"<urn:page:{int(page) if known else ''}>",
                    "WARC-Date": "1970-01-01T00:00:00Z",
                    "WARC-Target-URI": quote(url or "", safe="%/:?#[]@!$&'()*+,;=~"),
                    "WARC-Payload-Digest": f"sha256:{digest}",
                    "X-Payload-Length": str(len(body)),
                    "Content-Type": "application/http; msgtype=response",
                }
                block = HTTP_HEAD + body
                if known and repeated and int(page) != int(first):
                    headers |= {"WARC-Type": "revisit", "WARC-Profile": PROFILE, "WARC-Refers-To": f"<urn:page:{int(first)}>"}
                    block = HTTP_HEAD
                if out is None:
                    names.append(f"part-{part:06d}-{uuid.uuid4().hex}.warc.gz")
                    out, written = system.open_output_stream(f"{base}/{names[-1]}", compression=None), 0
                written += out.write(record_bytes(headers, block)) or len(body)
                if written >= archive_bytes:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        yield pd.DataFrame({"archive": names})

    return settled(digested.join(firsts, "digest", "left").select("page_id", "url", "html", "digest", "first").mapInPandas(write, "archive string"))


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """All records of the named archives, and a row of type ``gap`` per unreadable stretch.

    Gap rows have ``start``, ``length`` and the reason of the first failed check.
    An archive is read by one task, whole.
    """

    def page(value: str | None) -> int | None:
        found = re.fullmatch(r"<urn:page:(-?\d+)>", value or "")
        return int(found[1]) if found else None

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, base = open_folder(folder)
        names = [f.split()[0] for f in RECORDS.split(", ")]

        def table(rows):
            out = pd.DataFrame(rows, columns=names)
            return out.astype({c: "Int64" for c in ("page_id", "refers_to", "payload_bytes")})

        for frame in frames:
            for name in frame["archive"]:
                with system.open_input_stream(f"{base}/{name}", compression=None) as file:
                    data = file.read()
                rows, held = [], 0
                for start, end, found in salvage(data):
                    if isinstance(found, str):
                        rows.append((name, start, end - start, "gap", found, *[None] * 6))
                        continue
                    h, body = found.headers, found.block.partition(b"\r\n\r\n")[2]
                    kind = h.get("WARC-Type")
                    rows.append((
                        name, start, end - start, kind, None, page(h.get("WARC-Record-ID")),
                        h.get("WARC-Target-URI"), body if kind != "revisit" else None,
                        int(h.get("X-Payload-Length", len(body))) if kind == "revisit" else len(body),
                        h.get("WARC-Payload-Digest", "").removeprefix("sha256:") if kind == "revisit"
                        else hashlib.sha256(body).hexdigest(),
                        page(h.get("WARC-Refers-To")),
                    ))
                    held += len(body)
                    if held > 2**23:
                        yield table(rows)
                        rows, held = [], 0
                if rows:
                    yield table(rows)

    spread = archives.repartition(max(1, archives.count()))
    return spread.mapInPandas(read, RECORDS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back, and describe each record found."""
    folder = scratch_folder(spark, "archives")
    archives = write_archives(read_corpus(spark, data_dir, "pages"), folder)
    return read_archives(archives, folder).where("record_type != 'gap'").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
