"""Web archives: WARC records in ZIP packages, written and read by range.

A package is a ZIP file with one stored member of WARC records, each compressed on
its own, and one stored index of their places. Readers parse the ZIP directories,
ZIP64 included, find both members and read ranges of records where they lie;
nothing is extracted. Paths are URIs of any store that Arrow opens.
"""

from __future__ import annotations

import base64
import hashlib
import json
import math
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.keyed import materialize

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def warc_record(key: int | None, url: str | None, payload: bytes, length: int, digest: str, refers_to: int | None,
                date: str) -> bytes:
    """A response record, or a revisit record that names the response with the same payload.

    ``length`` is that of the full payload, which a revisit record leaves out. Without a
    key, the record is named by a UUID.
    """
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % length
    block = http if refers_to is not None else http + payload
    name = f"urn:uuid:{uuid.uuid4()}" if key is None else f"urn:page:{key}"
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<{name}>",
        "WARC-Date": date, "WARC-Target-URI": quote(url or "", safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "Content-Type": "application/http; msgtype=response"}
    if refers_to is not None:
        head |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    lines = "".join(f"{k}: {v}\r\n" for k, v in (head | {"Content-Length": len(block)}).items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def _headers(lines: list[bytes]) -> dict[str, str]:
    """Header fields by lower-case name."""
    parts = (line.decode("utf-8", "replace").partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, _, value in parts}


def _hex_digest(stated: str) -> str | None:
    """A stated SHA-1 in hex, whether it is written in base 32 or 16; None for other digests."""
    kind, _, value = stated.partition(":")
    if kind.lower() != "sha1" or len(value) not in (32, 40):
        return None
    return base64.b32decode(value.upper()).hex() if len(value) == 32 else value.lower()


def parse_record(data: bytes) -> dict | None:
    """One response or revisit record; None for records of other types, which hold no page.

    ``id`` and ``refers_to`` are page ids, None where other software or a UUID named the
    record; ``record_id`` and ``refers_to_record`` are the full names. Payloads are as
    they were transferred. A response's digest is that of its payload, and a stated one
    that differs is an error. For revisits, digest and length are as stated, or None.
    """
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = _headers(head.split(b"\r\n")[1:])
    kind = fields.get("warc-type")
    if kind not in ("response", "revisit"):
        return None
    block = rest[:int(fields["content-length"])]
    http, payload = {}, block
    if block.startswith(b"HTTP/"):
        lines, _, payload = block.partition(b"\r\n\r\n")
        http = _headers(lines.split(b"\r\n")[1:])
    digest, length = _hex_digest(fields.get("warc-payload-digest", "")), http.get("content-length")
    if kind == "response":
        stated, digest, length = digest, hashlib.sha1(payload).hexdigest(), len(payload)
        # Others may state the digest of a payload whose transfer coding was taken off.
        if stated not in (None, digest) and "transfer-encoding" not in http:
            raise ValueError(f"damaged record {fields.get('warc-record-id')}")
    name = lambda field: fields[field].strip("<>") if field in fields else None
    page = lambda field: int(name(field)[9:]) if (name(field) or "").startswith("urn:page:") else None
    return {"id": page("warc-record-id"), "record_type": kind, "payload_digest": digest,
            "payload_bytes": None if length is None else int(length), "refers_to": page("warc-refers-to"),
            "record_id": name("warc-record-id"), "refers_to_record": name("warc-refers-to"),
            "url": name("warc-target-uri"), "payload": payload if kind == "response" else None}


def unpacked(data: bytes, step: int = 1 << 16) -> Iterator[bytes]:
    """The records of a run of gzip members."""
    at = 0
    while at < len(data):
        unpack, parts = zlib.decompressobj(wbits=31), []
        while not unpack.eof and at < len(data):
            part = data[at:at + step]
            parts.append(unpack.decompress(part))
            at += len(part) - len(unpack.unused_data)
        yield b"".join(parts)


def zip_members(file, size: int) -> dict[str, tuple[int, int]]:
    """(start, length) of the data of each stored member of a ZIP file, from its directories."""
    def read(at: int, length: int) -> bytes:
        file.seek(at)
        return file.read(length)

    tail_at = max(0, size - 65557)
    tail = read(tail_at, size - tail_at)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("not a ZIP file")
    length, start = struct.unpack_from("<LL", tail, end + 12)
    if end >= 20 and tail[end - 20:end - 16] == b"PK\6\7":
        wide = read(struct.unpack_from("<Q", tail, end - 12)[0], 56)
        length, start = struct.unpack_from("<QQ", wide, 40)
    directory, at, members = read(start, length), 0, {}
    while at < length:
        method, packed, full = struct.unpack_from("<10xH8xLL", directory, at)
        name_n, extra_n, note_n, header = struct.unpack_from("<HHH8xL", directory, at + 28)
        name = directory[at + 46:at + 46 + name_n].decode()
        extra, place = directory[at + 46 + name_n:at + 46 + name_n + extra_n], 0
        while place + 4 <= len(extra):
            tag, n = struct.unpack_from("<HH", extra, place)
            if tag == 1:  # 64-bit values stand only for fields that are full
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, place + 4))
                full, packed, header = (next(wide) if v == 0xFFFFFFFF else v for v in (full, packed, header))
            place += 4 + n
        if method == 0:
            own = struct.unpack_from("<HH", read(header, 30), 26)
            members[name] = (header + 30 + sum(own), full)
        at += 46 + name_n + extra_n + note_n
    return members


def index_places(file, members: dict[str, tuple[int, int]]) -> list[tuple[str | None, int]]:
    """(archive, offset) of the records that a package's stored indexes name.

    Index lines end with a JSON object; other lines and other kinds of index are passed
    over, since records are found without them too. The archive is None where none is named.
    """
    places = []
    for name, (start, length) in members.items():
        kind = name.removesuffix(".gz").rsplit(".", 1)[-1]
        if not name.startswith("indexes/") or kind not in ("jsonl", "cdx", "cdxj"):
            continue
        file.seek(start)
        data = file.read(length)
        for line in (b"".join(unpacked(data)) if name.endswith(".gz") else data).splitlines():
            place = json.loads(line[line.index(b"{"):]) if b"{" in line else {}
            if "offset" in place:
                places.append((place.get("filename"), int(place["offset"])))
    return places


def write_packages(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z", id_col: str = "page_id",
                   url_col: str = "url", body_col: str = "html", least_bytes: int = 1000,
                   package_bytes: int = 1 << 30) -> DataFrame:
    """Write one record per row under ``folder``; returns (package, records), written once.

    Of records with equal payloads of at least ``least_bytes`` bytes, the one with
    the largest id is a response and the others revisit it. Null bodies are empty
    payloads; a row with a null id gets a record named by a UUID, which others never revisit.
    Each attempt of a task writes files of its own, and only those of the attempt that
    counts are returned.
    """
    body = F.coalesce(F.col(body_col), F.lit("")).cast("binary")
    full = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), body.alias("body"), F.sha1(body).alias("digest"))
    full = full.withColumn("same", F.when(F.octet_length("body") >= least_bytes, F.sha2("body", 256)))
    repeated = materialize(full.where("same is not null").groupBy("same").agg(
        F.max("id").alias("last"), F.count(F.lit(1)).alias("n")).where("n > 1"))
    # Fewer than 1000 payloads can hold over a thousandth of the repeats each. They are sent to every task,
    # so that their rows need not meet in one; only rows of other payloads are joined by payload.
    common = F.col("n") * 1000 > (repeated.agg(F.sum("n")).first()[0] or 0)
    often = F.broadcast(repeated.where(common).select("same", F.col("last").alias("often")))
    full = full.join(often, "same", "left").withColumn(
        "same", F.when(F.col("same").isNotNull() & F.col("often").isNull(), F.col("same")).otherwise(
            F.concat(F.lit("row "), F.xxhash64("id", "url"))))
    # Ids travel as text, since pandas would turn a column of numbers and nulls into floats.
    revisits = F.col("last").isNotNull() & ~F.col("last").eqNullSafe(F.col("id"))
    records = full.join(repeated.where(~common).select("same", "last"), "same", "left").withColumn(
        "last", F.coalesce("often", "last")).select(
        F.col("id").cast("string").alias("id"), "url", "digest",
        F.when(revisits, F.col("last").cast("string")).alias("refers_to"), F.when(~revisits, F.col("body")).alias("body"),
        F.octet_length("body").alias("length"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = pafs.FileSystem.from_uri(folder)
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        row = next(rows, None)
        while row is not None:
            store.create_dir(root, recursive=True)
            name, places, at = f"{uuid.uuid4().hex}.wacz", [], 0
            with store.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w") as package:
                with package.open(RECORDS, "w", force_zip64=True) as member:
                    while row is not None and at < package_bytes:
                        refers_to = None if pd.isna(row.refers_to) else int(row.refers_to)
                        key = None if pd.isna(row.id) else int(row.id)
                        record = warc_record(key, row.url, row.body or b"", int(row.length),
                                             row.digest, refers_to, date)
                        packer = zlib.compressobj(1, wbits=31)
                        data = packer.compress(record) + packer.flush()
                        member.write(data)
                        places.append({"id": key, "offset": at, "length": len(data)})
                        at += len(data)
                        row = next(rows, None)
                package.writestr(INDEX, "".join(json.dumps(p) + "\n" for p in places))
            yield pd.DataFrame({"package": [f"{folder}/{name}"], "records": [len(places)]})

    return materialize(records.mapInPandas(write, "package string, records long"))


def _dealt(places: DataFrame, per_task: int) -> DataFrame:
    """Spread rows that are small but stand for much reading; a fixed number of tasks is never merged."""
    return places.repartition(max(1, math.ceil(places.count() / per_task)), *places.columns)


def read_packages(packages: DataFrame, range_bytes: int = 1 << 22, payloads: bool = True) -> DataFrame:
    """One row per response or revisit record of the packages named in column ``package``.

    Every stored ``archive/*.warc.gz`` member is read, whoever wrote the package; records
    of other types, such as requests, are passed over. Indexes say where records begin;
    members are cut there into ranges of about ``range_bytes``, which are dealt to tasks
    and read one by one. A member that no index covers is read whole.
    """
    def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["package"]:
                store, inner = pafs.FileSystem.from_uri(path)
                with store.open_input_file(inner) as file:
                    members = zip_members(file, file.size())
                    archives = sorted(m for m in members if m.startswith("archive/") and m.endswith(".warc.gz"))
                    places = index_places(file, members)
                for name in archives:
                    start, length = members[name]
                    cuts = [0]
                    for at in sorted({at for archive, at in places if archive in (name.split("/")[-1], name)
                                      or archive is None and len(archives) == 1}):
                        if at - cuts[-1] >= range_bytes:
                            cuts.append(at)
                    yield pd.DataFrame({"package": path, "start": [start + c for c in cuts],
                                        "length": [b - a for a, b in zip(cuts, [*cuts[1:], length])]})

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start, length in batch.itertuples(index=False):
                store, inner = pafs.FileSystem.from_uri(path)
                with store.open_input_file(inner) as file:
                    file.seek(start)
                    data = file.read(length)
                if found := [record for record in map(parse_record, unpacked(data)) if record]:
                    yield pd.DataFrame({c: pd.Series([r[c] for r in found], dtype="Int64" if c in numbers else None)
                                        for c in columns})

    numbers = ("id", "refers_to", "payload_bytes")
    columns = ["id", "url", "record_type", "payload_digest", "payload_bytes", "refers_to", "record_id",
               "refers_to_record", *["payload"] * payloads]
    schema = ", ".join(f"{c} {'long' if c in numbers else 'binary' if c == 'payload' else 'string'}" for c in columns)
    found = materialize(_dealt(packages.select("package"), 4).mapInPandas(
        locate, "package string, start long, length long"))
    return _dealt(found, 8).mapInPandas(read, schema)
