"""Legacy ARC web archives converted to WARC.

An ARC archive opens with a block that names its version; every record then has
one header line, whose fields depend on that version, and as many bytes as the
line declares.  WARC needs more than that: an identifier, an ISO date, a type
and digests, all of which are derived from the record itself, so that a repeated
conversion gives the same archive.  A payload that an earlier record holds is
not stored again; a `revisit` record points to that one.

Spark's text writer writes the files, with the two empty lines that end a WARC
record as its separator, so a failed task's part never shows.
"""

from __future__ import annotations

import gzip
import io
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Fields of a record's header line by the archive's version.
ARC_FIELDS = {
    1: ("url", "ip", "date", "type", "length"),
    2: ("url", "ip", "date", "type", "status", "checksum", "location", "offset", "file", "length"),
}
RECORD_END = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Smaller payloads are always stored: pointing to them would save nothing.
REVISIT_BYTES = 100


@dataclass
class ArcRecord:
    url: str
    ip: str
    date: str
    type: str
    content: bytes

    @property
    def over_http(self) -> bool:
        return self.content.startswith(b"HTTP/")

    @property
    def payload(self) -> bytes:
        """The content without its HTTP headers."""
        return self.content.partition(b"\r\n\r\n")[2] if self.over_http else self.content


def read_arc(data: bytes) -> Iterator[ArcRecord]:
    """The records of one archive after its version block; a record that is cut off ends the archive with what there is.

    Raises ValueError on a header line that doesn't fit the version.
    """
    place, version = 0, None
    while place < len(data):
        if data[place : place + 1] in (b"\n", b"\r"):
            place += 1
            continue
        line, _, _ = data[place : data.find(b"\n", place) + 1 or len(data)].partition(b"\n")
        place += len(line) + 1
        fields = line.decode("utf-8", "replace").rstrip("\r").split(" ")
        names = ARC_FIELDS[version or 1]
        if version is None and len(fields) == len(ARC_FIELDS[2]):
            names = ARC_FIELDS[2]
        # Only the URL may hold spaces.
        extra = len(fields) - len(names)
        if extra < 0 or not fields[-1].isdigit():
            raise ValueError(f"not an ARC version {version or 1} header: {line[:200]!r}")
        header = dict(zip(names, [" ".join(fields[: extra + 1]), *fields[extra + 1 :]], strict=True))
        content = data[place : place + int(header["length"])]
        place += int(header["length"])
        if version is None:
            if not header["url"].startswith("filedesc:"):
                raise ValueError("an ARC archive starts with a filedesc block")
            version = int(content.split(b" ", 1)[0])
            if version not in ARC_FIELDS:
                raise ValueError(f"ARC version {version} is unknown")
            continue
        yield ArcRecord(header["url"], header["ip"], header["date"], header["type"], content)


def iso_date(date: str) -> str:
    """An ARC date (up to 14 digits) as WARC wants it; missing parts are the earliest."""
    full = date + "00000101000000"[len(date) :]
    return f"{full[:4]}-{full[4:6]}-{full[6:8]}T{full[8:10]}:{full[10:12]}:{full[12:14]}Z"


def record_id(archive: int | None, number: int) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'arc:{archive}:{number}').urn}>"


def warc_record(record: ArcRecord, archive: int | None, number: int, first: tuple[int | None, int] | None) -> bytes:
    """The WARC record, without its end, for an archive's record; `first` is the earlier one with the same payload."""
    payload = record.payload
    block = record.content if first is None else record.content[: len(record.content) - len(payload)]
    kind = "revisit" if first else "response" if record.over_http else "resource"
    lines = [
        "WARC/1.1",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: {record_id(archive, number)}",
        f"WARC-Date: {iso_date(record.date)}",
        f"WARC-Target-URI: {record.url}",
        f"WARC-IP-Address: {record.ip}",
        f"WARC-Payload-Digest: sha256:{sha256(payload).hexdigest()}",
        f"WARC-Block-Digest: sha256:{sha256(block).hexdigest()}",
        f"ARC-Payload-Length: {len(payload)}",
        f"ARC-Archive: {'' if archive is None else archive}",
        f"ARC-Record: {number}",
        f"Content-Type: {'application/http; msgtype=response' if record.over_http else record.type}",
        f"Content-Length: {len(block)}",
    ]
    if first:
        lines += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: {record_id(*first)}", f"ARC-Refers-To: {first[0]}:{first[1]}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block


#: Records in a file before the next one begins, so that every file can be read back whole.
FILE_RECORDS = 20_000


def convert(
    archives: DataFrame, folder: str, key_column: str = "archive", content_column: str = "content", file_records: int = FILE_RECORDS
) -> None:
    """Write all records of ARC `archives` (a BIGINT key and the BINARY archive in each row) as gzipped WARC files.

    Of records with equal payloads of at least 100 bytes, the first by archive
    key and place in it keeps the payload.  Archives without a key keep all of
    theirs, and none points to them.  Rows that share a key are converted with
    their own payloads, but their records share identifiers.
    Empty and null archives have no records.
    """
    arcs = archives.select(F.col(key_column).cast("bigint").alias("archive"), F.col(content_column).alias("content"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, content in zip(batch.column("archive"), batch.column("content"), strict=True):
                for number, record in enumerate(read_arc(content.as_py() or b"")):
                    payload = record.payload
                    if len(payload) >= REVISIT_BYTES:
                        rows.append({"archive": key.as_py(), "number": number, "digest": sha256(payload).digest()})
            schema = pa.schema({"archive": pa.int64(), "number": pa.int32(), "digest": pa.binary()})
            yield pa.RecordBatch.from_pylist(rows, schema)

    held = arcs.mapInArrow(digests, "archive bigint, number int, digest binary").checkpoint()
    place = F.struct("archive", "number")
    firsts = held.where("archive IS NOT NULL").groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("copies")).where("copies > 1").checkpoint()
    # Joined on the hex form, which places both sides anew: Spark can then split
    # the partition of a payload that very many records hold.
    copies = (
        held.select("archive", "number", F.hex("digest").alias("hex"))
        .join(firsts.select(F.hex("digest").alias("hex"), "first"), "hex")
        .where(place != F.col("first"))
        .groupBy("archive")
        .agg(F.collect_list(F.struct("number", "hex", "first")).alias("copies"))
    )

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, content, copied in zip(*map(batch.column, ("archive", "content", "copies")), strict=True):
                # Archives that share a key are told apart by their payloads.
                first = {(c["number"], c["hex"]): (c["first"]["archive"], c["first"]["number"]) for c in copied.as_py() or ()}
                made = [
                    warc_record(record, key.as_py(), number, first.get((number, sha256(record.payload).hexdigest().upper())) if first else None)
                    for number, record in enumerate(read_arc(content.as_py() or b""))
                ]
                if made:
                    yield pa.RecordBatch.from_pydict({"record": pa.array(made, pa.binary())})

    written = arcs.join(copies, "archive", "left").mapInArrow(records, "record binary").select(F.col("record").cast("string"))
    options = {"maxRecordsPerFile": file_records, "lineSep": RECORD_END, "compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
    written.write.options(**options).text(folder)


RECORD = (
    "type string, id string, uri string, date string, payload_digest string, payload_bytes bigint, archive bigint, "
    "number int, refers_to_archive bigint, refers_to_number int, payload binary"
)


def read(spark: SparkSession, folder: str) -> DataFrame:
    """The records of the WARC files in `folder`, a row each; a revisit's `payload` is null, its length and digest aren't.

    Every stored payload is checked against its digest; a difference raises.
    """

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                # One record at a time is held unpacked.
                file = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content.as_py())))
                rows, size = [], 0
                while line := file.readline():
                    if not line.strip():
                        continue
                    fields = {}
                    while (line := file.readline()).strip():
                        name, _, value = line.decode().partition(":")
                        fields[name] = value.strip()
                    block = file.read(int(fields["Content-Length"]))
                    over_http = fields["Content-Type"].startswith("application/http")
                    payload = block.partition(b"\r\n\r\n")[2] if over_http else block
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
                    revisit = fields["WARC-Type"] == "revisit"
                    if not revisit and sha256(payload).hexdigest() != digest:
                        raise ValueError(f"payload of {fields['WARC-Record-ID']} differs from its digest")
                    archive, _, number = fields.get("ARC-Refers-To", "").partition(":")
                    rows.append(
                        {
                            "type": fields["WARC-Type"],
                            "id": fields["WARC-Record-ID"],
                            "uri": fields["WARC-Target-URI"],
                            "date": fields["WARC-Date"],
                            "payload_digest": digest,
                            "payload_bytes": int(fields["ARC-Payload-Length"]),
                            "archive": int(fields["ARC-Archive"]) if fields["ARC-Archive"] else None,
                            "number": int(fields["ARC-Record"]),
                            "refers_to_archive": int(archive) if archive else None,
                            "refers_to_number": int(number) if number else None,
                            "payload": None if revisit else payload,
                        }
                    )
                    size += len(block)
                    if size > 4_000_000 or len(rows) > 1_000:
                        yield pa.RecordBatch.from_pylist(rows, SCHEMA)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, SCHEMA)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(records, RECORD)


KINDS = {"string": pa.string(), "bigint": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
SCHEMA = pa.schema([(name, KINDS[kind]) for name, kind in (field.split() for field in RECORD.split(", "))])
