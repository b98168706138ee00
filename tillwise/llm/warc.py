"""Web archives: WARC records in Zstandard files, one frame per record, with a shared dictionary.

An archive starts with a skippable frame that holds the dictionary its records are compressed with; every
record follows as a frame of its own, so a reader can start at any of them. Pages whose content was archived
before are kept as short 'revisit' records that refer to the first one.

Each task writes one archive under a name that depends only on its partition, first to a hidden file that is
then renamed. A task that is run again replaces its archive and never adds a second one.

Defined results for odd input: a NULL page is an empty payload; repeated rows give a record each; rows without
a page_id are archived without a page number, never as a revisit; an empty table gives no records. Damaged
records come back with the reason in ``error`` instead of ending the job; where frames cannot be decoded, one row
stands for the whole damaged stretch, and the records after it are read.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.text import read
from tillwise.sources.tables import new_run_folder

DICTIONARY_MAGIC = 0x184D2A5D
ZSTD_MAGIC = b"\x28\xb5\x2f\xfd"
DICTIONARY_BYTES = 1 << 15
#: Records, and bytes of each, that an archive's dictionary is trained on.
DICTIONARY_RECORDS, DICTIONARY_SAMPLE = 400, 1 << 13
#: Shorter payloads are never stored as revisits, which would take more space.
MIN_REVISIT_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Compressed bytes given to the decoder at a time; what it leaves over belongs to the next record.
CHUNK = 1 << 14
#: Bytes of an archive that are fetched at a time.
HELD_BYTES = 1 << 22

RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
    "payload binary, error string"
)


def _record_id(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, f'page:{page_id}')}>"


def format_record(page_id: int | None, url: str | None, payload: bytes, digest: str, first: int | None, date: str) -> bytes:
    """One WARC record: the HTTP response, or, if ``first`` is given, only its header and a reference."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first is not None else http + payload
    fields = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": "".join((url or "").splitlines()),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": "" if page_id is None else str(page_id),
        "Content-Type": "application/http; msgtype=response",
    }
    if first is not None:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": _record_id(first), "Refers-To-Page-ID": str(first)}
    fields["Content-Length"] = str(len(block))
    header = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return b"WARC/1.1\r\n" + header.encode() + b"\r\n" + block + b"\r\n\r\n"


def _headers(data: bytes) -> tuple[str, dict[str, str]]:
    start, *lines = data.decode("utf-8", "replace").split("\r\n")
    return start, {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def parse_record(data: bytes) -> tuple:
    """A record's values in the order of ``RECORD_SCHEMA``, after checking its headers, lengths and digest."""
    header, _, rest = data.partition(b"\r\n\r\n")
    version, fields = _headers(header)

    def number(name: str) -> int | None:
        return int(fields[name]) if fields.get(name, "").isdecimal() else None

    page_id, kind, first = number("page-id"), fields.get("warc-type"), number("refers-to-page-id")
    digest = fields.get("warc-payload-digest", "").removeprefix("sha256:")
    missing = [n for n in ("warc-type", "warc-record-id", "warc-date", "content-length") if not fields.get(n)]
    length, error, size, payload = number("content-length"), None, None, None
    if not version.startswith("WARC/1."):
        error = "not a WARC record"
    elif missing:
        error = f"missing {', '.join(missing)}"
    elif length is None or len(rest) != length + 4 or not rest.endswith(b"\r\n\r\n"):
        error = "wrong length"
    else:
        http, _, payload = rest[:-4].partition(b"\r\n\r\n")
        declared = _headers(http)[1].get("content-length", "")
        size = int(declared) if declared.isdecimal() else None
        if kind == "revisit":
            payload = None
        elif size != len(payload):
            error = "wrong payload length"
        elif hashlib.sha256(payload).hexdigest() != digest:
            error = "wrong payload digest"
    return page_id, fields.get("warc-target-uri"), kind, first, size, digest, payload, error


class Archive:
    """An archive file of any size, of which ``HELD_BYTES`` are held at a time."""

    def __init__(self, file: pa.NativeFile) -> None:
        self.file, self.size = file, file.size()
        self.start, self.held = 0, b""

    def read(self, at: int, n: int) -> bytes:
        """``n`` bytes from ``at`` on, or as many as there are."""
        end = min(at + n, self.size)
        if not self.start <= at <= end <= self.start + len(self.held):
            self.file.seek(at)
            self.start, self.held = at, self.file.read(max(n, HELD_BYTES))
        return self.held[at - self.start : end - self.start]

    def find(self, mark: bytes, at: int) -> int:
        """Where ``mark`` occurs next from ``at`` on, or the end of the archive."""
        while at < self.size:
            found = self.read(at, CHUNK).find(mark)
            if found >= 0:
                return at + found
            at += CHUNK - len(mark) + 1
        return self.size


def _opened(archive: Archive) -> tuple[int, zstandard.ZstdDecompressor]:
    """Where the records of an archive start, and a decoder with the dictionary from its leading frame."""
    head = archive.read(0, 8)
    if len(head) < 8 or struct.unpack_from("<I", head)[0] != DICTIONARY_MAGIC:
        return 0, zstandard.ZstdDecompressor()
    at = 8 + struct.unpack_from("<I", head, 4)[0]
    if archive.read(8, len(ZSTD_MAGIC)) == ZSTD_MAGIC:
        content, at = _frame(zstandard.ZstdDecompressor(), archive, 8)  # its end, even if the length is damaged
    else:
        content = archive.read(8, at - 8)
    return at, zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))


def _frame(decoder: zstandard.ZstdDecompressor, archive: Archive, at: int) -> tuple[bytes, int]:
    """The decoded frame that starts at ``at``, and where it ends."""
    frame, parts = decoder.decompressobj(), []
    while not frame.eof:
        if at >= archive.size:
            raise zstandard.ZstdError("the last frame is cut off")
        chunk = archive.read(at, CHUNK)
        parts.append(frame.decompress(chunk))
        at += len(chunk) - len(frame.unused_data)
    return b"".join(parts), at


def frames_and_errors(archive: Archive) -> Iterator[bytes | zstandard.ZstdError]:
    """The decoded frames of an archive, one after the other, with one error in place of each damaged stretch.

    After an error, reading goes on at the next place that looks like a frame and holds a WARC record. The
    bytes that mark a frame can also occur within a damaged one.
    """
    at, error, decoder = 0, None, zstandard.ZstdDecompressor()
    try:
        at, decoder = _opened(archive)
    except zstandard.ZstdError as damage:
        error, at = damage, archive.find(ZSTD_MAGIC, 0)
    while at < archive.size:
        try:
            record, end = _frame(decoder, archive, at)
        except zstandard.ZstdError as damage:
            error, record = error or damage, b""
        if error is None or record.startswith(b"WARC/"):
            if error is not None:
                yield error
            yield record
            at, error = end, None
        else:
            at = archive.find(ZSTD_MAGIC, at + 1)
    if error is not None:
        yield error


def read_frames(archive: bytes) -> Iterator[bytes]:
    """The decoded frames of an archive up to the first damaged one, which raises its error."""
    for frame in frames_and_errors(Archive(pa.BufferReader(archive))):
        if isinstance(frame, zstandard.ZstdError):
            raise frame
        yield frame


def _compressed(records: Iterator[bytes]) -> Iterator[bytes]:
    """The parts of an archive file: the dictionary's frame, then a frame for each record."""
    first = [r for _, r in zip(range(DICTIONARY_RECORDS), records, strict=False)]
    dictionary = None
    try:
        # Given parameters, training takes one pass instead of a search for the best ones.
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, [r[:DICTIONARY_SAMPLE] for r in first], k=200, d=8)
    except zstandard.ZstdError:
        pass  # too few records to learn from: the archive goes without
    if dictionary is not None:
        content = zstandard.ZstdCompressor().compress(dictionary.as_bytes())
        yield struct.pack("<II", DICTIONARY_MAGIC, len(content)) + content
    encoder = zstandard.ZstdCompressor(level=3, dict_data=dictionary)
    for record in first:
        yield encoder.compress(record)
    for record in records:
        yield encoder.compress(record)


def with_revisits(pages: DataFrame) -> DataFrame:
    """(page_id, url, payload, digest, first_id) for every row of ``pages`` (page_id, url, html); first_id is
    the smallest page_id with an equal payload where that is another page's."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    firsts = (
        hashed.where((F.octet_length("payload") >= MIN_REVISIT_BYTES) & F.col("page_id").isNotNull())
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    other = F.when(F.col("page_id") > F.col("first_id"), F.col("first_id"))
    return hashed.join(firsts, "digest", "left").select("page_id", "url", "payload", "digest", other.alias("first_id"))


def write_archives(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z") -> int:
    """Archives ``pages`` (page_id, url, html) in ``folder``, a URI that all executors can write to, and
    returns the number of records. ``date`` is the capture time in every record."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written = 0

        def records() -> Iterator[bytes]:
            nonlocal written
            for rows in batches:
                for values in zip(*rows.columns, strict=True):
                    page_id, url, payload, digest, first = (v.as_py() for v in values)
                    written += 1
                    yield format_record(page_id, url, payload, digest, first, date)

        task = TaskContext.get()
        files, path = pa.fs.FileSystem.from_uri(folder)
        files.create_dir(path)
        name, hidden = f"part-{task.partitionId():05d}.warc.zst", f"{path}/.attempt-{task.taskAttemptId()}"
        with files.open_output_stream(hidden) as out:
            for part in _compressed(records()):
                out.write(part)
        files.move(hidden, f"{path}/{name}")
        yield pa.RecordBatch.from_pydict({"records": [written]})

    return with_revisits(pages).mapInArrow(write, "records long").agg(F.coalesce(F.sum("records"), F.lit(0))).first()[0]


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """All records of the archives in ``folder``, with the columns of ``RECORD_SCHEMA``.

    ``payload_bytes`` is the size of the full payload also for revisits, whose own ``payload`` is NULL. Tasks get the
    archives' names and read them piece by piece, so an archive may be of any size.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
            + [("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()), ("error", pa.string())]
        )

        def parsed(path: str) -> Iterator[tuple]:
            files, name = pa.fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))
            with files.open_input_file(name) as file:
                yield from records(Archive(file))

        def records(archive: Archive) -> Iterator[tuple]:
            for frame in frames_and_errors(archive):
                damaged = isinstance(frame, zstandard.ZstdError)
                yield (None,) * 7 + (f"unreadable frame: {frame}",) if damaged else parse_record(frame)

        for rows in batches:
            for path in rows.column("path"):
                out: list[tuple] = []
                for record in parsed(path.as_py()):
                    out.append(record if with_payload else (*record[:6], None, record[7]))
                    if len(out) == 1000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)
                        out = []
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(folder)
    return files.select("path").mapInArrow(decode, RECORD_SCHEMA)


def run_web_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archives every page, reads the archives back and returns what they hold, without the payloads."""
    archives = new_run_folder(spark, "web-archive")
    archives = archives if "://" in archives or archives.startswith("file:") else f"file://{archives}"
    write_archives(read(spark, folder, "pages"), archives)
    found = read_archives(spark, archives, with_payload=False)
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "error")
