"""Web archives: Zstandard-compressed WARC files with a shared dictionary.

Each record is a Zstandard frame of its own. The dictionary, built from a sample of the
records, stands in a skippable frame at the start of every file. Files are written by
Spark's text writer, whose line separator is here an empty skippable frame: it ends each
record, any Zstandard reader skips it, a task that is lost is written again as a whole, and
Spark can split large files at it when it reads them back.

Of records with equal payloads, that with the largest id is stored as a response; the others
become revisits of it without payload.

Defined cases: a null payload is empty; a page without an id can be a response only where no
equal page has one, and comes back without an id; an empty table gives an archive without
records.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlytics.llm.common import drawn_rows

SEPARATOR = b"P*M\x18" + bytes(4)  # magic number and size of an empty skippable frame
DICTIONARY_MAGIC = b"\x5D*M\x18"
DICTIONARY_BYTES = 112_640
# Records that the dictionary is built from, and the longest of them.
SAMPLE_RECORDS, SAMPLE_BYTES = 1000, 1 << 16
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(page_id, url: str | None, payload: bytes, digest: str, refers_to, revisit: bool, date: str) -> bytes:
    """A response or revisit record. ``digest``: SHA-1 of the full payload in base32."""
    block = HTTP.format(len(payload)).encode() + (b"" if revisit else payload)
    fields = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", None if page_id is None else f"<urn:page:{page_id}>"),
              ("WARC-Date", date), ("WARC-Target-URI", url and "".join(url.split())), ("WARC-Payload-Digest", f"sha1:{digest}"),
              ("WARC-Profile", IDENTICAL if revisit else None), ("WARC-Refers-To", f"<urn:page:{refers_to}>" if revisit and refers_to is not None else None),
              ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    head = "".join(f"{name}: {value}\r\n" for name, value in fields if value is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def parse(data: bytes) -> dict:
    """What ``record`` was given, read back; the payload is None for a revisit."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: fields[name][len("<urn:page:"):-1] if name in fields else None
    revisit = fields["WARC-Type"] == "revisit"
    return {"page_id": page("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "payload": None if revisit else payload,
            "payload_bytes": int(http.rpartition(b": ")[2]) if revisit else len(payload),
            "payload_digest": fields["WARC-Payload-Digest"][5:] if revisit else base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To")}


def frame(compressor: zstandard.ZstdCompressor, data: bytes) -> bytes:
    """``data`` as one frame that doesn't hold the separator: where it would, a new block
    begins inside each of its occurrences."""
    packed = compressor.compress(data)
    if SEPARATOR not in packed:
        return packed
    for step in range(1, len(SEPARATOR)):
        stream, packed = compressor.compressobj(size=len(data)), b""
        parts = data.split(SEPARATOR)
        for i, part in enumerate(parts):
            packed += stream.compress((SEPARATOR[step:] if i else b"") + part + (SEPARATOR[:step] if i < len(parts) - 1 else b""))
            packed += stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        packed += stream.flush()
        if SEPARATOR not in packed:
            return packed
    raise ValueError("a record's frame holds the separator")


def build_dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary, or the samples themselves where they are too few to train on. It never
    holds the separator, as it stands in the files as it is."""
    samples = [s.replace(SEPARATOR, b"") for s in samples]
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        dictionary = b"".join(samples)[-DICTIONARY_BYTES:]
    return b"" if SEPARATOR in dictionary else dictionary


def write_archive(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", min_revisit_bytes: int = 0, id_col: str = "page_id",
                  url_col: str = "url", payload_col: str = "html") -> None:
    """Write a record per row of ``pages`` to WARC files below ``path``. ``date``: when the pages
    were fetched. Payloads shorter than ``min_revisit_bytes`` are stored each time."""
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).cast("bigint").alias("id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"),
                        F.unhex(F.sha1(payload)).alias("sha"))
    short = pages.where(F.octet_length(payload).between(1, SAMPLE_BYTES))
    samples = sorted(bytes(r["payload"]) for r in drawn_rows(short, SAMPLE_RECORDS, id_col).select(payload.alias("payload")).collect())
    dictionary = build_dictionary(samples)
    first = rows.where(F.octet_length("payload") >= min_revisit_bytes).groupBy(F.col("sha").alias("same")).agg(F.max("id").alias("keeper"))
    marked = rows.join(first, F.col("sha") == F.col("same"), "left").select(
        "id", "url", "payload", "sha", "keeper", (F.col("keeper").isNotNull() & ~F.col("id").eqNullSafe(F.col("keeper"))).alias("revisit"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor, begun = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary)), False
        for batch in batches:
            frames = [] if begun else [DICTIONARY_MAGIC + len(dictionary).to_bytes(4, "little") + dictionary]
            begun = True
            for page, url, payload, sha, keeper, revisit in zip(*[c.to_pylist() for c in batch.columns]):
                frames.append(frame(compressor, record(page, url, payload, base64.b32encode(sha).decode(), keeper, revisit, date)))
            yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["value"])

    marked.mapInArrow(pack, "value binary").select(F.col("value").cast("string")).write.option("lineSep", SEPARATOR.decode()).text(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of an archive: ``page_id``, ``url``, ``payload`` (null for a revisit),
    ``payload_bytes`` and ``payload_digest`` of the full payload, ``record_type``, ``refers_to``."""
    frames = spark.read.option("lineSep", SEPARATOR.decode()).text(path).select(F.col("value").cast("binary").alias("value"))
    is_dictionary = F.substring("value", 1, 4) == F.lit(DICTIONARY_MAGIC)
    found = frames.where(is_dictionary).distinct().limit(2).collect()  # one write gives all its files the same
    if len(found) > 1:
        raise ValueError(f"{path} holds files with different dictionaries; read each archive by its own path")
    dictionary = bytes(found[0]["value"])[8:] if found else b""
    names = ["page_id", "url", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to"]

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        kinds = [pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                read = [parse(reader.decompress(f)) for f in batch.column(0).slice(at, 500).to_pylist()]
                number = lambda v: None if v is None else int(v)
                rows = [r | {"page_id": number(r["page_id"]), "refers_to": number(r["refers_to"])} for r in read]
                yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], k) for n, k in zip(names, kinds)], names)

    return frames.where(~is_dictionary).mapInArrow(
        unpack, "page_id bigint, url string, payload binary, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint")
