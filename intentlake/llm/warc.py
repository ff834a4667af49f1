"""Web archives (WARC 1.1): writing pages and reading them back, long records in segments included.

A record longer than a segment is written as a first part and continuation records, which may come in any order and in
any file. Reading groups them by the id of their first part, puts them in order, checks the announced length and
takes the transfer coding off the body. Archives are gzip files, so Spark hands each whole file to one task; no
other task limit depends on a record's place.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SEGMENT_BYTES = 65_536
CHUNK_BYTES = 16_384
#: Equal payloads of at least this many bytes are stored once; later captures revisit them.
REVISIT_BYTES = 1_000

_START = b"WARC/1.1\r\n"
_PARSED = ("uri string, record_id string, record_type string, refers_to string, origin string, segment int, "
           "total long, block binary")


def _frame(payload: bytes) -> bytes:
    """An HTTP response with the payload in chunked transfer coding."""
    parts = [payload[i:i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES)]
    body = b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts)
    return b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n" + body + b"0\r\n\r\n"


def body_of(message: bytes) -> bytes:
    """The body of an HTTP message, with chunked transfer coding undone; ValueError if its framing is broken."""
    head, _, body = message.partition(b"\r\n\r\n")
    fields = [line.partition(b":") for line in head.lower().split(b"\r\n")]
    if not any(name.strip() == b"transfer-encoding" and value.strip().endswith(b"chunked") for name, _, value in fields):
        return body
    parts, at = [], 0
    while True:
        line = body.find(b"\r\n", at)
        if line < 0:
            raise ValueError("chunked body ends without its last chunk")
        size = int(body[at:line].partition(b";")[0], 16)
        if size == 0:
            return b"".join(parts)
        if len(body) < line + 4 + size or body[line + 2 + size:line + 4 + size] != b"\r\n":
            raise ValueError("chunk is shorter than its announced size")
        parts.append(body[line + 2:line + 2 + size])
        at = line + 4 + size


def _record(kind: str, name: str, block: bytes, **fields: object) -> bytes:
    lines = {"WARC-Type": kind, "WARC-Record-ID": f"<{name}>", "Content-Type": "application/http; msgtype=response",
             **{k.replace("_", "-"): v for k, v in fields.items() if v is not None}, "Content-Length": len(block)}
    return _START + "".join(f"{k}: {v}\r\n" for k, v in lines.items()).encode() + b"\r\n" + block


def _write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        records = []
        for name, uri, payload, refers_to in frame.itertuples(index=False):
            target = {"WARC_Target_URI": (uri or "").replace("\r", "%0D").replace("\n", "%0A")}
            if refers_to:
                records.append(_record("revisit", name, b"HTTP/1.1 200 OK\r\n\r\n", WARC_Refers_To=f"<{refers_to}>", **target))
                continue
            message = _frame(payload)
            parts = [message[i:i + SEGMENT_BYTES] for i in range(0, len(message), SEGMENT_BYTES)]
            records.append(_record("response", name, parts[0], WARC_Segment_Number=1 if len(parts) > 1 else None, **target))
            for number, part in enumerate(parts[1:], 2):
                records.append(_record("continuation", f"{name}:{number}", part, WARC_Segment_Origin_ID=f"<{name}>",
                                       WARC_Segment_Number=number,
                                       WARC_Segment_Total_Length=len(message) if number == len(parts) else None))
        yield pd.DataFrame({"value": records})


def write_archive(pages: DataFrame, path: str) -> None:
    """Write ``pages`` (``record_id``, ``uri``, ``payload`` binary, in that order) as WARC files under ``path``.

    Of records with equal payloads of ``REVISIT_BYTES`` or more, the one with the greatest id is written in full and
    the others refer to it. Ids must be unique and neither null nor empty; a null payload is an empty one.
    """
    name, uri, payload = pages.columns
    rows = pages.select(F.col(name).alias("id"), F.col(uri).alias("uri"),
                        F.coalesce(payload, F.lit(b"")).alias("payload"))
    same = [F.sha1("payload").alias("digest"), F.length("payload").alias("size")]
    held = rows.select("id", *same).filter(F.col("size") >= REVISIT_BYTES)
    kept = held.groupBy("digest", "size").agg(F.max("id").alias("kept"), F.count(F.lit(1)).alias("times")) \
        .filter("times > 1")
    refers = held.join(kept, ["digest", "size"]).filter("id != kept").select("id", F.col("kept").alias("refers_to"))
    text = rows.join(refers, "id", "left").select("id", "uri", "payload", "refers_to").mapInPandas(_write, "value binary")
    # Two line ends close a record, so records are the lines of a text file with that separator.
    text.select(F.col("value").cast("string")).write.text(path, compression="gzip", lineSep="\r\n\r\n")


def _parse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Records from the pieces between record starts; a start inside a block is put back by the record's length."""
    held = b""
    for frame in frames:
        found = []
        for piece in frame["value"]:
            held = held + _START + piece if held else piece
            head, blank, rest = held.partition(b"\r\n\r\n")
            if not head.strip():
                held = b""
                continue
            fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode().split("\r\n"))}
            size = int(fields["content-length"])
            if len(rest) < size:
                continue
            link = {k: fields.get(k, "").strip("<>") or None for k in (
                "warc-record-id", "warc-refers-to", "warc-segment-origin-id")}
            number, total = fields.get("warc-segment-number"), fields.get("warc-segment-total-length")
            found.append((fields.get("warc-target-uri"), link["warc-record-id"], fields["warc-type"], link["warc-refers-to"],
                          link["warc-segment-origin-id"], number and int(number), total and int(total), rest[:size]))
            held = b""
        yield pd.DataFrame(found, columns=[c.split()[0] for c in _PARSED.split(", ")]).astype({"segment": "Int32", "total": "Int64"})
    if held:
        raise ValueError("the archive ends within a record")


def _unframe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        yield frame.assign(payload=[body_of(b) for b in frame["block"]]).drop(columns="block")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Pages of an archive: ``uri``, ``record_id``, ``record_type``, ``refers_to`` and ``payload``.

    Segmented records come back whole. A missing or repeated segment, or a total length that does not match, is an
    error that names the record. Revisits have an empty payload and name the record that holds theirs.
    """
    pieces = spark.read.text(path, lineSep=_START.decode()).select(F.col("value").cast("binary"))
    records = pieces.mapInPandas(_parse, _PARSED)
    entry = F.struct("segment", "total", "block", "uri")
    parts = records.filter("segment is not null").groupBy(F.coalesce("origin", "record_id").alias("record_id")).agg(
        F.array_sort(F.collect_list(entry)).alias("parts"))
    total = F.array_max("parts.total")
    block = F.aggregate("parts.block", F.lit(b""), lambda a, b: F.concat(a, b))
    broken = F.raise_error(F.concat(F.lit("segments are missing or of a wrong length: "), F.col("record_id")))
    complete = (F.transform("parts.segment", lambda s, i: s - i - 1) == F.array_repeat(F.lit(0), F.size("parts"))) \
        & F.coalesce(F.length(block) == total, F.lit(False))
    joined = parts.select(F.get("parts.uri", F.lit(0)).alias("uri"), "record_id", F.lit("response").alias("record_type"),
                          F.lit(None).cast("string").alias("refers_to"), F.when(complete, block).otherwise(broken).alias("block"))
    whole = records.filter("segment is null and record_type in ('response', 'revisit')")
    return whole.select("uri", "record_id", "record_type", "refers_to", "block").unionByName(joined).mapInPandas(
        _unframe, "uri string, record_id string, record_type string, refers_to string, payload binary")
