"""Web archives: write pages as WARC records and read archives back in parallel.

A file is read in blocks by many tasks. Wherever the magic of a record stands, a task
notes a candidate record and where its successor would begin. A payload can hold that
magic too, so pointer jumping from the start of each file keeps only the candidates that
the chain of records reaches.
"""

from __future__ import annotations

import functools

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from catqual.llm.frames import read_table, stored
from catqual.session import scratch_path

MAGIC = b"WARC/1."
_END = "\r\n\r\n"
_FIELDS = {"type": "warc-type", "record_id": "warc-record-id", "uri": "warc-target-uri",
           "refers_to": "warc-refers-to", "digest": "warc-payload-digest", "http_length": None, "payload": None}
_RECORD = ", ".join(f"{f} {'binary' if f == 'payload' else 'long' if f == 'http_length' else 'string'}" for f in _FIELDS)


def write_archives(pages: DataFrame, path: str, least: int = 100, date: str = "1970-01-01T00:00:00Z",
                   page_id: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write one record per row to uncompressed archives, one file per task.

    Of pages with the same content of ``least`` bytes or more, that with the smallest id is
    a response; the others are written as revisits that refer to it and hold no content.
    A null page is empty. Pages without an id are responses, and none refers to them.
    """
    rows = pages.select(F.col(page_id).alias("id"), F.regexp_replace(F.coalesce(url, F.lit("")), r"\s", "%20").alias("url"),
                        F.coalesce(html, F.lit("")).alias("html"))
    rows = rows.withColumns({"size": F.octet_length("html"), "digest": F.sha2(F.col("html").cast("binary"), 256)})
    long = rows.where(f"size >= {least} AND id IS NOT NULL").select("id", "digest")
    first = long.groupBy("digest").agg(F.min("id").alias("original"), F.count("*").alias("n")).where("n > 1")
    # Stored, so that its size is known and few revisits do not cost a shuffle of all pages.
    again = stored(long.join(first, "digest").where("id > original").select("id", "original").distinct(), "revisits")
    rows = rows.join(again, "id", "left")

    revisit, identity = F.col("original").isNotNull(), lambda c: F.concat(F.lit("<urn:page:"), c, F.lit(">"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "size", F.lit(_END))
    body = F.when(revisit, "").otherwise(F.col("html"))
    lines = [F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
             F.concat(F.lit("WARC-Record-ID: "), identity(F.coalesce(F.col("id").cast("string"), F.lit("")))),
             F.concat(F.lit("WARC-Target-URI: "), "url"), F.lit(f"WARC-Date: {date}"),
             F.concat(F.lit("WARC-Payload-Digest: sha256:"), "digest"),
             F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), identity(F.col("original").cast("string")))),
             F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
             F.lit("Content-Type: application/http; msgtype=response"),
             F.concat(F.lit("Content-Length: "), F.octet_length(http) + F.octet_length(body))]
    record = F.concat(F.concat_ws("\r\n", *lines), F.lit(_END), http, body)
    # Every record ends with two line breaks, which the writer puts after each row.
    rows.select(record).write.option("lineSep", _END).text(path)


def read_archives(spark: SparkSession, path: str, payload: dict[str, Column] | None = None) -> DataFrame:
    """Read all records of the uncompressed archives under ``path``.

    Returns one row per record: ``file`` and ``start`` (its place), ``type``, ``record_id``,
    ``uri``, ``refers_to``, ``digest``, ``http_length`` (the length that its HTTP headers
    state) and the columns of ``payload``, made from the binary column ``payload`` where a
    record is read, so that large contents need not be moved; by default the content itself.
    Missing headers are null. A record cut off at the end of a file has what is there.
    """
    payload = payload or {"payload": F.col("payload")}
    plain = [f for f in _FIELDS if f != "payload"]
    made = [*plain, *(c.alias(n) for n, c in payload.items())]
    # Stored, because where blocks begin can change from one read of the files to the next.
    found = stored(_chunks(spark, path).select("file", "block", "at", "size", "span", F.struct(*made).alias("made")), "chunks")
    place = stored(_placed(found.select("file", "block", "at", "size", "span")), "starts")
    links = place.where("span IS NOT NULL").select("file", "block", "start", (F.col("start") + F.col("span")).alias("next"))
    records = stored(_reachable(links).join(place, ["file", "start"]), "records")

    whole = records.where("span <= size").select("file", "start", "block", "at")
    out = found.select("file", "block", "at", "made").join(whole, ["file", "block", "at"]).select("file", "start", "made.*")
    cut = records.where("span > size")
    if cut.isEmpty():
        return out

    # Records with the magic inside: every chunk belongs to the last record that began.
    begun = F.last("begin", ignorenulls=True).over(W.partitionBy("file").orderBy("start"))
    owner = place.join(cut.select("file").distinct(), "file", "left_semi") \
        .join(records.select("file", "start", F.col("start").alias("begin")), ["file", "start"], "left") \
        .withColumn("begin", begun)
    parts = owner.join(cut.select("file", F.col("start").alias("begin")), ["file", "begin"], "left_semi") \
        .select("file", "start", "begin")
    again = stored(_chunks(spark, path, raw=True).join(cut.select("file").distinct(), "file", "left_semi"), "contents")
    starts = _placed(again.select("file", "block", "at", "size")).select("file", "block", "at", "start")
    parts = starts.join(parts, ["file", "start"])
    joined = again.select("file", "block", "at", "raw").join(parts, ["file", "block", "at"]).groupBy("file", "begin") \
        .applyInArrow(_assemble, f"file string, start long, {_RECORD}")
    return out.union(joined.select("file", "start", *made))


def _placed(chunks: DataFrame) -> DataFrame:
    """Add each chunk's ``start`` in its file. The chunks must come from one read of it."""
    before = W.partitionBy("file").orderBy("block").rowsBetween(W.unboundedPreceding, -1)
    blocks = chunks.groupBy("file", "block").agg(F.sum("size").alias("size")) \
        .select("file", "block", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    return chunks.join(blocks, ["file", "block"]).withColumn("start", F.col("base") + F.col("at"))


def _chunks(spark: SparkSession, path: str, raw: bool = False) -> DataFrame:
    """What stands between two magics: its place (bytes after the start of its block), its
    size, and, if it begins like a record, the bytes to that record's successor (``span``)
    and the record's fields; with ``raw`` its bytes instead of the fields."""
    lines = spark.read.option("lineSep", MAGIC.decode()).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.col("value").cast("binary").alias("value"))
    kinds = "raw binary" if raw else _RECORD
    return lines.mapInArrow(functools.partial(_number, raw), f"file string, block long, at long, size long, span long, {kinds}")


def _number(raw: bool, batches):
    here, at = None, 0
    for batch in batches:
        rows = []
        for file, block, value in zip(*(c.to_pylist() for c in batch.columns)):
            if (file, block) != here:
                here, at = (file, block), 0
            span, record = _record(value)
            rows.append((file, block, at, len(value) + len(MAGIC), span, *([value] if raw else record)))
            at += len(value) + len(MAGIC)
        names = ["file", "block", "at", "size", "span", *(["raw"] if raw else _FIELDS)]
        kinds = [pa.string(), *[pa.int64()] * 4, *([pa.binary()] if raw else _kinds())]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)


def _kinds() -> list[pa.DataType]:
    return [{"payload": pa.binary(), "http_length": pa.int64()}.get(f, pa.string()) for f in _FIELDS]


def _headers(raw: bytes) -> dict[str, str]:
    pairs = (line.partition(b":") for line in raw.split(b"\r\n")[1:])
    return {name.strip().lower().decode("latin-1"): value.strip().decode("utf-8", "replace") for name, _, value in pairs}


def _record(raw: bytes) -> tuple[int | None, list]:
    """The bytes from this record's start to its successor's, and its fields. The first is
    None if ``raw``, which follows a magic, is no record."""
    head, found, content = raw.partition(_END.encode())
    fields = _headers(head) if found else {}
    length = fields.get("content-length", "")
    if not (length.isascii() and length.isdigit()):
        return None, [None] * len(_FIELDS)
    content, http = content[:int(length)], None
    if fields.get("content-type", "").startswith("application/http"):
        web, _, content = content.partition(_END.encode())
        http = _headers(web).get("content-length", "")
        http = int(http) if http.isascii() and http.isdigit() else None
    values = [fields.get(name) for name in _FIELDS.values() if name]
    return len(head) + int(length) + 2 * len(_END) + len(MAGIC), [*values, http, content]


def _assemble(key: tuple[pa.Scalar, ...], chunks: pa.Table) -> pa.Table:
    """One record from its chunks, with the magics between them put back."""
    parts = sorted(zip(chunks["start"].to_pylist(), chunks["raw"].to_pylist()))
    _, record = _record(MAGIC.join(raw for _, raw in parts))
    return pa.table([[k.as_py()] for k in key] + [pa.array([v], t) for v, t in zip(record, _kinds())],
                    ["file", "start", *_FIELDS])


def _reachable(links: DataFrame) -> DataFrame:
    """The (file, start) of every candidate on the chain from its file's first record.

    Each task first follows the chains inside its block, so pointers lead from block to
    block. Each step doubles how far they reach: a file of n blocks takes log n steps.
    """
    kinds = "file string, start long"
    jump = stored(links.groupBy("file", "block").applyInArrow(_exits, f"{kinds}, next long"), "jumps")
    starts = links.select("file", "start")
    reached, count = stored(starts.where(F.col("start") == len(MAGIC)), "reached"), -1
    while (now := reached.count()) != count:
        count = now
        ahead = reached.join(jump, ["file", "start"]).select("file", F.col("next").alias("start"))
        reached = stored(reached.union(ahead.join(starts, ["file", "start"], "left_semi")).distinct(), "reached")
        second = jump.select("file", F.col("start").alias("next"), F.col("next").alias("after"))
        jump = stored(jump.join(second, ["file", "next"]).select("file", "start", F.col("after").alias("next")), "jumps")
    entries = links.join(reached.withColumn("entry", F.lit(True)), ["file", "start"], "left")
    return entries.groupBy("file", "block").applyInArrow(_followed, kinds)


def _exits(links: pa.Table) -> pa.Table:
    """Where each candidate's chain leaves the block."""
    leaves = {}
    for start, after in sorted(zip(links["start"].to_pylist(), links["next"].to_pylist()), reverse=True):
        leaves[start] = leaves.get(after, after)
    return pa.table({"file": [links["file"][0].as_py()] * len(leaves), "start": list(leaves), "next": list(leaves.values())})


def _followed(links: pa.Table) -> pa.Table:
    """The candidates on the chain from where it enters the block."""
    after = dict(zip(links["start"].to_pylist(), links["next"].to_pylist()))
    chain = []
    here = min((s for s, entry in zip(links["start"].to_pylist(), links["entry"].to_pylist()) if entry), default=None)
    while here in after:
        chain.append(here)
        here = after[here]
    return pa.table({"file": pa.array([links["file"][0].as_py()] * len(chain), pa.string()), "start": pa.array(chain, pa.int64())})


def page_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to archives, read them back, and give each page's record: the length
    and digest of its full content, its type, and the page that a revisit refers to."""
    path = scratch_path(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), path)
    records = read_archives(spark, path, {"size": F.octet_length("payload").cast("long"),
                                          "sha": F.sha2("payload", 256)})
    page = lambda name: F.nullif(F.regexp_extract(name, r"^<urn:page:(.*)>$", 1), F.lit("")).cast("long")
    revisit = F.col("type") == "revisit"
    return records.select(
        page("record_id").alias("page_id"), F.when(revisit, F.col("http_length")).otherwise(F.col("size")).alias("payload_bytes"),
        F.when(revisit, F.regexp_replace("digest", "^sha256:", "")).otherwise(F.col("sha")).alias("payload_digest"),
        F.col("type").alias("record_type"), page("refers_to").alias("refers_to"))
