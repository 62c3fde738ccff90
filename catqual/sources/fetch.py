"""Reading dataset rows from the portal's row API, in pages, on the executors.

A page plan (one row per ``uid, page_offset, page_limit``) is spread over tasks
and each task requests its pages with ``mapInArrow``; the partition count caps
how many requests run at once. Failures are retried inside the task a bounded
number of times with exponential back-off; every attempt, good or not, becomes
one landed row with the ``page_fetches`` schema, so the landing records what
happened and the scorer picks the final attempt per page.

A task retried after an executor loss repeats its requests; the attempt rows it
produces carry the same ``fetch_id`` (a hash of run, page and attempt), so the
scorer counts them once. Land the responses before scoring, so scoring never
re-requests.

Transports are small picklable callables ``(uid, offset, limit) -> (status,
body, error)``: ``HttpTransport`` asks the portal. ``LandedPages`` answers a whole
plan from a table of pages instead (e.g. to replay a run).
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import sys
import time
import urllib.error
import urllib.parse
import urllib.request

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catqual.sources.tables import PAGE_FETCHES_SCHEMA

LANDED_FLAGS_SCHEMA = T.StructType(
    [f for f in PAGE_FETCHES_SCHEMA.fields if f.name not in ("body", "error")]
    + [T.StructField("good", T.BooleanType(), True),
       T.StructField("records", T.IntegerType(), True)])

# Statuses worth asking again: throttling and server errors.
RETRY_STATUSES = {429, 500, 502, 503, 504}


class HttpTransport:
    """GET ``{base_url}/resource/{uid}.json?$limit=..&$offset=..`` with an
    optional application token; no status raises, every outcome is returned."""

    def __init__(self, base_url: str, app_token: str | None = None, timeout: float = 60.0):
        self.base_url = base_url.rstrip("/")
        self.app_token = app_token
        self.timeout = timeout

    def url(self, uid: str, offset: int, limit: int) -> str:
        query = urllib.parse.urlencode({"$limit": limit, "$offset": offset, "$order": ":id"})
        return f"{self.base_url}/resource/{urllib.parse.quote(uid)}.json?{query}"

    def __call__(self, uid: str, offset: int, limit: int):
        request = urllib.request.Request(self.url(uid, offset, limit))
        if self.app_token:
            request.add_header("X-App-Token", self.app_token)
        try:
            with urllib.request.urlopen(request, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8", "replace"), None
        except urllib.error.HTTPError as e:
            return e.code, e.read().decode("utf-8", "replace"), None
        except Exception as e:
            return None, None, f"{type(e).__name__}: {e}"


class LandedPages:
    """Answers page requests from a table of page bodies (uid, page_offset, body).

    The requests are joined with the table, so it can lie wherever Spark reads. As the
    portal does, a page past a dataset's last one is an empty array; other pages that
    the table lacks are answered 404.

    Bodies only meet the requests for them. A few requests are sent to the table's tasks, so
    that asking for the next pages of one dataset moves no other page.
    """

    def __init__(self, pages: DataFrame):
        self.pages = pages.select("uid", "page_offset", "body")

    def fetch(self, plan: DataFrame, run_id: str) -> DataFrame:
        page = ["uid", "page_offset"]
        held = self.pages.join(plan, page)
        lacking = plan.join(self.pages.select(*page), page, "left_anti")
        last = self.pages.groupBy("uid").agg(F.max("page_offset").alias("_last"))
        past = F.coalesce(F.col("page_offset") > F.col("_last"), F.lit(False))
        lacking = lacking.join(last, "uid", "left").withColumn("body", F.when(past, "[]"))
        key = F.xxhash64(F.lit(run_id), "uid", "page_offset", "first_attempt")
        return held.unionByName(lacking.select(*held.columns)).select(
            F.shiftrightunsigned(key, 1).alias("fetch_id"), "uid", "page_offset", "page_limit",
            F.col("first_attempt").cast("int").alias("attempt"),
            F.current_timestamp().alias("fetched_at"),
            F.when(F.col("body").isNotNull(), 200).otherwise(404).cast("int").alias("http_status"),
            "body", F.lit(None).cast("string").alias("error"))


def attempt_id(run_id: str, uid: str, offset: int, attempt: int) -> int:
    digest = hashlib.blake2b(f"{run_id}|{uid}|{offset}|{attempt}".encode(), digest_size=8)
    return int.from_bytes(digest.digest(), "big") >> 1


def _fetch_batches(transport, run_id: str, max_attempts: int, backoff: float):
    schema = pa.schema([
        ("fetch_id", pa.int64()), ("uid", pa.string()), ("page_offset", pa.int64()),
        ("page_limit", pa.int32()), ("attempt", pa.int32()), ("fetched_at", pa.timestamp("us")),
        ("http_status", pa.int32()), ("body", pa.string()), ("error", pa.string()),
    ])

    def fetch(batches):
        for batch in batches:
            out = []
            for req in batch.to_pylist():
                uid, offset, limit = req["uid"], req["page_offset"], req["page_limit"]
                first = int(req.get("first_attempt") or 1)
                last = first + max_attempts - 1
                for attempt in range(first, last + 1):
                    status, body, error = transport(uid, offset, limit)
                    out.append({"fetch_id": attempt_id(run_id, uid, offset, attempt),
                                "uid": uid, "page_offset": offset, "page_limit": limit,
                                "attempt": attempt,
                                "fetched_at": dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
                                "http_status": status, "body": body, "error": error})
                    if status is not None and status not in RETRY_STATUSES:
                        break
                    if attempt < last:
                        time.sleep(backoff * 2 ** (attempt - first))
            yield pa.RecordBatch.from_pylist(out, schema=schema)

    return fetch


def fetch_pages(plan: DataFrame, transport, run_id: str, max_attempts: int = 3,
                backoff: float = 1.0, concurrency: int | None = None) -> DataFrame:
    """Request every page of ``plan`` (uid, page_offset, page_limit and optionally
    first_attempt) and return one row per attempt, in the ``page_fetches``
    schema. ``concurrency`` sets how many tasks request at once."""
    if isinstance(transport, LandedPages):
        return transport.fetch(plan, run_id)
    # Ship this module's code with the task, so executors need no installed copy.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    cols = ["uid", "page_offset", "page_limit"]
    if "first_attempt" in plan.columns:
        cols.append("first_attempt")
    requests = plan.select(*cols)
    if concurrency:
        requests = requests.repartition(concurrency)
    return requests.mapInArrow(_fetch_batches(transport, run_id, max_attempts, backoff),
                               PAGE_FETCHES_SCHEMA)


def land(fetched: DataFrame, landed_path: str) -> None:
    """Append attempt rows to the landing table (one committed Spark job), with
    each attempt's ``good`` flag and record count, so planning the next requests
    reads small columns instead of parsing every landed body again."""
    from catqual.functions.json_values import parse_items
    (parse_items(fetched, "_items", F.when(F.col("http_status") == 200, F.col("body")))
     .select(*PAGE_FETCHES_SCHEMA.fieldNames(),
             F.coalesce(F.col("_items").isNotNull(), F.lit(False)).alias("good"),
             F.size("_items").cast("int").alias("records"))
     .withColumn("records", F.when(F.col("good"), F.col("records")))
     .write.mode("append").parquet(landed_path))


def read_landed(spark: SparkSession, landed_path: str) -> DataFrame:
    """The landed attempts in the ``page_fetches`` schema."""
    return spark.read.schema(PAGE_FETCHES_SCHEMA).parquet(landed_path)


def landed_page_status(spark: SparkSession, landed_path: str) -> DataFrame:
    """Per landed page, from the flags stored at landing (no body is read):
    good, records of the chosen good attempt, attempts, page_limit and
    last_status, as ``page_results(detail=True)`` gives them."""
    flags = spark.read.schema(LANDED_FLAGS_SCHEMA).parquet(landed_path)
    order = F.struct("attempt", "fetched_at", "fetch_id")
    return (flags.groupBy("uid", "page_offset")
            .agg(F.bool_or("good").alias("good"),
                 F.max_by(F.when(F.col("good"), F.col("records")),
                          F.struct(F.col("good"), order)).alias("records"),
                 F.count_distinct("fetch_id").cast("long").alias("attempts"),
                 F.max("page_limit").alias("page_limit"),
                 F.max_by("http_status", order).alias("last_status")))


def next_attempts(pending: DataFrame, landed: DataFrame) -> DataFrame:
    """Numbers the next attempt of each pending page after those already landed."""
    done = landed.groupBy("uid", "page_offset").agg(F.max("attempt").alias("_last"))
    return (pending.join(done, ["uid", "page_offset"], "left")
            .withColumn("first_attempt", (F.coalesce("_last", F.lit(0)) + 1).cast("int"))
            .drop("_last"))
