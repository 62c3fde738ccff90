"""Streaming jobs over landing page responses.

Both jobs read ``page_fetches`` files as a stream in file order and process
each micro-batch with ``foreachBatch``:

1. store what the result needs of the batch's attempts, partitioned so a later
   step can read back only what the batch touched;
2. recompute the result for the touched partitions from all that is stored, and
   replace just those partitions of the output (dynamic partition overwrite).

No watermark drops a late row: a retry landing days later joins the attempts
of its page and its partition is recomputed. A micro-batch replayed after a
failure changes nothing: the monitor treats copies with the same ``fetch_id`` as one
attempt, and the report's batch replaces what it stored before.
The checkpoint records which files were processed; a restart resumes there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catqual.operators import catalog as cat_ops
from catqual.operators import facts
from catqual.operators import pages as page_ops
from catqual.plans import report
from catqual.policy import Policy
from catqual.sources import storage
from catqual.sources.tables import PAGE_FETCHES_SCHEMA, REPORT_COLUMNS, REPORT_SCHEMA

DYNAMIC = {"partitionOverwriteMode": "dynamic"}
REPORT_BUCKETED_SCHEMA = T.StructType(REPORT_SCHEMA.fields
                                      + [T.StructField("bucket", T.IntegerType(), True)])


def fetch_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """``page_fetches`` files under the folder ``path`` (or the single file
    ``path``) as a stream, oldest file first."""
    reader = spark.readStream.schema(PAGE_FETCHES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if storage.is_file(spark, path):
        parent, _, name = path.rstrip("/").rpartition("/")
        path = f"{parent}/{{{name}}}"
    return reader.parquet(path)


def _run(stream: DataFrame, process, checkpoint: str, available_now: bool) -> None:
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


# ---------------------------------------------------------------- fetch monitor

def hour_start(ts: Column) -> Column:
    return F.date_trunc("hour", ts).cast("timestamp_ntz")


def monitor_fetches(spark: SparkSession, fetches_path: str, monitor_path: str,
                    landed_path: str, checkpoint: str, files_per_batch: int | None = None,
                    available_now: bool = True):
    """Page requests and failures per hour of ``fetched_at``, kept current as
    responses land. The output table is partitioned by ``hour_key``."""

    def process(batch: DataFrame, batch_id: int) -> None:
        att = page_ops.attempts(batch).select(
            "fetch_id", "uid", hour_start(F.col("fetched_at")).alias("window_start"), "good")
        att = att.withColumn("hour_key", F.date_format("window_start", "yyyy-MM-dd'T'HH"))
        att.write.mode("append").partitionBy("hour_key").parquet(landed_path)
        touched = [r.hour_key for r in att.select("hour_key").distinct().collect()]
        if not touched:
            return
        landed = batch.sparkSession.read.parquet(landed_path).filter(
            F.col("hour_key").isin(touched))
        counts = (landed.groupBy("hour_key", "window_start")
                  .agg(F.count_distinct("fetch_id").alias("attempts"),
                       F.count_distinct(F.when(~F.col("good"), F.col("fetch_id"))).alias("failed"),
                       F.count_distinct("uid").alias("datasets")))
        (counts.write.mode("overwrite").options(**DYNAMIC).partitionBy("hour_key")
         .parquet(monitor_path))

    return _run(fetch_stream(spark, fetches_path, files_per_batch), process, checkpoint,
                available_now)


def read_monitor(spark: SparkSession, monitor_path: str) -> DataFrame:
    return spark.read.parquet(monitor_path).select(
        F.col("window_start").cast("timestamp_ntz").alias("window_start"),
        F.col("attempts").cast("long"), F.col("failed").cast("long"),
        F.col("datasets").cast("long"))


# ---------------------------------------------------------------- quality report

def uid_bucket(uid: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(uid), F.lit(buckets)).cast("int")


def stream_quality_report(spark: SparkSession, catalog: DataFrame, fetches_path: str,
                          report_path: str, facts_path: str, checkpoint: str, as_of,
                          buckets: int = 256, policy: Policy = Policy(),
                          files_per_batch: int | None = None, available_now: bool = True):
    """Keep the quality report current while page responses land.

    Each micro-batch parses its own pages only and stores the facts of their records
    (``facts.record_facts``), by landing and by a hash bucket of the dataset id. The datasets it
    touched are then scored from their facts, in which a page landed again replaces its
    earlier result; no page is read twice. A batch that runs again after a failure
    replaces its own facts. The other report rows of the touched buckets are kept as
    they were. The merged rows are checkpointed before they replace the buckets'
    partitions, so the job never reads a partition while overwriting it. The catalog is
    static. ``policy`` must score whole datasets by their exact records."""
    if policy.sample_rows is not None or policy.underscore_key:
        raise ValueError("the streaming report scores whole datasets by their exact records")
    datasets = cat_ops.eligible(cat_ops.typed_current(catalog), policy)

    def process(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        bucket = uid_bucket(F.col("uid"), buckets)
        pages = page_ops.page_results(batch, with_order=True)
        new = facts.record_facts(pages, lasting=True).withColumns(
            {"landing": F.lit(batch_id).cast("long"), "bucket": bucket})
        new.write.mode("overwrite").options(**DYNAMIC).partitionBy("landing", "bucket").parquet(facts_path)
        touched_uids = batch.select("uid").distinct()
        touched = [r.bucket for r in
                   touched_uids.select(bucket.alias("bucket")).distinct().collect()]
        if not touched:
            return
        known = (s.read.schema(new.schema).parquet(facts_path)
                 .filter(F.col("bucket").isin(touched)).join(touched_uids, "uid", "left_semi"))
        table = datasets.join(facts.lasting_measures(known), "uid")
        fresh = report.score_frame(table, report.as_of_column(as_of), policy)
        if storage.exists(spark, report_path):
            kept = (s.read.schema(REPORT_BUCKETED_SCHEMA).parquet(report_path)
                    .filter(F.col("bucket").isin(touched)).drop("bucket")
                    .join(touched_uids, "uid", "left_anti"))
            fresh = fresh.unionByName(kept)
        rows = _checkpoint(fresh.withColumn("bucket", bucket))
        (rows.write.mode("overwrite").options(**DYNAMIC).partitionBy("bucket")
         .parquet(report_path))
        # A dynamic overwrite only touches partitions that get rows; the others are emptied.
        filled = {r.bucket for r in rows.select("bucket").distinct().collect()}
        for emptied in set(touched) - filled:
            if storage.exists(spark, f"{report_path}/bucket={emptied}"):
                rows.limit(0).drop("bucket").write.mode("overwrite").parquet(f"{report_path}/bucket={emptied}")

    return _run(fetch_stream(spark, fetches_path, files_per_batch), process, checkpoint,
                available_now)


def _checkpoint(df: DataFrame) -> DataFrame:
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        from catqual.session import shared_dir
        sc.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint(eager=True)


def read_stream_report(spark: SparkSession, report_path: str) -> DataFrame:
    if not storage.exists(spark, report_path):
        return spark.createDataFrame([], REPORT_SCHEMA)
    return spark.read.schema(REPORT_BUCKETED_SCHEMA).parquet(report_path).select(*REPORT_COLUMNS)
