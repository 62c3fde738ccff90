"""Streaming queries over a tables folder: each runs its stream until every
landed file is processed (``availableNow``) and returns the output table.

Outputs, landed attempts and checkpoints live under the cluster's shared folder
(``spark.checkpoint.dir``) unless paths are given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catqual.plans.defaults import RUN_DATE
from catqual.session import scratch_path
from catqual.sources.tables import Tables
from catqual.streaming import landing


def streaming_fetch_monitor(spark: SparkSession, tables_dir: str,
                            base: str | None = None) -> DataFrame:
    """Page requests, failures and datasets per hour, as responses land."""
    base = base or scratch_path(spark, "fetch_monitor")
    tables = Tables(spark, tables_dir)
    landing.monitor_fetches(spark, tables.path("page_fetches"), f"{base}/monitor",
                            f"{base}/landed", f"{base}/checkpoint")
    return landing.read_monitor(spark, f"{base}/monitor")


def streaming_quality_report(spark: SparkSession, tables_dir: str, as_of=RUN_DATE,
                             base: str | None = None) -> DataFrame:
    """The quality report kept current as page responses land."""
    base = base or scratch_path(spark, "stream_report")
    tables = Tables(spark, tables_dir)
    landing.stream_quality_report(spark, tables.catalog(), tables.path("page_fetches"),
                                  f"{base}/report", f"{base}/landed", f"{base}/checkpoint",
                                  as_of)
    return landing.read_stream_report(spark, f"{base}/report")
