"""Spark session settings for scoring jobs, and the shared work folder."""

from __future__ import annotations

import functools
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for. AQE re-plans joins (broadcast when a side
# turns out small), coalesces small shuffle partitions and splits skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "catqual", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and staged tables, read from
    ``spark.checkpoint.dir``. Where that is unset, a local session gets a temporary
    folder of its own; a cluster has no such default, as its machines share none."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not base and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        base = _local_dir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder "
                           "for staged tables and streaming checkpoints")
    return base.rstrip("/")


@functools.cache
def _local_dir() -> str:
    return tempfile.mkdtemp(prefix="catqual-shared-")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh location under the shared folder, unique to this call."""
    return f"{shared_dir(spark)}/catqual-{uuid.uuid4().hex[:12]}/{name}"
