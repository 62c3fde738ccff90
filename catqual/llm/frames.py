"""Helpers the corpus operators share: stored intermediates and Arrow text columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catqual.session import scratch_path

# Removes the shuffle files of a finished write, which nothing can read again.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back from there.

    Cuts the lineage: a lost executor costs only the tasks it was running, and
    later steps read the rows instead of computing them again.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.unset(_CLEANUP) if before is None else spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def without_ids(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` is in ``dropped``; rows without an id stay.

    The ids are stored first. Their size is then known, and Spark moves the texts only if
    there are too many ids to send to every task.
    """
    ids = stored(dropped.select("doc_id").distinct(), "dropped")
    return docs.join(ids, "doc_id", "left_anti").select(docs.columns)


def id_order(column: str):
    """A row's id as a number to order by; a missing id comes after every other."""
    return F.coalesce(F.col(column).cast("long"), F.lit(2**63 - 1))


def packed(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column end to end, and where each text starts
    (one more entry than texts). A null counts as an empty text."""
    if column.null_count:
        column = column.fill_null("" if not pa.types.is_binary(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if offsets is None or not len(column):
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)
    at = at[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def texts(column: pa.Array):
    """Each text of a string column as UTF-8 bytes; a null as empty."""
    data, at = packed(column)
    for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
        yield data[a:b].tobytes()


def portions(batches, column: str, limit: int = 4 << 20):
    """Record batches cut so that each holds about ``limit`` bytes of ``column``
    (a longer text stands alone), which bounds what vectorised steps allocate."""
    for batch in batches:
        _, at = packed(batch.column(column))
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(at, at[first] + limit, side="right")) - 1
            last = min(max(last, first + 1), batch.num_rows)
            yield batch.slice(first, last - first)
            first = last
