"""Approximate profiles with mergeable sketches.

Each estimate is an aggregate whose buffer is a fixed-size sketch (a theta sketch
for distinct counts, a frequent-items sketch for top values), combined map-side
and merged after the shuffle. Only sketches cross the network, never the
records, and a dataset holding a large share of all rows costs one sketch per
task like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catqual.functions.json_values import row_key, text_record

# Base-2 logarithm of the hashes a theta sketch keeps. Counts below that are exact;
# beyond it the relative standard deviation is 0.8%, so a 5% error is six away.
DISTINCT_HASHES = 14

# Frequent-items sketch size; its count error is a few parts in ten thousand of
# the cells of a column, well inside the 1% the report allows.
TOP_ITEMS_TRACKED = 10000


def _distinct(column: str):
    # The sketch ignores empty texts, so every value gets a first character.
    return F.theta_sketch_estimate(F.theta_sketch_agg(F.concat(F.lit("="), column), DISTINCT_HASHES))


def distinct_records(stream: DataFrame) -> DataFrame:
    """Per uid with records: n and the estimated number of distinct records
    (exact content equality), never above n."""
    recs = stream.filter(F.col("vrec").isNotNull()).select(
        "uid", F.to_json(row_key(F.col("vrec"))).alias("_k"))
    return (recs.groupBy("uid")
            .agg(F.count(F.lit(1)).alias("n"),
                 _distinct("_k").alias("_est"))
            .select("uid", F.col("n").cast("long"),
                    F.least(F.col("_est"), F.col("n")).cast("long").alias("distinct_estimate")))


def cells(stream: DataFrame) -> DataFrame:
    """(uid, column, value) for every key of every record; value NULL for JSON null."""
    recs = stream.filter(F.col("vrec").isNotNull()).select(
        "uid", F.explode(text_record(F.col("vrec"))).alias("column", "value"))
    return recs


def column_cardinality(stream: DataFrame) -> DataFrame:
    """Per (uid, column): non-null cells and estimated distinct values."""
    return (cells(stream).groupBy("uid", "column")
            .agg(F.count("value").alias("non_null"),
                 _distinct("value").alias("_est"))
            .select("uid", "column", F.col("non_null").cast("long"),
                    F.least(F.col("_est"), F.col("non_null")).cast("long")
                    .alias("distinct_estimate")))


def top_values(stream: DataFrame, share: float = 0.05, slack: float = 0.005,
               tracked: int = TOP_ITEMS_TRACKED) -> DataFrame:
    """Per (uid, column): values whose estimated count reaches (share - slack) of
    the column's non-null cells, with that estimate.

    Every value above ``share`` is kept and every value kept is above
    ``share - slack`` minus the sketch error, so a value far below ``share``
    never appears. At most 1 / (share - slack) values can pass, which bounds k.
    """
    k = int(1.0 / (share - slack)) + 1
    agg = (cells(stream).filter(F.col("value").isNotNull())
           .groupBy("uid", "column")
           .agg(F.count(F.lit(1)).alias("m"),
                F.expr(f"approx_top_k(value, {k}, {tracked})").alias("top")))
    items = agg.select("uid", "column", "m", F.explode("top").alias("t"))
    return (items.filter(F.col("t.count") >= F.lit(share - slack) * F.col("m"))
            .select("uid", "column", F.col("t.item").alias("value"),
                    F.col("t.count").cast("long").alias("count_estimate")))
