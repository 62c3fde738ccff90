"""Approximate profiles, sampled completeness and the staleness forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catqual.functions.columns import as_date
from catqual.operators import catalog as cat_ops
from catqual.operators import pages as page_ops
from catqual.operators import profile as prof_ops
from catqual.operators import sketches
from catqual.plans.defaults import RUN_DATE
from catqual.plans.score_queries import completeness
from catqual.sources.tables import Tables


def _stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof_ops.record_stream(page_ops.page_results(Tables(spark, tables_dir).fetches()))


def approx_distinct_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct records per dataset, a cheap duplication signal."""
    return sketches.distinct_records(_stream(spark, tables_dir))


def approx_column_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct values per dataset column."""
    return sketches.column_cardinality(_stream(spark, tables_dir))


def approx_top_values(spark: SparkSession, tables_dir: str, share: float = 0.05) -> DataFrame:
    """Most frequent values of each dataset column, with approximate counts."""
    return sketches.top_values(_stream(spark, tables_dir), share)


def sampled_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completeness with the share of missing cells it rests on. The share is counted over
    every record: a sample would have to read and parse the same pages."""
    cells = F.col("n") * F.col("c")
    share = F.when(cells > 0, F.col("z") / cells).otherwise(F.lit(0.0))
    return completeness(spark, tables_dir).select(
        "uid", "n", share.alias("null_share"), F.col("completeness").alias("completeness_estimate"))


def staleness_forecast(spark: SparkSession, tables_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Eligible datasets likely to be out of date at the next run.

    The next run date is ``as_of`` plus the median gap between the history's
    consecutive run dates. A dataset's own update rhythm is the median gap
    between the distinct update dates its earlier scorings saw; its next update
    is expected that long after its current update date. It is predicted stale
    when, at the next run, it will be older than its cadence's limit and no
    update is expected before then (or its update date is unknown). The history
    also gives how often it was already scored stale.
    """
    tables = Tables(spark, tables_dir)
    run_date = as_date(as_of)
    history = tables.history()
    dates = history.filter(F.col("run_date").isNotNull()).select("run_date").distinct()
    run_gap = (dates.withColumn("_gap", F.datediff(
        "run_date", F.lag("run_date").over(Window.orderBy("run_date"))))
        .agg(F.percentile_approx("_gap", 0.5).alias("gap")))
    updates = (history.filter(F.col("updated_on").isNotNull())
               .select("uid", "updated_on").distinct())
    rhythm = (updates.withColumn("_gap", F.datediff(
        "updated_on", F.lag("updated_on").over(Window.partitionBy("uid").orderBy("updated_on"))))
        .groupBy("uid").agg(F.percentile_approx("_gap", 0.5).alias("update_gap_days")))
    fresh = cat_ops.freshness_fields(cat_ops.eligible(cat_ops.typed_current(tables.catalog())),
                                     run_date)
    past = (history.filter(F.col("run_date").isNotNull())
            .groupBy("uid")
            .agg(F.count(F.lit(1)).alias("past_scorings"),
                 F.avg((F.col("freshness") == 0).cast("double")).alias("past_stale_share"),
                 F.max_by(F.col("freshness"), F.col("run_date")).alias("_last_freshness")))
    step = F.coalesce(run_gap.select("gap").scalar(), F.lit(30))
    out = (fresh.join(past, "uid", "left").join(rhythm, "uid", "left")
           .withColumn("next_run_date", F.date_add(run_date, step.cast("int")))
           .withColumn("age_at_next_run", F.datediff(F.col("next_run_date"), F.col("updated_on")))
           .withColumn("expected_update", F.date_add(F.col("updated_on"),
                                                     F.col("update_gap_days").cast("int"))))
    late = F.col("age_at_next_run") > F.col("limit_days")
    # An expected update that has already passed did not happen.
    updates_in_time = F.coalesce((F.col("expected_update") > run_date)
                                 & (F.col("expected_update") <= F.col("next_run_date")), F.lit(False))
    stale = F.coalesce(late & ~updates_in_time, F.lit(True))
    return out.select("uid", "owner", "update_frequency", "updated_on", "limit_days",
                      "next_run_date", "age_at_next_run",
                      (F.col("limit_days") - F.col("age_at_next_run")).alias("days_left"),
                      F.col("update_gap_days").cast("int").alias("update_gap_days"),
                      "expected_update", stale.alias("predicted_stale"),
                      F.coalesce("past_scorings", F.lit(0)).cast("long").alias("past_scorings"),
                      "past_stale_share",
                      (F.col("_last_freshness") == 0).alias("stale_at_last_scoring"))
