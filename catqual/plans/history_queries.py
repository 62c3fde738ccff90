"""Queries over the report history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catqual.operators import history as hist_ops
from catqual.plans.defaults import SNAPSHOT, SNAPSHOT_RULES
from catqual.sources.tables import HISTORY_COLUMNS, Tables


def snapshot_rebucket(spark: SparkSession, tables_dir: str, rules=SNAPSHOT_RULES) -> DataFrame:
    """Every history row with its run date relabelled to its reporting snapshot."""
    return hist_ops.rebucket(Tables(spark, tables_dir).history(), rules).select(*HISTORY_COLUMNS)


def snapshot_counts(spark: SparkSession, tables_dir: str, rules=SNAPSHOT_RULES) -> DataFrame:
    """Rows per run date before and after re-bucketing."""
    return hist_ops.snapshot_counts(Tables(spark, tables_dir).history(), rules)


def snapshot_slice(spark: SparkSession, tables_dir: str, snapshot=SNAPSHOT,
                   rules=SNAPSHOT_RULES) -> DataFrame:
    """All history rows of one re-bucketed snapshot date."""
    rebucketed = snapshot_rebucket(spark, tables_dir, rules)
    return rebucketed.filter(F.col("run_date") == F.lit(hist_ops._date(snapshot)))


def repeat_scorings(spark: SparkSession, tables_dir: str, snapshot=SNAPSHOT,
                    rules=SNAPSHOT_RULES) -> DataFrame:
    """Datasets scored more than once in one snapshot, most repeated first."""
    rows = snapshot_slice(spark, tables_dir, snapshot, rules)
    return (rows.groupBy("uid").agg(F.count(F.lit(1)).alias("scorings"))
            .orderBy(F.col("scorings").desc(), F.col("uid").asc()))


def dataset_history(spark: SparkSession, tables_dir: str, uid: str | None = None) -> DataFrame:
    """All history rows of one dataset. Without ``uid``, the dataset with the most
    history rows (smallest uid on ties) is chosen by a top-1 aggregate."""
    history = Tables(spark, tables_dir).history()
    if uid is not None:
        return history.filter(F.col("uid") == F.lit(uid))
    counts = history.groupBy("uid").agg(F.count(F.lit(1)).alias("_n"))
    top = counts.orderBy(F.col("_n").desc(), F.col("uid").asc()).limit(1).select("uid")
    return history.join(F.broadcast(top), "uid", "left_semi").select(*HISTORY_COLUMNS)


def history_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One scoring per dataset and run date."""
    out = hist_ops.dedupe(Tables(spark, tables_dir).history())
    return out.select("uid", "run_date", "scorings",
                      *[c for c in HISTORY_COLUMNS if c not in ("uid", "run_date")])


def latest_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each dataset's most recent scores."""
    return hist_ops.latest_scores(Tables(spark, tables_dir).history())


def score_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean overall score per dataset and run, with the change since its previous run."""
    return hist_ops.score_trend(Tables(spark, tables_dir).history())


def score_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each score is distributed in each run."""
    return hist_ops.score_distribution(Tables(spark, tables_dir).history())


def new_and_dropped_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Datasets appearing in or vanishing from each run compared with the one before."""
    return hist_ops.new_and_dropped(Tables(spark, tables_dir).history())
