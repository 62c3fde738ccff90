"""Per-score queries, the full report and summaries of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catqual.functions.columns import mean_of
from catqual.operators import catalog as cat_ops
from catqual.operators import history as hist_ops
from catqual.operators import scores
from catqual.plans import report
from catqual.plans.defaults import RUN_DATE
from catqual.policy import Policy
from catqual.sources.tables import SCORE_COLUMNS, Tables

COMPAT_SKIP = 1
COMPAT_TAKE = 49


def _scored_base(spark: SparkSession, tables_dir: str, policy: Policy,
                 duplicates: bool = True) -> DataFrame:
    """Eligible, fetched, not failed datasets with their measures under ``policy``."""
    tables = Tables(spark, tables_dir)
    eligible = cat_ops.eligible(cat_ops.typed_current(tables.catalog()), policy)
    measures = report.dataset_measures(report.attempts_of(tables.fetches(), eligible), policy, duplicates)
    return eligible.join(measures.filter(~F.col("failed")), "uid")


def completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing cells over all records read, scored 0-10."""
    base = _scored_base(spark, tables_dir, Policy(), duplicates=False)
    score = scores.completeness(F.col("declared_rows"), F.col("n"), F.col("c"), F.col("z"))
    return base.select("uid", "declared_rows", "n", "c", "z", score.alias("completeness"))


def completeness_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completeness as the original run: first 1,000 records, declared denominator,
    unclamped."""
    policy = Policy.compat()
    base = _scored_base(spark, tables_dir, policy)
    score = scores.completeness(F.col("declared_rows"), F.col("declared_rows"), F.col("c"),
                                F.col("z"), clamp_score=False)
    return base.select("uid", "declared_rows", F.col("n").alias("sample_rows"), "c", "z",
                       score.alias("completeness"))


def uniqueness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of records in groups of identical records, scored 0-10."""
    base = _scored_base(spark, tables_dir, Policy())
    return base.select("uid", "n", "r", scores.uniqueness(F.col("n"), F.col("r"))
                       .alias("uniqueness"))


def uniqueness_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uniqueness as the original run: first 1,000 records, underscore row key."""
    base = _scored_base(spark, tables_dir, Policy.compat())
    return base.select("uid", F.col("n").alias("sample_rows"), "r",
                       scores.uniqueness(F.col("n"), F.col("r"), clamp_score=False)
                       .alias("uniqueness"))


def portability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(completeness + conformity) div 2 with the placeholder conformity 10."""
    comp = completeness(spark, tables_dir)
    return comp.select("uid", "completeness", F.lit(10).alias("conformity"),
                       scores.portability(F.col("completeness"), F.lit(10)).alias("portability"))


def quality_report(spark: SparkSession, tables_dir: str, as_of=RUN_DATE) -> DataFrame:
    """One report row per readable eligible dataset, eleven 0-10 scores."""
    tables = Tables(spark, tables_dir)
    return report.quality_frame(tables.catalog(), tables.fetches(), as_of)


def quality_report_compat(spark: SparkSession, tables_dir: str, as_of=RUN_DATE) -> DataFrame:
    """The original run's report: positions 1-49 by uid, first 1,000 records,
    declared denominator, underscore row key, unclamped."""
    tables = Tables(spark, tables_dir)
    catalog = tables.catalog()
    eligible = cat_ops.eligible(cat_ops.typed_current(catalog)).select("uid")
    batch = cat_ops.batch(eligible, COMPAT_SKIP, COMPAT_TAKE).select("uid")
    return report.quality_frame(catalog, tables.fetches(), as_of, Policy.compat(), uids=batch)


def legacy_report(spark: SparkSession, tables_dir: str, as_of=RUN_DATE) -> DataFrame:
    """The report under the original run's column names and types."""
    return scores.to_legacy(quality_report(spark, tables_dir, as_of))


def _with_overall(df: DataFrame) -> DataFrame:
    return df.withColumn("overall", mean_of(SCORE_COLUMNS))


def owner_quality_summary(spark: SparkSession, tables_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Per owner: datasets scored, mean scores and the share that is fresh."""
    rep = _with_overall(quality_report(spark, tables_dir, as_of))
    return rep.groupBy("owner").agg(
        F.count(F.lit(1)).alias("datasets"),
        F.avg("completeness").alias("mean_completeness"),
        F.avg("freshness").alias("mean_freshness"),
        F.avg("traceability").alias("mean_traceability"),
        F.avg("uniqueness").alias("mean_uniqueness"),
        F.avg("overall").alias("mean_overall"),
        F.avg((F.col("freshness") == 10).cast("double")).alias("fresh_share"))


def category_quality_summary(spark: SparkSession, tables_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Per category: datasets scored, distinct owners and mean scores."""
    rep = _with_overall(quality_report(spark, tables_dir, as_of))
    return rep.groupBy("category").agg(
        F.count(F.lit(1)).alias("datasets"),
        F.count_distinct("owner").alias("owners"),
        F.avg("completeness").alias("mean_completeness"),
        F.avg("freshness").alias("mean_freshness"),
        F.avg("traceability").alias("mean_traceability"),
        F.avg("uniqueness").alias("mean_uniqueness"),
        F.avg("overall").alias("mean_overall"))


def worst_datasets_per_owner(spark: SparkSession, tables_dir: str, as_of=RUN_DATE,
                             k: int = 3, salts: int = 32) -> DataFrame:
    """Each owner's k lowest-quality datasets (overall ascending, then uid).

    A two-phase top-k: first the k lowest per (owner, hash salt of uid), then the
    k lowest per owner among at most ``salts * k`` candidates, so an owner holding
    a large share of all datasets never lands whole in one task.
    """
    rep = _with_overall(quality_report(spark, tables_dir, as_of))
    order = [F.col("overall").asc(), F.col("uid").asc()]
    salted = rep.withColumn("_salt", F.pmod(F.xxhash64("uid"), F.lit(salts)))
    local = (salted.withColumn("_r", F.row_number().over(
        Window.partitionBy("owner", "_salt").orderBy(*order)))
        .filter(F.col("_r") <= k))
    return (local.withColumn("rank", F.row_number().over(
        Window.partitionBy("owner").orderBy(*order)).cast("int"))
        .filter(F.col("rank") <= k)
        .select("owner", "rank", "uid", "overall"))


def score_regressions(spark: SparkSession, tables_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Scores lower now than at the dataset's latest earlier scoring."""
    tables = Tables(spark, tables_dir)
    current = quality_report(spark, tables_dir, as_of)
    previous = hist_ops.latest_scores(tables.history())
    joined = current.alias("c").join(previous.alias("p"), "uid")
    rows = F.array(*[F.struct(F.lit(s).alias("score"), F.col(f"p.{s}").alias("previous"),
                              F.col(f"c.{s}").alias("current")) for s in SCORE_COLUMNS])
    out = joined.select("uid", F.col("p.run_date").alias("previous_run_date"),
                        F.explode(rows).alias("x"))
    return (out.filter(F.col("x.current") < F.col("x.previous"))
            .select("uid", F.col("x.score").alias("score"), "previous_run_date",
                    F.col("x.previous").alias("previous"), F.col("x.current").alias("current")))
