"""Operators over the report history: one row per dataset scoring of a run.

The history may hold the same dataset twice for one run date, whole-row
repeats, and rows without a run date. Operators that pick one row per group do
it with ordered aggregates (``min`` over a struct, ``max_by``), which combine
map-side, instead of a window over each group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catqual.functions.columns import mean_of
from catqual.sources.tables import SCORE_COLUMNS

# Tie-break order of "the smallest row" among rows of one dataset and date.
TIE_ORDER = ["completeness", "freshness", "traceability", "uniqueness", "availability",
             "portability", "credibility", "conformity", "understandability", "consistency",
             "accuracy", "owner", "category", "name", "row_count", "updated_on"]


def _date(value) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def rebucket_column(d: Column, rules) -> Column:
    """Relabel a date by ``(first, last, label)`` rules; ``last`` may be None for
    no upper bound. The first matching rule wins and applies once to the
    original date; an unmatched date (or NULL) is unchanged."""
    expr = None
    for first, last, label in rules:
        cond = d >= F.lit(_date(first))
        if last is not None:
            cond = cond & (d <= F.lit(_date(last)))
        expr = F.when(cond, F.lit(_date(label))) if expr is None else expr.when(cond, F.lit(_date(label)))
    return d if expr is None else expr.otherwise(d)


def rebucket(history: DataFrame, rules, column: str = "run_date") -> DataFrame:
    return history.withColumn(column, rebucket_column(F.col(column), rules))


def snapshot_counts(history: DataFrame, rules, column: str = "run_date") -> DataFrame:
    """Rows per date before and after re-bucketing, in one pass: each row emits
    (original date, 1, 0) and (new date, 0, 1)."""
    d = F.col(column)
    pairs = F.array(F.struct(d.alias("d"), F.lit(1).alias("b"), F.lit(0).alias("a")),
                    F.struct(rebucket_column(d, rules).alias("d"), F.lit(0).alias("b"),
                             F.lit(1).alias("a")))
    return (history.select(F.explode(pairs).alias("p"))
            .groupBy(F.col("p.d").alias(column))
            .agg(F.sum("p.b").cast("long").alias("rows_before"),
                 F.sum("p.a").cast("long").alias("rows_after")))


def _best_row(columns: list[str]) -> Column:
    return F.min(F.struct(*[F.col(c) for c in TIE_ORDER],
                          *[F.col(c) for c in columns if c not in TIE_ORDER]))


def per_run(history: DataFrame) -> DataFrame:
    """One row per (uid, run_date): scorings (repeats counted) and the smallest row
    in tie order. Exact repeats cannot change a minimum, so they need no
    separate distinct."""
    rest = [c for c in history.columns if c not in ("uid", "run_date")]
    return (history.groupBy("uid", "run_date")
            .agg(F.count(F.lit(1)).alias("scorings"), _best_row(rest).alias("_row")))


def dedupe(history: DataFrame) -> DataFrame:
    rest = [c for c in history.columns if c not in ("uid", "run_date")]
    return per_run(history).select("uid", "run_date", F.col("scorings").cast("long"),
                                   *[F.col(f"_row.{c}").alias(c) for c in rest])


def latest_scores(history: DataFrame) -> DataFrame:
    """Each dataset's latest dated scoring (tie rule of ``per_run``)."""
    runs = per_run(history.filter(F.col("run_date").isNotNull()))
    latest = (runs.groupBy("uid")
              .agg(F.max_by(F.struct("run_date", "scorings", "_row"), F.col("run_date"))
                   .alias("l")))
    return latest.select("uid", F.col("l.run_date").alias("run_date"),
                         F.col("l.scorings").cast("long").alias("scorings"),
                         *[F.col(f"l._row.{c}").alias(c) for c in SCORE_COLUMNS])


def score_trend(history: DataFrame) -> DataFrame:
    """Per (uid, run_date): mean overall score of its distinct rows, the previous
    run date of the uid and the change since then."""
    rows = (history.filter(F.col("run_date").isNotNull()).distinct()
            .withColumn("overall", mean_of(SCORE_COLUMNS)))
    runs = rows.groupBy("uid", "run_date").agg(F.avg("overall").alias("mean_score"))
    w = Window.partitionBy("uid").orderBy("run_date")
    return (runs.withColumn("prev_run_date", F.lag("run_date").over(w))
            .withColumn("change", F.col("mean_score") - F.lag("mean_score").over(w))
            .select("uid", "run_date", "mean_score", "prev_run_date", "change"))


def score_distribution(history: DataFrame) -> DataFrame:
    """Rows per (run_date, score name, value), NULL values included."""
    stacked = F.explode(F.array(*[F.struct(F.lit(s).alias("score"),
                                           F.col(s).cast("int").alias("value"))
                                  for s in SCORE_COLUMNS]))
    return (history.filter(F.col("run_date").isNotNull())
            .select("run_date", stacked.alias("s"))
            .groupBy("run_date", F.col("s.score").alias("score"), F.col("s.value").alias("value"))
            .agg(F.count(F.lit(1)).alias("rows")))


def new_and_dropped(history: DataFrame) -> DataFrame:
    """Per run date d (but the first) and its previous run date p: uids on d and
    not on p ('new'), uids on p and not on d ('dropped')."""
    pairs = history.filter(F.col("run_date").isNotNull()).select("uid", "run_date").distinct()
    dates = pairs.select("run_date").distinct()
    steps = (dates.withColumn("prev", F.lag("run_date").over(Window.orderBy("run_date")))
             .filter(F.col("prev").isNotNull()))
    steps = F.broadcast(steps)  # one row per run date
    on_d = pairs.join(steps, "run_date")
    new = (on_d.join(pairs.select("uid", F.col("run_date").alias("prev")), ["uid", "prev"],
                     "left_anti")
           .select("run_date", "uid", F.lit("new").alias("status")))
    on_p = pairs.withColumnRenamed("run_date", "prev").join(steps, "prev")
    dropped = (on_p.join(pairs, ["uid", "run_date"], "left_anti")
               .select("run_date", "uid", F.lit("dropped").alias("status")))
    return new.unionByName(dropped)
