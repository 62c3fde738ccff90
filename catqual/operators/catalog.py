"""Catalog operators: the current listing row of each asset, its typed fields,
eligibility for scoring, and positions of eligible datasets.

An asset edited while the portal was being listed has several rows; the one with
the greatest ``listing_seq`` is current. Rows with equal ``listing_seq`` are
copies. ``current_rows`` picks the current row with one aggregation on ``uid``
(``max_by`` combines map-side, so a large listing shuffles one row per asset and
partition).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catqual.functions.columns import (cadence_days, decimal_count, iso_date_prefix,
                                       non_null_count)
from catqual.policy import (ELIGIBLE_APPROVAL, ELIGIBLE_AUDIENCE, ELIGIBLE_TYPE,
                            EXPECTED_FIELDS, Policy)

SEQ = "listing_seq"


def metadata_fields(catalog: DataFrame) -> list[str]:
    """The raw metadata columns of a listing: every column but ``listing_seq``."""
    return [c for c in catalog.columns if c != SEQ]


def current_rows(catalog: DataFrame, columns: list[str] | None = None,
                 extra: dict[str, Column] | None = None) -> DataFrame:
    """One row per uid: ``columns`` (and ``extra`` expressions, evaluated on the raw
    row) from the row with the greatest listing_seq, plus ``listing_rows`` =
    rows of the uid, copies included."""
    columns = [c for c in (columns if columns is not None else metadata_fields(catalog))
               if c != "uid"]
    extra = extra or {}
    payload = F.struct(*[F.col(f"`{c}`").alias(c) for c in columns],
                       *[e.alias(n) for n, e in extra.items()])
    cur = (catalog.groupBy("uid")
           .agg(F.max_by(payload, F.col(SEQ)).alias("_cur"),
                F.max(SEQ).alias(SEQ),
                F.count(F.lit(1)).alias("listing_rows")))
    return cur.select("uid", SEQ, "_cur.*", "listing_rows")


def typed_current(catalog: DataFrame) -> DataFrame:
    """The current row of each uid with the fields the scorer reads, typed.

    declared_rows: row_count as a truncated decimal number, NULL when unusable.
    updated_on: first ten characters of last_data_updated_date as a date.
    populated_fields: non-NULL raw metadata fields (empty strings count).
    """
    fields = metadata_fields(catalog)
    keep = ["name", "owner", "category", "audience", "approval_status", "type",
            "update_frequency", "row_count", "last_data_updated_date"]
    cur = current_rows(catalog, keep, {"populated_fields": non_null_count(fields)})
    return (cur
            .withColumn("declared_rows", decimal_count("row_count"))
            .withColumn("updated_on", iso_date_prefix("last_data_updated_date")))


def is_eligible(policy: Policy = Policy()) -> Column:
    """Public, approved dataset declaring a usable count below ``max_rows``.

    Labels compare exactly: 'Public' and ' approved' fail.
    """
    cond = ((F.col("audience") == ELIGIBLE_AUDIENCE)
            & (F.col("approval_status") == ELIGIBLE_APPROVAL)
            & (F.col("type") == ELIGIBLE_TYPE)
            & F.col("declared_rows").isNotNull()
            & (F.col("declared_rows") < policy.max_rows))
    return F.coalesce(cond, F.lit(False))


def eligible(typed: DataFrame, policy: Policy = Policy()) -> DataFrame:
    return typed.filter(is_eligible(policy))


def funnel(catalog: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Listed rows, listed assets and eligible assets in one row."""
    per_uid = typed_current(catalog).select(
        "listing_rows", is_eligible(policy).alias("eligible"))
    return per_uid.agg(
        F.coalesce(F.sum("listing_rows"), F.lit(0)).cast("long").alias("listed_rows"),
        F.count(F.lit(1)).alias("listed_assets"),
        F.count_if("eligible").alias("eligible_assets"))


def freshness_fields(typed: DataFrame, as_of: Column, policy: Policy = Policy()) -> DataFrame:
    """Adds limit_days, age_days and freshness (10 when age <= limit, else 0)."""
    limit = cadence_days("update_frequency", default=policy.default_days)
    age = F.datediff(as_of, F.col("updated_on"))
    return (typed.withColumn("limit_days", limit)
            .withColumn("age_days", age)
            .withColumn("freshness",
                        F.when(F.col("age_days") <= F.col("limit_days"), 10)
                        .otherwise(0).cast("int")))


def traceability_score(populated: Column, expected_fields: int = EXPECTED_FIELDS,
                       clamp: bool = True) -> Column:
    """10 * populated / expected rounded half to even (exact decimal arithmetic)."""
    share = (populated.cast("decimal(20,0)") * 10) / F.lit(expected_fields).cast("decimal(20,0)")
    score = F.bround(share, 0).cast("int")
    return F.least(score, F.lit(10)) if clamp else score


def positions(df: DataFrame, key: str, name: str = "position") -> DataFrame:
    """Adds the 0-based position of each row in ascending ``key`` order (binary
    string order); ``key`` must be unique.

    Distributed: rows are range-partitioned on ``key`` and numbered inside each
    range; a running total over the per-range counts (one row per partition, so
    its size is bounded by the partition count) gives each range its offset.
    The numbered ranges are checkpointed (eagerly, in the cluster's checkpoint
    folder) before counting, because range bounds come from sampling and two
    separate evaluations could draw different bounds.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        from catqual.session import shared_dir
        sc.setCheckpointDir(shared_dir(df.sparkSession))
    part = (df.repartitionByRange(F.col(key))
            .withColumn("_pid", F.spark_partition_id()))
    local = part.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("_pid").orderBy(key)) - 1).checkpoint()
    counts = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.withColumn(
        "_off", F.coalesce(F.sum("_cnt").over(
            Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (local.join(F.broadcast(offsets.select("_pid", "_off")), "_pid")
            .withColumn(name, (F.col("_off") + F.col("_rn")).cast("int"))
            .drop("_pid", "_rn", "_off"))


def plan_pages(eligible: DataFrame, page_size: int) -> DataFrame:
    """One request per offset 0, page_size, 2 * page_size, ... below
    max(declared_rows, 1): every declared row is covered and no page skipped."""
    last = F.greatest(F.col("declared_rows"), F.lit(1)) - 1
    offsets = F.sequence(F.lit(0).cast("long"), last.cast("long"), F.lit(page_size).cast("long"))
    return eligible.select("uid", F.explode(offsets).alias("page_offset"),
                           F.lit(page_size).cast("int").alias("page_limit"))


def first_positions(df: DataFrame, key: str, count: int, name: str = "position") -> DataFrame:
    """Positions 0..count-1 of the ``count`` smallest keys: a top-k, which keeps at
    most ``count`` rows per task before the final merge."""
    top = df.orderBy(F.col(key)).limit(count)
    return top.withColumn(name, (F.row_number().over(Window.orderBy(key)) - 1).cast("int"))


def batch(typed_eligible: DataFrame, skip: int, take: int | None) -> DataFrame:
    """Eligible uids at positions [skip, skip + take) in uid order."""
    if take is None:
        ranked = positions(typed_eligible, "uid")
        return ranked.filter(F.col("position") >= skip)
    ranked = first_positions(typed_eligible, "uid", skip + take)
    return ranked.filter(F.col("position") >= skip)
