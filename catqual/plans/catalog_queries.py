"""Queries over the asset listing.

Each function takes a session and the folder holding the tables and returns a
DataFrame; none triggers an action.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catqual.functions.columns import as_date, cadence_days, count_problem, known_cadence
from catqual.operators import catalog as cat_ops
from catqual.plans.defaults import RUN_DATE
from catqual.policy import EXPECTED_FIELDS, PAGE_SIZE
from catqual.sources.tables import Tables


def catalog_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per asset from its current listing row."""
    typed = cat_ops.typed_current(Tables(spark, tables_dir).catalog())
    return typed.select("uid", "name", "owner", "category", "audience", "approval_status",
                        "type", "update_frequency", "declared_rows", "updated_on",
                        "populated_fields", F.col("listing_rows").cast("long"))


def _eligible(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat_ops.eligible(cat_ops.typed_current(Tables(spark, tables_dir).catalog()))


def eligible_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Public, approved datasets declaring under a million rows."""
    return _eligible(spark, tables_dir).select("uid", "owner", "category", "name",
                                               "declared_rows")


def catalog_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows listed, assets listed, assets eligible."""
    return cat_ops.funnel(Tables(spark, tables_dir).catalog())


def catalog_batch(spark: SparkSession, tables_dir: str, skip: int = 1,
                  take: int = 49) -> DataFrame:
    """Eligible uids at positions [skip, skip + take) in uid order; the original
    run scored positions 1 to 49."""
    return cat_ops.batch(_eligible(spark, tables_dir).select("uid"), skip, take) \
        .select("position", "uid")


def catalog_preview(spark: SparkSession, tables_dir: str, rows: int = 5) -> DataFrame:
    """The first eligible datasets in uid order."""
    first = cat_ops.first_positions(
        _eligible(spark, tables_dir).select("uid", "name", "owner", "declared_rows"),
        "uid", rows)
    return first.select("position", "uid", "name", "owner", "declared_rows")


def metadata_coverage(spark: SparkSession, tables_dir: str,
                      expected_fields: int = EXPECTED_FIELDS) -> DataFrame:
    """Filled metadata fields of each asset's current row and their share."""
    typed = cat_ops.typed_current(Tables(spark, tables_dir).catalog())
    return typed.select("uid", "populated_fields",
                        F.lit(expected_fields).cast("int").alias("expected_fields"),
                        (F.col("populated_fields") / F.lit(expected_fields)).alias("share"))


def page_plan(spark: SparkSession, tables_dir: str, page_size: int = PAGE_SIZE) -> DataFrame:
    """One page request per offset 0, size, 2*size, ... below max(declared, 1)."""
    return cat_ops.plan_pages(_eligible(spark, tables_dir), page_size)


def freshness(spark: SparkSession, tables_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Eligible datasets: 10 when updated within their cadence's limit, else 0."""
    fresh = cat_ops.freshness_fields(_eligible(spark, tables_dir), as_of_col(as_of))
    return fresh.select("uid", "updated_on", "limit_days", "age_days", "freshness")


def traceability(spark: SparkSession, tables_dir: str,
                 expected_fields: int = EXPECTED_FIELDS) -> DataFrame:
    """Eligible datasets scored by the share of expected metadata fields filled."""
    return _eligible(spark, tables_dir).select(
        "uid", "populated_fields",
        cat_ops.traceability_score(F.col("populated_fields"), expected_fields)
        .alias("traceability"))


def availability(spark: SparkSession, tables_dir: str, as_of=RUN_DATE) -> DataFrame:
    """(freshness + 10) div 2: every eligible dataset is public."""
    from catqual.operators.scores import availability as avail
    fresh = cat_ops.freshness_fields(_eligible(spark, tables_dir), as_of_col(as_of))
    return fresh.select("uid", "freshness", avail(F.col("freshness")).alias("availability"))


def stale_datasets(spark: SparkSession, tables_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Eligible datasets out of date for their cadence, with days overdue."""
    fresh = cat_ops.freshness_fields(_eligible(spark, tables_dir), as_of_col(as_of))
    return (fresh.filter(F.col("freshness") == 0)
            .select("uid", "owner", "update_frequency", "updated_on", "limit_days",
                    (F.col("age_days") - F.col("limit_days")).cast("int").alias("days_overdue")))


def freshness_by_cadence(spark: SparkSession, tables_dir: str, as_of=RUN_DATE) -> DataFrame:
    """Per update-cadence label (as stored) and owner: eligible datasets, how
    many are fresh, the share fresh and the label's day limit, to show which
    cadences owners fail to keep."""
    fresh = cat_ops.freshness_fields(_eligible(spark, tables_dir), as_of_col(as_of))
    return (fresh.groupBy("update_frequency", "owner")
            .agg(F.count(F.lit(1)).alias("datasets"),
                 F.count_if(F.col("freshness") == 10).alias("fresh"),
                 F.max("limit_days").alias("limit_days"))
            .withColumn("fresh_share", F.col("fresh") / F.col("datasets"))
            .select("update_frequency", "owner", "datasets", "fresh", "fresh_share",
                    "limit_days"))


def catalog_field_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each raw metadata field is filled (and blank) over current rows."""
    catalog = Tables(spark, tables_dir).catalog()
    fields = cat_ops.metadata_fields(catalog)
    cur = cat_ops.current_rows(catalog, fields)
    aggs = [F.count(F.lit(1)).alias("_assets")]
    for i, c in enumerate(fields):
        col = F.col(f"`{c}`")
        aggs.append(F.count(col).alias(f"_f{i}"))
        aggs.append(F.count_if(F.trim(col, F.lit(" \t\n\r")) == "").alias(f"_b{i}"))
    totals = cur.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("field"), F.col(f"_f{i}").alias("filled"),
                              F.col(f"_b{i}").alias("blank"))
                     for i, c in enumerate(fields)])
    out = totals.select(F.col("_assets").alias("assets"), F.explode(rows).alias("r"))
    return out.select(F.col("r.field").alias("field"), F.col("assets").cast("long"),
                      F.col("r.filled").cast("long").alias("filled"),
                      F.col("r.blank").cast("long").alias("blank"),
                      F.when(F.col("assets") > 0, F.col("r.filled") / F.col("assets"))
                      .alias("share"))


def frequency_label_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cadence labels in use, the day limit each gets and whether it is known."""
    cur = cat_ops.current_rows(Tables(spark, tables_dir).catalog(), ["update_frequency"])
    return (cur.groupBy(F.col("update_frequency").alias("label"))
            .agg(F.count(F.lit(1)).alias("assets"))
            .select("label", "assets", cadence_days("label").alias("limit_days"),
                    known_cadence("label").alias("known")))


def row_count_parse_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assets whose declared row count cannot be read, with the reason."""
    cur = cat_ops.current_rows(Tables(spark, tables_dir).catalog(), ["row_count"])
    return (cur.select("uid", "row_count", count_problem("row_count").alias("problem"))
            .filter(F.col("problem").isNotNull()))


def listing_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assets listed in several versions and how many fields changed between the
    first and the last version."""
    catalog = Tables(spark, tables_dir).catalog()
    fields = cat_ops.metadata_fields(catalog)
    payload = F.struct(*[F.col(f"`{c}`").alias(c) for c in fields])
    per_uid = (catalog.groupBy("uid")
               .agg(F.count_distinct("listing_seq").alias("versions"),
                    F.min_by(payload, F.col("listing_seq")).alias("_first"),
                    F.max_by(payload, F.col("listing_seq")).alias("_last"))
               .filter(F.col("versions") >= 2))
    changed = sum((F.when(~F.col("_first")[c].eqNullSafe(F.col("_last")[c]), 1).otherwise(0)
                   for c in fields), F.lit(0))
    return per_uid.select("uid", F.col("versions").cast("long"),
                          changed.cast("int").alias("changed_fields"))


def as_of_col(as_of):
    return as_date(as_of)

