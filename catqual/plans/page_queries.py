"""Queries over the landed page responses, alone or against the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catqual.functions.json_values import number_text
from catqual.operators import catalog as cat_ops
from catqual.operators import cells as cell_ops
from catqual.operators import facts
from catqual.operators import pages as page_ops
from catqual.operators import profile as prof_ops
from catqual.policy import MSG_FETCH_FAILED, PAGE_SIZE
from catqual.sources.storage import stored
from catqual.sources.tables import Tables


def _pages(spark: SparkSession, tables_dir: str, with_body: bool = False,
           detail: bool = False) -> DataFrame:
    return page_ops.page_results(Tables(spark, tables_dir).fetches(), with_body=with_body,
                                 detail=detail)


def _stream(spark: SparkSession, tables_dir: str, cap: int | None = None) -> DataFrame:
    return prof_ops.record_stream(_pages(spark, tables_dir), cap)


def _text_records(spark: SparkSession, tables_dir: str, cap: int | None = None) -> DataFrame:
    pages = page_ops.page_results(Tables(spark, tables_dir).fetches(), numbers_as_text=True)
    records = prof_ops.text_records(prof_ops.record_stream(pages, cap))
    return records.withColumn("record", number_text(F.col("record")))


def _eligible(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat_ops.eligible(cat_ops.typed_current(Tables(spark, tables_dir).catalog()))


def landed_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One final result per requested page."""
    pages = _pages(spark, tables_dir, with_body=True, detail=True)
    return pages.select("uid", "page_offset", F.col("attempts").cast("long"), "good",
                        "fetch_id", "body", "records")


def json_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per dataset record: (uid, row_pos, record map of key to text)."""
    return _text_records(spark, tables_dir)


def dataset_sample(spark: SparkSession, tables_dir: str, cap: int = 1000) -> DataFrame:
    """The records with the ``cap`` smallest row positions of each dataset."""
    return _text_records(spark, tables_dir, cap)


def failed_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Datasets with a page that has no good attempt."""
    pages = _pages(spark, tables_dir, detail=True)
    failed = pages.filter(~F.col("good"))
    return (failed.groupBy("uid")
            .agg(F.count(F.lit(1)).alias("failed_pages"),
                 F.min_by("last_status", F.col("page_offset")).alias("last_status"))
            .select("uid", F.col("failed_pages").cast("long"), "last_status",
                    F.lit(MSG_FETCH_FAILED).alias("message")))


def dataset_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset column: records holding the key, holding a value, and all records."""
    prof = prof_ops.column_profile(_stream(spark, tables_dir))
    return prof.select("uid", "column", "present", "non_null", "rows")


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing cells (absent key or JSON null) per dataset column."""
    prof = prof_ops.column_profile(_stream(spark, tables_dir))
    return prof.select("uid", "column",
                       (F.col("rows") - F.col("non_null")).cast("long").alias("null_count"))


def dataset_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fetched dataset: n, c, z, r and whether a page failed."""
    stats = facts.dataset_measures(Tables(spark, tables_dir).fetches())
    return stats.select("uid", "n", "c", "z", "r", "failed")


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of two or more identical records per dataset."""
    fetches = Tables(spark, tables_dir).fetches()
    known = stored(facts.record_facts(page_ops.page_results(fetches)).select("uid", "page_offset", "pos", "is_record", "digest"),
                   "facts")
    return facts.equal_records(fetches, known)


def column_value_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset column: how many values are integers, decimals, dates,
    booleans, nested JSON, empty or free text, and how dominant the main kind is,
    a measure of how well a column's values conform to one type."""
    return prof_ops.value_kinds(_stream(spark, tables_dir))


def nonconforming_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells that break the number or date format of their column, for owners to correct."""
    records = stored(json_records(spark, tables_dir), "records")
    return cell_ops.nonconforming(cell_ops.cells(records))


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values that a column writes in several ways, and the spelling to settle on."""
    return cell_ops.spelling_variants(cell_ops.cells(json_records(spark, tables_dir)))


def schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Datasets whose records do not share one set of columns."""
    return prof_ops.schema_drift(_stream(spark, tables_dir))


def fetch_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page requests per day and outcome."""
    att = page_ops.attempts(Tables(spark, tables_dir).fetches())
    per_attempt = (att.select("fetch_id", "uid", F.to_date("fetched_at").alias("fetch_date"),
                              page_ops.outcome_label(F.col("http_status"), F.col("good"))
                              .alias("outcome")))
    return (per_attempt.groupBy("fetch_date", "outcome")
            .agg(F.count_distinct("fetch_id").alias("attempts"),
                 F.count_distinct("uid").alias("datasets")))


def retry_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages by number of attempts, with how many ended good or failed."""
    pages = _pages(spark, tables_dir, detail=True)
    return (pages.groupBy(F.col("attempts").cast("long").alias("attempts"))
            .agg(F.count(F.lit(1)).alias("pages"), F.count_if("good").alias("good_pages"))
            .withColumn("failed_pages", F.col("pages") - F.col("good_pages")))


def declared_vs_fetched_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared row count against records read, per eligible fetched dataset."""
    status = page_ops.dataset_fetch_status(_pages(spark, tables_dir))
    return (_eligible(spark, tables_dir).join(status, "uid")
            .select("uid", "declared_rows", "fetched_rows",
                    (F.col("fetched_rows") - F.col("declared_rows")).alias("gap"), "failed"))


def orphan_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetched datasets that are unlisted or not eligible."""
    tables = Tables(spark, tables_dir)
    typed = cat_ops.typed_current(tables.catalog())
    listed = typed.select("uid", cat_ops.is_eligible().alias("eligible"))
    fetched = (tables.fetches().groupBy("uid")
               .agg(F.count_distinct("fetch_id").alias("attempts")))
    joined = fetched.join(listed, "uid", "left").filter(~F.coalesce("eligible", F.lit(False)))
    return joined.select("uid", F.when(F.col("eligible").isNull(), "unlisted")
                         .otherwise("ineligible").alias("status"),
                         F.col("attempts").cast("long"))


def missing_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible datasets with no landed page at all."""
    fetched = Tables(spark, tables_dir).fetches().select("uid").distinct()
    return (_eligible(spark, tables_dir).join(fetched, "uid", "left_anti")
            .select("uid", "declared_rows"))


def run_resume_plan(spark: SparkSession, tables_dir: str, page_size: int = PAGE_SIZE) -> DataFrame:
    """Page requests a restart still needs: never tried ('planned'), tried but
    never good ('retry'), and the page after a full last page ('continue')."""
    eligible = _eligible(spark, tables_dir).select("uid", "declared_rows")
    return page_ops.resume_plan(eligible, _pages(spark, tables_dir, detail=True), page_size)
