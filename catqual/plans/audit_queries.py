"""Queries over the audit table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catqual.operators import audit as audit_ops
from catqual.plans import report
from catqual.sources.tables import Tables


def audit_distinct_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct audit entries."""
    return audit_ops.distinct_count(Tables(spark, tables_dir).audit())


def audit_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit messages grouped into outcome kinds."""
    return audit_ops.error_summary(Tables(spark, tables_dir).audit())


def audit_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The entries a scoring run adds to the audit: 'procesado', 'fetch failed' or
    'not fetched' per eligible dataset."""
    tables = Tables(spark, tables_dir)
    return report.run_audit(tables.catalog(), tables.fetches(), include_unfetched=True)
