"""Scoring a whole catalog in one plan.

::

    catalog -> current row per uid -> eligible ----------------------------+
    page_fetches -> final attempt per page -> facts of records, equal ones   |
                 -> per uid: n, c, z, r, failed --------------------------> join -> scores

The heavy side (records) is reduced to one row per dataset before it meets the
catalog, so the joins are between per-dataset tables and never shuffle records.
A dataset with a page that was never read is quarantined (audited, not scored);
an eligible dataset never fetched gets no report row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catqual.functions.columns import as_date
from catqual.operators import catalog as cat_ops
from catqual.operators import facts
from catqual.operators import pages as page_ops
from catqual.operators import profile as prof_ops
from catqual.operators import scores
from catqual.policy import MSG_FETCH_FAILED, MSG_NOT_FETCHED, MSG_PROCESSED, Policy
from catqual.sources.tables import REPORT_COLUMNS


# Dataset ids broadcast at most to filter landed pages; a million take some 50 MB.
MAX_BROADCAST_IDS = 1_000_000


def attempts_of(fetches: DataFrame, uids: DataFrame) -> DataFrame:
    """Landed attempts of these datasets (one row per uid), so that pages of others are
    never shuffled or parsed. Beyond ``MAX_BROADCAST_IDS`` the filter would itself move
    every page body, so all attempts are returned; callers join the measures with their
    datasets, which drops the rest."""
    ids = uids.select("uid")
    if ids.count() > MAX_BROADCAST_IDS:
        return fetches
    return fetches.join(F.broadcast(ids), "uid", "left_semi")


def dataset_measures(fetches: DataFrame, policy: Policy = Policy(),
                     duplicates: bool = True) -> DataFrame:
    """Per uid of these landed attempts: failed, n, c, z, r under ``policy`` (sample cap, row key).
    Without ``duplicates`` r may be left out."""
    if duplicates and policy.sample_rows is None and not (policy.underscore_key or policy.fingerprint):
        return facts.dataset_measures(fetches)
    stream = prof_ops.record_stream(page_ops.page_results(fetches), policy.sample_rows)
    if policy.underscore_key:
        return prof_ops.sample_stats(stream)
    return prof_ops.dataset_stats(stream, fingerprint=policy.fingerprint, duplicates=duplicates)


def score_columns(policy: Policy, overrides: dict[str, Column] | None = None) -> dict[str, Column]:
    """Score expressions over a table with declared_rows, n, c, z, r, freshness,
    populated_fields."""
    rows = F.col("declared_rows") if policy.declared_denominator else F.col("n")
    completeness = scores.completeness(F.col("declared_rows"), rows, F.col("c"), F.col("z"),
                                       min_rows=policy.min_rows, clamp_score=policy.clamp)
    out = {
        "completeness": completeness,
        "freshness": F.col("freshness").cast("int"),
        "traceability": cat_ops.traceability_score(F.col("populated_fields"),
                                                   policy.expected_fields),
        "uniqueness": scores.uniqueness(F.col("n"), F.col("r"), clamp_score=policy.clamp),
    }
    out["availability"] = scores.availability(F.col("freshness"))
    for name in scores.PLACEHOLDERS:
        out[name] = scores.placeholder(name, overrides)
    out["portability"] = scores.portability(F.col("completeness"), F.col("conformity"))
    return out


def dataset_table(catalog: DataFrame, fetches: DataFrame, policy: Policy = Policy(),
                  uids: DataFrame | None = None) -> DataFrame:
    """One row per eligible uid (or per uid of ``uids``): catalog fields and the
    measures of its pages; ``failed`` is NULL when the uid was never fetched."""
    eligible = cat_ops.eligible(cat_ops.typed_current(catalog), policy)
    if uids is not None:
        eligible = eligible.join(uids.select("uid"), "uid", "left_semi")
    return measured_table(eligible, attempts_of(fetches, eligible), policy)


def measured_table(datasets: DataFrame, fetches: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """These datasets (typed catalog rows) with the measures of their landed pages."""
    return datasets.join(dataset_measures(fetches, policy), "uid", "left")


def score_frame(table: DataFrame, as_of: Column, policy: Policy = Policy(),
                overrides: dict[str, Column] | None = None) -> DataFrame:
    """Report rows for the uids of ``dataset_table`` whose pages were all read."""
    base = cat_ops.freshness_fields(table.filter(F.col("failed") == F.lit(False)), as_of,
                                    policy)
    exprs = score_columns(policy, overrides)
    staged = base
    for name in ["completeness", "freshness", "traceability", "uniqueness", "availability",
                 *scores.PLACEHOLDERS]:
        staged = staged.withColumn(name, exprs[name])
    staged = staged.withColumn("portability", exprs["portability"])
    return staged.select(*REPORT_COLUMNS)


def audit_frame(table: DataFrame, include_unfetched: bool = False) -> DataFrame:
    """Audit rows of a run from ``dataset_table``: (uid, 'procesado') per scored
    dataset, (uid, 'fetch failed') per quarantined one and, optionally,
    (uid, 'not fetched') per eligible dataset without pages."""
    rows = table if include_unfetched else table.filter(F.col("failed").isNotNull())
    message = (F.when(F.col("failed").isNull(), MSG_NOT_FETCHED)
               .when(F.col("failed"), MSG_FETCH_FAILED)
               .otherwise(MSG_PROCESSED))
    return rows.select("uid", message.alias("message"))


def quality_frame(catalog: DataFrame, fetches: DataFrame, as_of=None,
                  policy: Policy = Policy(), overrides: dict[str, Column] | None = None,
                  uids: DataFrame | None = None) -> DataFrame:
    """The quality report of every scorable eligible dataset (or of ``uids``)."""
    table = dataset_table(catalog, fetches, policy, uids)
    return score_frame(table, as_of_column(as_of), policy, overrides)


def as_of_column(as_of) -> Column:
    return as_date(as_of)


def run_audit(catalog: DataFrame, fetches: DataFrame, policy: Policy = Policy(),
              include_unfetched: bool = False) -> DataFrame:
    """Audit rows of a scoring run over these tables."""
    return audit_frame(dataset_table(catalog, fetches, policy), include_unfetched)


def table_scores(df: DataFrame, by: list[str] | None = None, min_rows: int = 50) -> DataFrame:
    """Completeness and uniqueness of any table, or of each group of ``by``
    columns: n rows, c columns, z NULL cells, r rows in duplicate groups, then
    completeness (0 under ``min_rows`` rows) and uniqueness. Group keys come back
    as a JSON array in ``uid``."""
    stats = prof_ops.dataset_stats(prof_ops.table_stream(df, by))
    return stats.select(
        "uid", "n", "c", "z", "r",
        scores.completeness(F.col("n"), F.col("n"), F.col("c"), F.col("z"),
                            min_rows=min_rows).alias("completeness"),
        scores.uniqueness(F.col("n"), F.col("r")).alias("uniqueness"))
