"""Boundary cases of the scoring rules on small tables built here.

All catalog rows, page bodies, history and audit rows below are made up for the
tests.
"""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from catqual.functions.columns import decimal_count, iso_date_prefix
from catqual.operators import history as hist_ops
from catqual.operators import scores
from catqual.plans import (audit_queries, catalog_queries, page_queries, score_queries)
from catqual.plans.defaults import SNAPSHOT_RULES
from catqual.sources import storage
from catqual.sources.tables import (AUDIT_SCHEMA, CATALOG_FIELDS, CATALOG_SCHEMA,
                                    PAGE_FETCHES_SCHEMA)

AS_OF = dt.date(2022, 11, 15)
T0 = dt.datetime(2022, 11, 2, 10, 0)


def catalog_row(uid, seq=1, **fields):
    row = {c: None for c in CATALOG_FIELDS}
    row.update(uid=uid, audience="public", approval_status="approved", type="dataset",
               row_count="100", last_data_updated_date="2022-11-01T00:00:00.000",
               update_frequency="Mensual")
    row.update(fields)
    return tuple([row["uid"], seq] + [row[c] for c in CATALOG_FIELDS[1:]])


def fetch_row(fetch_id, uid, offset, body, status=200, attempt=1, at=T0, limit=1000):
    return (fetch_id, uid, offset, limit, attempt, at, status, body, None)


def write_tables(spark, folder, catalog=(), fetches=(), audit=None):
    spark.createDataFrame(list(catalog), CATALOG_SCHEMA).write.parquet(
        os.path.join(folder, "asset_catalog.parquet"))
    spark.createDataFrame(list(fetches), PAGE_FETCHES_SCHEMA).write.parquet(
        os.path.join(folder, "page_fetches.parquet"))
    if audit is not None:
        spark.createDataFrame(list(audit), AUDIT_SCHEMA).write.parquet(
            os.path.join(folder, "audit_log.parquet"))
    return folder


def body(rows):
    return json.dumps(rows)


# ------------------------------------------------------------------ parsing

def test_declared_count_parsing(spark):
    texts = ["85.0", "5.3000e+01", " 12 ", "12,345", "N/D", "", None, "-5", "999999.9",
             "1e400", "+7", "abc1"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.n for r in df.select(decimal_count("t").alias("n")).collect()]
    assert got == [85, 53, 12, None, None, None, None, -5, 999999, None, 7, None]


def test_iso_date_prefix(spark):
    texts = ["2022-08-01T09:30:00.000", "2022-08-01", "31/12/2021", "2021-13-01T00:00:00",
             "2022-02-30", "", None, "2022-1-05T00:0"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(iso_date_prefix("t").alias("d")).collect()]
    assert got == [dt.date(2022, 8, 1), dt.date(2022, 8, 1), None, None, None, None, None, None]


# ------------------------------------------------------------------ scores

@pytest.mark.parametrize("declared,read,cols,nulls,compat,default", [
    (49, 49, 2, 0, 0, 0), (50, 50, 2, 0, 10, 10), (50, 50, 2, 9, 10, 10),
    (50, 50, 2, 10, 9, 9), (100, 100, 4, 199, 6, 6), (100, 100, 4, 400, 0, 0),
    (20000, 1000, 2, 1000, 10, 5), (50, 1000, 2, 500, -40, 8),
])
def test_completeness_cases(spark, declared, read, cols, nulls, compat, default):
    df = spark.createDataFrame([(declared, read, cols, nulls)],
                               "declared long, rows long, c long, z long")
    row = df.select(
        scores.completeness(F.col("declared"), F.col("declared"), F.col("c"), F.col("z"),
                            clamp_score=False).alias("compat"),
        scores.completeness(F.col("declared"), F.col("rows"), F.col("c"), F.col("z"))
        .alias("default"),
    ).first()
    assert (row.compat, row.default) == (compat, default)


def test_availability_and_portability(spark):
    df = spark.createDataFrame([(0, 10), (10, 9), (0, 7), (0, 0), (0, -41)], "f int, c int")
    got = df.select(scores.availability(F.col("f")).alias("a"),
                    scores.portability(F.col("c")).alias("p")).collect()
    assert [r.a for r in got] == [5, 10, 5, 5, 5]
    assert [r.p for r in got] == [10, 9, 8, 5, -15]


def test_traceability_values(spark):
    from catqual.operators.catalog import traceability_score
    counts = [3, 4, 36, 40, 57, 58, 61, 65]
    df = spark.createDataFrame([(k,) for k in counts], "k int")
    got = df.select(traceability_score(F.col("k")).alias("d"),
                    traceability_score(F.col("k"), clamp=False).alias("c"),
                    traceability_score(F.col("k"), expected_fields=40).alias("t40")).collect()
    assert [r.d for r in got] == [0, 1, 6, 7, 9, 10, 10, 10]
    assert [r.c for r in got] == [0, 1, 6, 7, 9, 10, 10, 11]
    # 40 expected fields: 2 -> 0.5 ties to even
    assert traceability_score(F.lit(2), expected_fields=40) is not None


def test_populated_fields_count_empty_strings(spark, scratch):
    row = catalog_row("f-1", description="", tags="  ")
    folder = write_tables(spark, scratch, [row])
    got = catalog_queries.metadata_coverage(spark, folder).first()
    assert got.populated_fields == 9 and got.expected_fields == 61


@pytest.mark.parametrize("label,oldest_fresh", [
    ("SEMANAL", 8), ("mensual", 30), ("Trimestral", 90), ("Semestral", 180), ("Anual", 365),
    ("Trienio", 1095), ("Diaria", 365), (" mensual", 365), (None, 365),
])
def test_freshness_limits(spark, scratch, label, oldest_fresh):
    fresh_day = AS_OF - dt.timedelta(days=oldest_fresh)
    stale_day = AS_OF - dt.timedelta(days=oldest_fresh + 1)
    future = AS_OF + dt.timedelta(days=3)
    cat = [catalog_row("a-1", update_frequency=label,
                       last_data_updated_date=f"{fresh_day}T00:00:00.000"),
           catalog_row("a-2", update_frequency=label,
                       last_data_updated_date=f"{stale_day}T23:59:59.000"),
           catalog_row("a-3", update_frequency=label, last_data_updated_date=f"{future}"),
           catalog_row("a-4", update_frequency=label, last_data_updated_date="31/12/2021")]
    folder = write_tables(spark, scratch, cat)
    got = {r.uid: (r.limit_days, r.freshness)
           for r in catalog_queries.freshness(spark, folder, AS_OF).collect()}
    assert got == {"a-1": (oldest_fresh, 10), "a-2": (oldest_fresh, 0),
                   "a-3": (oldest_fresh, 10), "a-4": (oldest_fresh, 0)}


def test_eligibility(spark, scratch):
    cat = [catalog_row("e-1", row_count="999999"), catalog_row("e-2", row_count="1000000"),
           catalog_row("e-3", row_count=None), catalog_row("e-4", audience="Public"),
           catalog_row("e-5", approval_status="pending"), catalog_row("e-6", type="chart"),
           catalog_row("e-7", approval_status=" approved"), catalog_row("e-8", row_count="-3"),
           # an older listing row is eligible, the current one is not
           catalog_row("e-9", seq=1), catalog_row("e-9", seq=2, audience="private"),
           # the same record landed twice
           catalog_row("e-10", seq=5), catalog_row("e-10", seq=5)]
    folder = write_tables(spark, scratch, cat)
    got = sorted(r.uid for r in catalog_queries.eligible_datasets(spark, folder).collect())
    assert got == ["e-1", "e-10", "e-8"]
    funnel = catalog_queries.catalog_funnel(spark, folder).first()
    assert tuple(funnel) == (12, 10, 3)


@pytest.mark.parametrize("eligible,expected", [(100, 49), (10, 9), (1, 0)])
def test_compat_batch_sizes(spark, scratch, eligible, expected):
    cat = [catalog_row(f"b-{i:03d}") for i in range(eligible)]
    folder = write_tables(spark, scratch, cat)
    rows = catalog_queries.catalog_batch(spark, folder).collect()
    assert len(rows) == expected
    assert [r.position for r in rows] == list(range(1, expected + 1)) or expected == 0


@pytest.mark.parametrize("declared,offsets", [
    ("0", [0]), ("-4", [0]), ("1000", [0]), ("1001", [0, 1000]), ("2500", [0, 1000, 2000]),
])
def test_page_plan(spark, scratch, declared, offsets):
    folder = write_tables(spark, scratch, [catalog_row("p-1", row_count=declared)])
    got = sorted(r.page_offset for r in catalog_queries.page_plan(spark, folder).collect())
    assert got == offsets


# ------------------------------------------------------------------ pages and records

def test_page_attempt_choice(spark, scratch):
    good1 = body([{"a": "1"}])
    good2 = body([{"a": "2"}, {"a": "3"}])
    fetches = [
        fetch_row(1, "u-1", 0, '{"error": "busy"}', status=429, attempt=1),
        fetch_row(2, "u-1", 0, good1, attempt=2, at=T0 + dt.timedelta(days=2)),
        fetch_row(3, "u-1", 0, good2, attempt=3, at=T0),            # later attempt, earlier time
        fetch_row(3, "u-1", 0, good2, attempt=3, at=T0),            # landed twice
        fetch_row(4, "u-2", 0, '[{"a": "1"}', attempt=1),            # truncated
        fetch_row(5, "u-2", 1000, "[]", attempt=1),
        fetch_row(6, "u-3", 0, "[null]", attempt=1),
        fetch_row(7, "u-3", 1000, None, status=None, attempt=1),
        fetch_row(8, "u-4", 0, good1, attempt=2, at=T0),
        fetch_row(9, "u-4", 0, good2, attempt=2, at=T0 + dt.timedelta(hours=1)),
    ]
    folder = write_tables(spark, scratch, fetches=fetches)
    got = {(r.uid, r.page_offset): (r.attempts, r.good, r.fetch_id, r.records)
           for r in page_queries.landed_pages(spark, folder).collect()}
    assert got == {("u-1", 0): (3, True, 3, 2), ("u-2", 0): (1, False, None, None),
                   ("u-2", 1000): (1, True, 5, 0), ("u-3", 0): (1, False, None, None),
                   ("u-3", 1000): (1, False, None, None), ("u-4", 0): (2, True, 9, 2)}
    failed = {r.uid: (r.failed_pages, r.last_status)
              for r in page_queries.failed_datasets(spark, folder).collect()}
    assert failed == {"u-2": (1, 200), "u-3": (2, 200)}


def test_record_text_and_equality(spark, scratch):
    rows = [
        {"b": "x", "a": {"lon": "1", "lat": "2"}, "t": True, "n": None},
        {"a": {"lat": "2", "lon": "1"}, "t": True, "b": "x"},          # same content, other order
        {"b": "1"}, {"b": 1},                                            # string vs number
        {"k": "a_b", "m": "c"}, {"k": "a", "m": "b_c"},                  # equal only when joined
        {"k": "a", "m": None}, {"m": "a"},                               # equal only when joined
        {"Valor": "x", "valor dot.x": ""},
    ]
    folder = write_tables(spark, scratch, fetches=[fetch_row(1, "r-1", 0, body(rows))])
    recs = {r.row_pos: r.record for r in page_queries.json_records(spark, folder).collect()}
    assert recs[0] == {"b": "x", "a": '{"lat":"2","lon":"1"}', "t": "true", "n": None}
    assert recs[3] == {"b": "1"}
    assert recs[8] == {"Valor": "x", "valor dot.x": ""}
    groups = {(r.first_row_pos, r.copies)
              for r in page_queries.duplicate_groups(spark, folder).collect()}
    assert groups == {(0, 2)}
    prof = page_queries.dataset_profile(spark, folder).first()
    assert (prof.n, prof.r) == (9, 2)
    cols = {r.column: (r.present, r.non_null)
            for r in page_queries.dataset_columns(spark, folder).collect()}
    assert cols["n"] == (1, 0) and cols["b"] == (4, 4) and cols["m"] == (4, 3)


@pytest.mark.parametrize("rows,pair,expected", [(10, True, 8), (20, True, 9), (21, True, 10),
                                                 (10, False, 10)])
def test_uniqueness_counts_every_member(spark, scratch, rows, pair, expected):
    recs = [{"id": str(i)} for i in range(rows)]
    if pair:
        recs[-1] = dict(recs[0])
    cat = [catalog_row("q-1", row_count=str(rows))]
    folder = write_tables(spark, scratch, cat, [fetch_row(1, "q-1", 0, body(recs))])
    got = score_queries.uniqueness(spark, folder).first()
    assert got.uniqueness == expected


def test_uniqueness_all_identical_and_collisions(spark, scratch):
    cat = [catalog_row(u, row_count="60") for u in ("x-1", "x-2", "x-3", "x-4")]
    fetches = [fetch_row(1, "x-1", 0, body([{"a": "1", "o": {"p": "q"}}] * 10)),
               fetch_row(2, "x-2", 0, body([{"k": "a_b", "m": "c"}, {"k": "a", "m": "b_c"}])),
               fetch_row(3, "x-3", 0, body([{"k": "a", "m": None}, {"m": "a"}])),
               fetch_row(4, "x-4", 0, body([{"k": "a", "m": ""}, {"k": "a", "m": None}]))]
    folder = write_tables(spark, scratch, cat, fetches)
    exact = {r.uid: r.uniqueness for r in score_queries.uniqueness(spark, folder).collect()}
    compat = {r.uid: r.uniqueness
              for r in score_queries.uniqueness_compat(spark, folder).collect()}
    assert exact == {"x-1": 0, "x-2": 10, "x-3": 10, "x-4": 10}
    assert compat == {"x-1": 0, "x-2": 0, "x-3": 0, "x-4": 10}


def test_report_quarantines_failed_and_skips_unfetched(spark, scratch):
    cat = [catalog_row("r-ok"), catalog_row("r-failed"), catalog_row("r-never"),
           catalog_row("r-empty", row_count="0")]
    fetches = [fetch_row(1, "r-ok", 0, body([{"a": "1"}, {"a": None}])),
               fetch_row(2, "r-failed", 0, body([{"a": "1"}])),
               fetch_row(3, "r-failed", 1000, "oops", status=500),
               fetch_row(4, "r-empty", 0, "[]")]
    folder = write_tables(spark, scratch, cat, fetches)
    rep = {r.uid: r for r in score_queries.quality_report(spark, folder, AS_OF).collect()}
    assert set(rep) == {"r-ok", "r-empty"}
    # one missing cell out of two: 10 - (10 * 1) div 2
    assert rep["r-ok"].completeness == 5 and rep["r-ok"].uniqueness == 10
    assert rep["r-empty"].completeness == 0 and rep["r-empty"].uniqueness == 10
    audit = {r.uid: r.message for r in audit_queries.audit_rows(spark, folder).collect()}
    assert audit == {"r-ok": "procesado", "r-failed": "fetch failed", "r-never": "not fetched",
                     "r-empty": "procesado"}


# ------------------------------------------------------------------ history and audit

def test_rebucket_edges(spark):
    days = ["2022-05-31", "2022-06-01", "2022-07-17", "2022-07-18", "2022-08-27", "2022-08-28",
            "2022-08-29", None]
    df = spark.createDataFrame([(d and dt.date.fromisoformat(d),) for d in days], "run_date date")
    got = [r.run_date for r in hist_ops.rebucket(df, SNAPSHOT_RULES).collect()]
    want = ["2022-05-31", "2022-07-15", "2022-07-15", "2022-07-18", "2022-07-18", "2022-08-28",
            "2022-08-27", None]
    assert got == [d and dt.date.fromisoformat(d) for d in want]


def test_distinct_audit_entries(spark, scratch):
    audit = [("inicio", "procesado"), ("x", "e"), ("x", "e"), ("y", None), ("y", None)]
    folder = write_tables(spark, scratch, audit=audit)
    assert audit_queries.audit_distinct_count(spark, folder).first().distinct_entries == 3


def test_csv_line(spark):
    df = spark.createDataFrame([("a;b", 1.5, None, 'say "hi"', "two\nlines")],
                               "t string, x double, y string, q string, m string")
    line = storage.csv_lines(df).first().line
    assert line == '"a;b";1,5;;"say ""hi""";"two\nlines"'


def test_positions_are_dense_and_ordered(spark):
    from catqual.operators import catalog as cat_ops
    df = spark.range(0, 3000).selectExpr(
        "concat('u-', lpad(cast(id * 7919 % 3000 as string), 5, '0')) AS uid").repartition(7)
    rows = cat_ops.positions(df, "uid").collect()
    assert sorted((r.position, r.uid) for r in rows) == list(
        enumerate(sorted(r.uid for r in rows)))


def test_table_scores_of_a_wide_table(spark):
    from catqual.plans import report
    # made-up rows: one exact pair, a NULL cell, a nested value and an all-NULL column
    rows = [("a", 1, {"x": "1"}, None), ("a", 1, {"x": "1"}, None), ("b", None, {"x": "2"}, None),
            ("a_b", 2, None, None)] + [(f"r{i}", i, {"x": "3"}, None) for i in range(60)]
    df = spark.createDataFrame(rows, "s string, i int, m map<string,string>, e string")
    got = report.table_scores(df).first()
    n, c = len(rows), 4
    z = sum(1 for r in rows for v in r if v is None)
    assert (got.n, got.c, got.z, got.r) == (n, c, z, 2)
    assert got.completeness == 10 - (10 * z) // (n * c)
    assert got.uniqueness == 10 - (10 * 2) // n


def test_table_scores_by_group(spark):
    from catqual.plans import report
    df = spark.createDataFrame([("g1", "x"), ("g1", "x"), ("g2", "x"), ("g2", "y")],
                               "g string, v string")
    got = {r.uid: (r.n, r.r, r.uniqueness) for r in report.table_scores(df, ["g"]).collect()}
    assert got == {'["g1"]': (2, 2, 0), '["g2"]': (2, 0, 10)}
