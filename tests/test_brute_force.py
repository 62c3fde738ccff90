"""Record-level queries agree with the plain-Python versions in brute_force.py."""

import datetime as dt

import pytest

import brute_force as bf
from conftest import data_dir, same_rows
from catqual.plans import page_queries, score_queries

AS_OF = dt.date(2022, 11, 15)
FOLDERS = ["sf0.001", "sf0.01", "odd"]


def tables(folder):
    path = data_dir(folder)
    return (path, bf.rows(f"{path}/asset_catalog.parquet"),
            bf.rows(f"{path}/page_fetches.parquet"))


def check(got, want, name):
    ok, left, right = same_rows(got, want)
    if not ok:
        only_spark = [r for r in left if r not in right][:3]
        only_py = [r for r in right if r not in left][:3]
        pytest.fail(f"{name}: spark {len(left)} rows, python {len(right)} rows\n"
                    f"only spark: {only_spark}\nonly python: {only_py}")


@pytest.mark.parametrize("folder", FOLDERS)
def test_json_records(spark, folder):
    path, _, fetches = tables(folder)
    recs = bf.records(bf.page_results(fetches))
    want = [(uid, pos, {k: bf.text_of(v) for k, v in rec.items()})
            for uid, rs in recs.items() for pos, rec in rs]
    check(page_queries.json_records(spark, path).collect(), want, "json_records")


@pytest.mark.parametrize("folder", FOLDERS)
def test_landed_pages(spark, folder):
    path, _, fetches = tables(folder)
    want = [(uid, off, p["attempts"], p["good"], p["fetch_id"], p["body"],
             len(p["items"]) if p["good"] else None)
            for (uid, off), p in bf.page_results(fetches).items()]
    check(page_queries.landed_pages(spark, path).collect(), want, "landed_pages")


@pytest.mark.parametrize("folder", FOLDERS)
def test_dataset_profile(spark, folder):
    path, _, fetches = tables(folder)
    pages = bf.page_results(fetches)
    recs, failed = bf.records(pages), bf.fetch_status(pages)
    want = []
    for uid in failed:
        m = bf.measure(recs.get(uid, []))
        want.append((uid, m["n"], m["c"], m["z"], m["r"], failed[uid]))
    check(page_queries.dataset_profile(spark, path).collect(), want, "dataset_profile")


@pytest.mark.parametrize("folder", FOLDERS)
def test_duplicate_groups(spark, folder):
    path, _, fetches = tables(folder)
    want = []
    for uid, rs in bf.records(bf.page_results(fetches)).items():
        groups = {}
        for pos, rec in rs:
            groups.setdefault(bf.exact_key(rec), []).append(pos)
        want += [(uid, min(p), len(p)) for p in groups.values() if len(p) > 1]
    check(page_queries.duplicate_groups(spark, path).collect(), want, "duplicate_groups")


@pytest.mark.parametrize("folder", FOLDERS)
def test_column_profiles(spark, folder):
    path, _, fetches = tables(folder)
    cols, nulls, drift = [], [], []
    for uid, rs in bf.records(bf.page_results(fetches)).items():
        keys = {k for _, rec in rs for k in rec}
        for k in keys:
            present = sum(1 for _, rec in rs if k in rec)
            non_null = sum(1 for _, rec in rs if rec.get(k) is not None)
            cols.append((uid, k, present, non_null, len(rs)))
            nulls.append((uid, k, len(rs) - non_null))
        key_sets = {frozenset(k for k, v in rec.items() if v is not None) for _, rec in rs}
        common = set.intersection(*[set(s) for s in key_sets]) if key_sets else set()
        drift.append((uid, len(rs), len(keys), len(key_sets), len(common)))
    check(page_queries.dataset_columns(spark, path).collect(), cols, "dataset_columns")
    check(page_queries.null_profile(spark, path).collect(), nulls, "null_profile")
    check(page_queries.schema_drift(spark, path).collect(), drift, "schema_drift")


@pytest.mark.parametrize("folder", FOLDERS)
def test_dataset_sample(spark, folder):
    path, _, fetches = tables(folder)
    recs = bf.records(bf.page_results(fetches))
    want = [(uid, pos, {k: bf.text_of(v) for k, v in rec.items()})
            for uid, rs in recs.items() for pos, rec in rs[:20]]
    check(page_queries.dataset_sample(spark, path, cap=20).collect(), want, "dataset_sample")


@pytest.mark.parametrize("folder", FOLDERS)
def test_score_parts(spark, folder):
    path, catalog, fetches = tables(folder)
    full = bf.report(catalog, fetches, AS_OF)
    compat = bf.report(catalog, fetches, AS_OF, compat=True)
    got = {r.uid: r.completeness for r in score_queries.completeness(spark, path).collect()}
    assert got == {u: r["completeness"] for u, r in full.items()}
    got = {r.uid: r.uniqueness for r in score_queries.uniqueness(spark, path).collect()}
    assert got == {u: r["uniqueness"] for u, r in full.items()}
    got = {r.uid: r.completeness
           for r in score_queries.completeness_compat(spark, path).collect()}
    assert got == {u: r["completeness"] for u, r in compat.items()}
    got = {r.uid: r.uniqueness for r in score_queries.uniqueness_compat(spark, path).collect()}
    assert got == {u: r["uniqueness"] for u, r in compat.items()}
    got = {r.uid: r.portability for r in score_queries.portability(spark, path).collect()}
    assert got == {u: r["portability"] for u, r in full.items()}


def _kind(tv):
    import re
    if tv is None:
        return None
    tag, text = tv
    if tag == "j":
        return "nested"
    if tag == "b":
        return "boolean"
    if tag == "n":
        return "integer" if re.fullmatch(r"[+-]?[0-9]+", text) else "decimal"
    if text.strip() == "":
        return "empty"
    if re.fullmatch(r"[+-]?[0-9]+", text):
        return "integer"
    if re.fullmatch(r"[+-]?[0-9]*[.,][0-9]+([eE][+-]?[0-9]+)?", text):
        return "decimal"
    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?",
                    text):
        return "date"
    if text.lower() in ("true", "false"):
        return "boolean"
    return "text"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_column_value_types(spark, folder):
    path, _, fetches = tables(folder)
    kinds = ["integer", "decimal", "date", "boolean", "nested", "empty", "text"]
    want = []
    for uid, rs in bf.records(bf.page_results(fetches)).items():
        per_col = {}
        for _, rec in rs:
            for k, v in rec.items():
                per_col.setdefault(k, []).append(_kind(v))
        for k, ks in per_col.items():
            counts = [sum(1 for x in ks if x == name) for name in kinds]
            non_null = sum(counts)
            best = max(range(len(kinds)), key=lambda i: (counts[i], -i))
            want.append((uid, k, non_null, *counts,
                         kinds[best] if non_null else None,
                         counts[best] / non_null if non_null else None))
    check(page_queries.column_value_types(spark, path).collect(), want, "column_value_types")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fingerprint_grouping_matches_exact(spark, folder):
    from catqual.operators import pages as page_ops
    from catqual.operators import profile as prof_ops
    from catqual.sources.tables import Tables
    path, _, fetches = tables(folder)
    pages = bf.page_results(fetches)
    recs, failed = bf.records(pages), bf.fetch_status(pages)
    want = []
    for uid in failed:
        m = bf.measure(recs.get(uid, []))
        want.append((uid, failed[uid], m["n"], m["c"], m["z"], m["r"]))
    stream = prof_ops.record_stream(page_ops.page_results(Tables(spark, path).fetches()))
    got = prof_ops.dataset_stats(stream, fingerprint=True).collect()
    check(got, want, "dataset_stats with fingerprint")
