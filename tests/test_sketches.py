"""Sketch-based estimates stay within their stated error of the exact values."""

import collections

import pytest

import brute_force as bf
from conftest import data_dir
from catqual.plans import sketch_queries

FOLDERS = ["sf0.01", "odd"]


def exact_records(folder):
    path = data_dir(folder)
    return path, bf.records(bf.page_results(bf.rows(f"{path}/page_fetches.parquet")))


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_records_within_five_percent(spark, folder):
    path, recs = exact_records(folder)
    got = {r.uid: (r.n, r.distinct_estimate)
           for r in sketch_queries.approx_distinct_records(spark, path).collect()}
    assert set(got) == set(recs)
    for uid, rs in recs.items():
        n, est = got[uid]
        exact = len({bf.exact_key(rec) for _, rec in rs})
        assert n == len(rs)
        assert est <= n
        assert abs(est - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", FOLDERS)
def test_column_cardinality_within_five_percent(spark, folder):
    path, recs = exact_records(folder)
    got = {(r.uid, r.column): (r.non_null, r.distinct_estimate)
           for r in sketch_queries.approx_column_cardinality(spark, path).collect()}
    want = {}
    for uid, rs in recs.items():
        values = collections.defaultdict(list)
        for _, rec in rs:
            for k, v in rec.items():
                values[k].append(bf.text_of(v))
        for k, vs in values.items():
            present = [v for v in vs if v is not None]
            want[(uid, k)] = (len(present), len(set(present)))
    assert set(got) == set(want)
    for key, (non_null, exact) in want.items():
        g_non_null, est = got[key]
        assert g_non_null == non_null
        assert est <= non_null
        assert abs(est - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_values_guarantees(spark, folder):
    path, recs = exact_records(folder)
    got = collections.defaultdict(dict)
    for r in sketch_queries.approx_top_values(spark, path).collect():
        got[(r.uid, r.column)][r.value] = r.count_estimate
    for uid, rs in recs.items():
        counts = collections.defaultdict(collections.Counter)
        for _, rec in rs:
            for k, v in rec.items():
                if v is not None:
                    counts[k][bf.text_of(v)] += 1
        for k, counter in counts.items():
            m = sum(counter.values())
            mine = got.get((uid, k), {})
            for value, c in counter.items():
                if c > 0.05 * m:
                    assert value in mine
            for value, est in mine.items():
                assert counter[value] >= (0.05 - 0.01) * m
                assert abs(est - counter[value]) <= 0.01 * m


def test_null_share_counts_every_record(spark):
    path = data_dir("sf0.1")
    recs = bf.records(bf.page_results(bf.rows(f"{path}/page_fetches.parquet")))
    rows = sketch_queries.sampled_completeness(spark, path).collect()
    assert rows
    for r in rows:
        m = bf.measure(recs.get(r.uid, []))
        exact = m["z"] / (m["n"] * m["c"]) if m["n"] and m["c"] else 0.0
        assert r.n == m["n"]
        assert abs(r.null_share - exact) < 1e-12


@pytest.mark.parametrize("folder", FOLDERS)
def test_completeness_estimate_is_the_completeness(spark, folder):
    from catqual.plans import score_queries
    path = data_dir(folder)
    exact = {r.uid: r.completeness for r in score_queries.completeness(spark, path).collect()}
    got = {r.uid: r.completeness_estimate
           for r in sketch_queries.sampled_completeness(spark, path).collect()}
    assert got == exact
