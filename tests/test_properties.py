"""Properties of the profile and scores on generated datasets.

Records are generated here (made up for the tests): small key and value
alphabets so that repeats, JSON nulls, empty strings, numbers next to the same
digits as text, booleans and nested objects all occur.
"""

import datetime as dt
import json
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import brute_force as bf
from catqual.operators import pages as page_ops
from catqual.operators import profile as prof_ops
from catqual.sources.tables import PAGE_FETCHES_SCHEMA

T0 = dt.datetime(2022, 11, 2, 10, 0)
VALUES = st.sampled_from([None, "", "a", "b", "1", 1, True, {"x": "y"}, {"y": "x", "x": "y"}])
RECORD = st.dictionaries(st.sampled_from(["k1", "k2", "K1", "k.3", "k 4"]), VALUES, max_size=4)
DATASET = st.lists(RECORD, min_size=1, max_size=12)
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def fetch_rows(datasets, page_size, shuffle_seed=None):
    rows, fid = [], 0
    for uid, recs in datasets.items():
        for off in range(0, max(len(recs), 1), page_size):
            fid += 1
            rows.append((fid, uid, off, page_size, 1, T0, 200, json.dumps(recs[off:off + page_size])))
    if shuffle_seed is not None:
        random.Random(shuffle_seed).shuffle(rows)
    return [r + (None,) for r in rows]


def stats(spark, rows, partitions=4):
    df = spark.createDataFrame(rows, PAGE_FETCHES_SCHEMA).repartition(partitions)
    out = prof_ops.dataset_stats(prof_ops.record_stream(page_ops.page_results(df)))
    return {r.uid: (r.n, r.c, r.z, r.r, r.failed) for r in out.collect()}


def python_stats(datasets):
    out = {}
    for uid, recs in datasets.items():
        parsed = bf.parse_body(json.dumps(recs))
        m = bf.measure([(i, rec) for i, rec in enumerate(parsed)])
        out[uid] = (m["n"], m["c"], m["z"], m["r"], False)
    return out


@SETTINGS
@given(DATASET, st.integers(1, 5), st.integers(0, 1000))
def test_page_split_and_order_do_not_matter(spark, records, page_size, seed):
    datasets = {"d-1": records}
    got = stats(spark, fetch_rows(datasets, page_size, seed))
    assert got == python_stats(datasets)


@SETTINGS
@given(DATASET)
def test_doubling_a_dataset_gives_uniqueness_zero(spark, records):
    got = stats(spark, fetch_rows({"d-1": records + records}, 1000))
    n, _, _, r, _ = got["d-1"]
    assert r == n
    assert 10 - (10 * r) // n == 0


@SETTINGS
@given(st.dictionaries(st.sampled_from(["a-1", "b-2", "c-3"]), DATASET, min_size=1))
def test_together_equals_singly(spark, datasets):
    together = stats(spark, fetch_rows(datasets, 3))
    for uid, recs in datasets.items():
        alone = stats(spark, fetch_rows({uid: recs}, 3), partitions=1)
        assert alone[uid] == together[uid]
        n, c, z, r, _ = together[uid]
        assert 0 <= z <= n * c and 0 <= r <= n
        completeness = 0 if c == 0 else max(0, min(10, 10 - (10 * z) // (n * c)))
        assert 0 <= completeness <= 10



@SETTINGS
@given(st.lists(st.tuples(st.sampled_from([None, "", "a", "b"]), st.sampled_from([None, 1, 2]),
                          st.sampled_from([None, "x"])), min_size=1, max_size=15))
def test_wide_and_records_shapes_agree(spark, rows):
    df = spark.createDataFrame(rows, "s string, i int, t string")
    wide = prof_ops.dataset_stats(prof_ops.table_stream(df)).first()
    records = [{"s": s, "i": i, "t": t} for s, i, t in rows]
    paged = stats(spark, fetch_rows({"table": records}, 4))
    assert (wide.n, wide.c, wide.z, wide.r) == paged["table"][:4]
