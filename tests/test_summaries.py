"""Summaries over the report, recomputed in plain Python from the report rows."""

import collections
import datetime as dt

import pytest

from conftest import data_dir, same_rows
from catqual.plans import history_queries, score_queries, sketch_queries
from catqual.sources.tables import SCORE_COLUMNS

AS_OF = dt.date(2022, 11, 15)
FOLDERS = ["sf0.01", "odd"]


def overall(r):
    vals = [getattr(r, s) for s in SCORE_COLUMNS if getattr(r, s) is not None]
    return sum(vals) / len(vals) if vals else None


def mean(xs):
    xs = [x for x in xs if x is not None]
    return sum(xs) / len(xs) if xs else None


@pytest.mark.parametrize("folder", FOLDERS)
def test_owner_and_category_summaries(spark, folder):
    path = data_dir(folder)
    rep = score_queries.quality_report(spark, path, AS_OF).collect()
    by_owner, by_cat = collections.defaultdict(list), collections.defaultdict(list)
    for r in rep:
        by_owner[r.owner].append(r)
        by_cat[r.category].append(r)
    want_owner = [(o, len(rs), mean([r.completeness for r in rs]), mean([r.freshness for r in rs]),
                   mean([r.traceability for r in rs]), mean([r.uniqueness for r in rs]),
                   mean([overall(r) for r in rs]),
                   mean([1.0 if r.freshness == 10 else 0.0 for r in rs]))
                  for o, rs in by_owner.items()]
    got = score_queries.owner_quality_summary(spark, path, AS_OF).collect()
    assert same_rows(got, want_owner)[0]
    want_cat = [(c, len(rs), len({r.owner for r in rs if r.owner is not None}),
                 mean([r.completeness for r in rs]), mean([r.freshness for r in rs]),
                 mean([r.traceability for r in rs]), mean([r.uniqueness for r in rs]),
                 mean([overall(r) for r in rs]))
                for c, rs in by_cat.items()]
    got = score_queries.category_quality_summary(spark, path, AS_OF).collect()
    assert same_rows(got, want_cat)[0]


@pytest.mark.parametrize("folder", FOLDERS)
def test_worst_datasets_per_owner(spark, folder):
    path = data_dir(folder)
    rep = score_queries.quality_report(spark, path, AS_OF).collect()
    by_owner = collections.defaultdict(list)
    for r in rep:
        by_owner[r.owner].append((overall(r), r.uid.encode("utf-8"), r.uid))
    want = []
    for owner, rows in by_owner.items():
        for rank, (score, _, uid) in enumerate(sorted(rows)[:3], start=1):
            want.append((owner, rank, uid, score))
    got = score_queries.worst_datasets_per_owner(spark, path, AS_OF).collect()
    assert same_rows(got, want)[0]


@pytest.mark.parametrize("folder", FOLDERS)
def test_score_regressions(spark, folder):
    path = data_dir(folder)
    current = {r.uid: r for r in score_queries.quality_report(spark, path, AS_OF).collect()}
    previous = {r.uid: r for r in history_queries.latest_scores(spark, path).collect()}
    want = []
    for uid, cur in current.items():
        prev = previous.get(uid)
        if prev is None:
            continue
        for s in SCORE_COLUMNS:
            p, c = getattr(prev, s), getattr(cur, s)
            if p is not None and c is not None and c < p:
                want.append((uid, s, prev.run_date, p, c))
    got = score_queries.score_regressions(spark, path, AS_OF).collect()
    assert same_rows(got, want)[0]


@pytest.mark.parametrize("folder", FOLDERS)
def test_staleness_forecast_follows_its_rule(spark, folder):
    path = data_dir(folder)
    rows = sketch_queries.staleness_forecast(spark, path, AS_OF).collect()
    eligible = {r.uid for r in score_queries.quality_report(spark, path, AS_OF).collect()}
    assert eligible <= {r.uid for r in rows}
    for r in rows:
        assert r.next_run_date > AS_OF
        if r.updated_on is None:
            assert r.predicted_stale
        else:
            assert r.age_at_next_run == (r.next_run_date - r.updated_on).days
            # An update expected before today is overdue, not in time.
            in_time = r.expected_update is not None and AS_OF < r.expected_update <= r.next_run_date
            assert r.predicted_stale == (r.age_at_next_run > r.limit_days and not in_time)
            if r.update_gap_days is not None:
                assert r.expected_update == r.updated_on + dt.timedelta(days=r.update_gap_days)
        if r.past_stale_share is not None:
            assert 0.0 <= r.past_stale_share <= 1.0
