"""Writing jobs: staged swaps, dated partitions, merges, exports, batches, fetches."""

import csv
import datetime as dt
import io
import os
import sys

import pytest
from pyspark.sql import functions as F

import brute_force as bf
from conftest import data_dir
from catqual.plans import  score_queries
from catqual.sources import fetch, storage

AS_OF = dt.date(2022, 11, 15)


def test_swap_cut_short_is_recovered(spark, scratch):
    path = os.path.join(scratch, "table")
    storage.write_replace(spark.range(5), path)
    # Between its two renames a swap leaves the previous version beside the path only.
    storage.rename(spark, path, path + ".previous-test")
    assert not storage.exists(spark, path)
    storage.recover(spark, path)
    assert spark.read.parquet(path).count() == 5


def test_csv_is_one_file_with_one_header(spark, scratch):
    """Rows of several tasks, with every kind of text that needs care, over an older folder."""
    target = os.path.join(scratch, "out.csv")
    spark.range(3).write.csv(target)
    # Made-up texts with separators, quotes and line breaks.
    rows = [(i, t, i / 4) for i, t in enumerate(['a;b', 'say "x"', "two\nlines", " é ", None] * 20)]
    table = spark.createDataFrame(rows, "id int, text string, number double").repartition(7)
    for _ in range(2):
        storage.write_csv_file(table, target)
    with open(target, encoding="utf-8", newline="") as file:
        text = file.read()
    assert text.startswith("id;text;number\n") and text.count("id;text;number") == 1 and text.endswith("\n")
    back = list(csv.reader(io.StringIO(text), delimiter=";"))[1:]
    assert sorted(back) == sorted([str(i), t or "", f"{n:g}".replace(".", ",")] for i, t, n in rows)
    storage.write_csv_file(table.limit(0), target)
    with open(target, encoding="utf-8") as file:
        assert file.read() == "id;text;number\n"


def batch_files(path):
    """The files of every finished batch under a report, with their time of writing."""
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns
            for d, _, names in os.walk(path) for f in names if "batch=" in d}


class FlakyFolder:
    """Answers 503 to the first request of each page, then serves the folder's file."""

    def __init__(self, root, marks):
        self.root, self.marks = root, marks

    def __call__(self, uid, offset, limit):
        mark = os.path.join(self.marks, f"{uid}-{offset}")
        if not os.path.exists(mark):
            open(mark, "w").close()
            return 503, '{"error": "busy"}', None
        page = os.path.join(self.root, f"{uid}-{offset}")
        if not os.path.exists(page):
            return 404, '{"error": "not found"}', None
        with open(page, encoding="utf-8") as file:
            return 200, file.read(), None


def test_legacy_report_names_and_types(spark):
    from catqual.operators import scores
    folder = data_dir("sf0.01")
    legacy = score_queries.legacy_report(spark, folder, AS_OF)
    assert legacy.columns[0] == "Temporal" and legacy.columns[-1] == "Unicidad"
    assert dict(legacy.dtypes)["Registros"] == "string"
    rows = {r.Temporal: r for r in legacy.collect()}
    ours = {r.uid: r for r in score_queries.quality_report(spark, folder, AS_OF).collect()}
    assert set(rows) == set(ours)
    for uid, r in ours.items():
        assert rows[uid].Registros == str(r.declared_rows)
        assert rows[uid].Unicidad == r.uniqueness
    both = scores.combine(legacy, legacy)
    assert both.count() == 2 * len(rows)


def test_a_few_requests_move_no_other_pages(spark, scratch):
    """Pages made up for the test: asking for two of them shuffles no body, and a page past the
    last one is empty, a missing one 404."""
    path = os.path.join(scratch, "pages")
    spark.range(3000).selectExpr("concat('u', id % 3) AS uid", "id div 3 * 1000 AS page_offset",
                                 "concat('[{\"a\": \"', sha2(cast(id AS string), 512), '\"}]') AS body").write.parquet(path)
    asked = storage.stored(spark.createDataFrame(
        [("u0", 1000, 1000, 1), ("u1", 999000, 1000, 1), ("u2", 1000000, 1000, 1), ("u2", 5, 1000, 1), ("x", 0, 1000, 1)],
        "uid string, page_offset long, page_limit int, first_attempt int").coalesce(1), "asked")
    small = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(small)
    spark.conf.set(small, "20000")
    try:
        got = fetch.LandedPages(spark.read.parquet(path)).fetch(asked, "run")
        rows = {(r.uid, r.page_offset): (r.http_status, r.body) for r in got.collect()}
        plan = got._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(small, before)
    assert len(rows) == 5 and rows["u0", 1000][0] == 200 and rows["u1", 999000][1].startswith("[{")
    assert rows["u2", 1000000] == (200, "[]") and rows["u2", 5] == rows["x", 0] == (404, None)
    final = plan.split("Initial Plan")[0]
    joined = [line for line in final.splitlines() if "SortMergeJoin" in line and "Inner" in line]
    assert "BroadcastHashJoin [uid" in final and not joined


def test_tasks_read_little_of_a_stored_table(spark, monkeypatch):
    monkeypatch.setattr(storage, "TASK_BYTES", 1 << 16)
    most = spark.conf.get("spark.sql.files.maxPartitionBytes")
    rows = storage.stored(spark.range(0, 20000, 1, 1).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text")), "rows")
    tasks = storage.stored(rows.select(F.spark_partition_id().alias("task")), "tasks")
    assert tasks.count() == 20000 and tasks.groupBy("task").count().agg(F.max("count")).first()[0] < 5000
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == most
