"""Mined negatives against all inner products."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from catqual.llm import negatives
from catqual.llm.frames import read_table
from conftest import data_dir


def plain(rows, asks):
    """Every result row, from rows of (id, vector, label)."""
    rows = [(i, [int(np.floor(256 * float(c))) for c in v], y) for i, v, y in rows
            if i is not None and y is not None and v is not None and all(c is not None and np.isfinite(c) for c in v)]
    out = []
    for i, v, y in rows:
        if not asks(i):
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, z) for j, w, z in rows if len(w) == len(v))
        near = [(j, -s) for s, j, z in scored if z == y and j != i][:5]
        for j, score in near:
            far = [(k, -s) for s, k, z in scored if z != y and 30 * score <= 100 * -s <= 90 * score][:10]
            out += [(i, j, n + 1, k, score, s) for n, (k, s) in enumerate(far)]
    return sorted(out)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_query(spark, name):
    table = read_table(spark, data_dir(name), "embeddings").select("vec_id", "embedding", "label").collect()
    table = [(i, v, None if y is None else (y + 1) % 10 if i % 7 == 0 else y) for i, v, y in table]
    got = sorted(tuple(r) for r in negatives.mined_negatives(spark, data_dir(name)).collect())
    assert got == plain(table, lambda i: i % 100 == 0) and got


@pytest.mark.parametrize("scale", [1.0, 1e4])
def test_blocks_ties_and_odd_rows(spark, scale):
    """Several blocks of anchors, many equal scores, and rows that take no part; with great numbers
    the products no longer fit a double exactly."""
    random = np.random.default_rng(2)
    nan = float("nan")
    # A third of the rows share one label, and vectors repeat.
    rows = [(i, [scale * float(x) for x in random.integers(-1, 3, size=6)], 0 if i % 3 == 0 else i % 5) for i in range(300)]
    rows += [(400, None, 1), (401, [], 1), (402, [1.0, None] * 3, 1), (403, [nan] * 6, 1), (404, [1.0] * 6, None),
             (405, [1.0, 2.0], 1), (410, [1.0, 2.5], 1), (411, [2.0, 1.0], 2), (None, [1.0] * 6, 2)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, vector string")
    got = negatives.hard_negatives(table.repartition(5), F.col("vec_id") % 5 == 0, block=20)
    assert sorted(tuple(r) for r in got.collect()) == plain(rows, lambda i: i % 5 == 0)
    assert negatives.hard_negatives(table.where("false"), F.lit(True)).count() == 0
    assert negatives.hard_negatives(table, F.lit(None).cast("boolean")).count() == 0


def test_rows_read_in_part():
    """The bounds drop rows early, and never one whose score is in a range."""
    random = np.random.default_rng(4)
    columns = random.integers(-9, 9, size=(32, 500)).astype(float)
    anchor = random.integers(-9, 9, size=32).astype(float) ** 3
    every = anchor @ columns
    low, high = np.sort(every)[[-3, 100]], np.sort(every)[[-1, 120]]
    rows, score = negatives.scores_within(anchor, columns, low, high, columns.min(1), columns.max(1), np.arange(500))
    want = np.flatnonzero(((every[:, None] >= low) & (every[:, None] <= high)).any(1))
    assert rows.tolist() == want.tolist() and score.tolist() == every[want].tolist()
