"""Vector groups against the cosines of all pairs."""

import numpy as np
import pytest

from catqual.llm import vectors
from catqual.llm.frames import read_table
from conftest import data_dir


def plain(rows, threshold=0.93):
    """{id: (links, smallest id reachable)} over all pairs."""
    def fine(v):
        return v is not None and len(v) and all(x is not None and np.isfinite(x) for x in v) and any(v)
    good = [(i, np.array(v, float), y) for i, v, y in rows if y is not None and fine(v)]
    near = {i: {j for j, w, z in good if j != i and z == y and len(w) == len(v)
                and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= threshold} for i, v, y in good}
    root = {i: i for i, _, _ in rows}
    changed = True
    while changed:
        changed = False
        for i, others in near.items():
            low = min([root[i], *(root[j] for j in others)])
            changed |= low < root[i]
            root[i] = low
    return {i: (len(near.get(i, ())), root[i]) for i in root}


def test_query_links_nothing_else(spark):
    table = read_table(spark, data_dir("odd"), "embeddings").select("vec_id", "embedding", "label").collect()
    got = vectors.vector_groups(spark, data_dir("odd")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == plain(table) and len(got) == len(table)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_recall_of_links_near_the_threshold(spark):
    """Vectors moved off 60 centres so far that many cosines lie just over 0.93."""
    random = np.random.default_rng(5)
    centres = random.normal(size=(60, 64))
    rows = [(i, [float(x) for x in centres[i % 60] + random.normal(size=64) * random.uniform(0, 0.3)], i % 2)
            for i in range(480)]
    want = plain(rows)
    got = vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert all(r.n_links <= want[r.vec_id][0] and r.component >= want[r.vec_id][1] for r in got)
    assert sum(r.n_links for r in got) >= 0.95 * sum(n for n, _ in want.values()) > 0


@pytest.mark.parametrize("block", [3, 1000])
def test_full_buckets_and_odd_rows(spark, block):
    """One bucket with every vector, cut into blocks or not, and rows that link with nothing."""
    random = np.random.default_rng(3)
    near = [(i, [1.0, float(random.normal(0, 0.2)), float(random.normal(0, 0.2))], 1) for i in range(20)]
    odd = [(30, None, 1), (31, [], 1), (32, [0.0, 0.0, 0.0], 1), (33, [1.0, None, 0.0], 1), (34, [1.0, 0.0, 0.0], None),
           (35, [float("nan"), 1.0, 0.0], 1), (36, [float("inf"), 1.0, 0.0], 1), (37, [1.0, 0.0], 1), (38, [2.0, 0.0, 0.0], 2),
           (39, [1.0, 0.0, 0.0], 2), (40, [1.0, 0.0, 0.0], 2)]
    table = spark.createDataFrame(near + odd, "vec_id long, embedding array<double>, label int")
    got = vectors.near_vectors(table, tables=3, planes=0, block=block).collect()
    assert {r.vec_id: (r.n_links, r.component) for r in got} == plain(near + odd)
    assert vectors.near_vectors(table.where("false")).count() == 0
