"""Hard-negative mining: for an anchor and each of its positives, the most alike rows of other
labels whose likeness to the anchor lies in a given range of the positive's.

The search is exact. Vectors are read dimension by dimension, those first in which the anchor
is greatest. What the dimensions still unread can add at least and at most bounds every row's
score, and rows that can't reach the best ones found so far are not read further.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catqual.llm.frames import read_table, stored

_STEPS = 1 << 26
_LEAST, _NO_ID = np.iinfo(np.int64).min, np.iinfo(np.int64).max
_FOUND = "anchor long, span int, id long, score long"


def scores_within(anchor: np.ndarray, columns: np.ndarray, low: np.ndarray, high: np.ndarray,
                  bottom: np.ndarray, top: np.ndarray, rows: np.ndarray, step: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """The rows whose inner product with ``anchor`` lies in any of the ranges ``low`` to ``high``,
    and their products.

    ``columns`` has one line a dimension, ``bottom`` and ``top`` are its least and greatest
    numbers, and ``rows`` names the columns to look at.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = np.sort(np.stack((anchor * bottom, anchor * top)), axis=0)[:, order]
    rest = np.column_stack((np.cumsum(ends[:, ::-1], axis=1)[:, ::-1], np.zeros(2, ends.dtype)))
    score = np.zeros(len(rows), columns.dtype)
    for at in range(0, len(order), step):
        here = order[at:at + step]
        part = columns[here] if len(rows) == columns.shape[1] else columns[here[:, None], rows]
        score = score + anchor[here] @ part
        least, most = rest[:, min(at + step, len(order))]
        alive = np.zeros(len(rows), bool)
        for a, b in zip(low, high):
            alive |= (score + most >= a) & (score + least <= b)
        if not alive.all():
            rows, score = rows[alive], score[alive]
        if not len(rows):
            break
    return rows, score


def _search(anchors: dict, best: int, same: bool, part: int = 4096):
    """Each task keeps, for every anchor and range of scores, the ``best`` rows it has read."""
    def search(batches):
        low, high = anchors["low"], anchors["high"]
        scores = np.full((*low.shape, best), _LEAST)
        ids = np.full((*low.shape, best), _NO_ID)
        for batch in batches:
            values = batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(float)
            sizes = batch.column("vector").value_lengths().to_numpy(zero_copy_only=False)
            starts = np.cumsum(sizes) - sizes
            for size in np.unique(sizes).tolist():
                queries = np.flatnonzero(anchors["size"] == size)
                members = np.flatnonzero(sizes == size) if len(queries) else []
                for first in range(0, len(members), part):
                    some = members[first:first + part]
                    _improve(anchors, queries, same, quantised(values[starts[some][:, None] + np.arange(size)]),
                             batch.column("id").to_numpy()[some], batch.column("label").to_numpy()[some], scores, ids)
        anchor, span, place = np.nonzero(ids != _NO_ID)
        yield pa.RecordBatch.from_arrays([pa.array(anchors["anchor"][anchor]), pa.array(span, pa.int32()), pa.array(ids[anchor, span, place]),
                                          pa.array(scores[anchor, span, place])], ["anchor", "span", "id", "score"])
    return search


def _improve(anchors, queries, same, vectors, id_, label, scores, ids):
    """Put the rows given into the lists of best rows."""
    columns = np.ascontiguousarray(vectors.T)
    # Whole numbers below 2^53 are exact as doubles, which multiply faster.
    exact = float(np.abs(columns).max(initial=0)) * float(anchors["greatest"]) * len(columns) < 2 ** 53
    columns = columns.astype(float) if exact else columns
    bottom, top = columns.min(1), columns.max(1)
    members = {x: np.flatnonzero((label == x) == same) for x in np.unique(anchors["label"][queries]).tolist()}
    for q in queries.tolist():
        low, high = np.maximum(anchors["low"][q], scores[q, :, -1]), anchors["high"][q]
        vector, some = anchors["vector"][q].astype(columns.dtype), low <= high
        rows, score = scores_within(vector, columns, low[some], high[some], bottom, top, members[int(anchors["label"][q])])
        if same:
            other = id_[rows] != anchors["id"][q]
            rows, score = rows[other], score[other]
        score = score.astype(np.int64)
        for span, (a, b) in enumerate(zip(low.tolist(), high.tolist())):
            inside = (score >= a) & (score <= b)
            if inside.any():
                every = np.append(scores[q, span], score[inside])
                names = np.append(ids[q, span], id_[rows[inside]])
                kept = np.lexsort((names, ~every))[:scores.shape[2]]
                scores[q, span], ids[q, span] = every[kept], names[kept]


def quantised(vectors: np.ndarray, steps: int = 256) -> np.ndarray:
    """Numbers as whole steps of 1/256, rounded down; more than 2^26 steps count as 2^26."""
    return np.clip(np.floor(vectors * steps), -_STEPS, _STEPS).astype(np.int64)


def _best(found: DataFrame, best: int) -> DataFrame:
    """The ``best`` rows of each anchor and range over all tasks, ranked from 1."""
    order = Window.partitionBy("anchor", "span").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def hard_negatives(rows: DataFrame, is_anchor, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
                   positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90,
                   block: int = 8192) -> DataFrame:
    """Mine negatives for the rows where the Column ``is_anchor`` holds.

    An anchor's positives are the ``positives`` other rows of its label with the greatest score, the
    inner product of the vectors in steps of 1/256. For each positive, the ``negatives`` best rows of
    other labels are returned whose score is between ``least`` and ``most`` percent of the
    positive's. Ties go to the smaller id. Where the positive's score is below zero, that range is
    empty. Returns (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Rows take no part if their id, label or vector is null, or the vector holds a null or a
    number that is not finite. Only vectors of equal length are compared. Each repeated row
    stands for itself, but is not a positive of its own copies.

    Anchors are sent to all tasks in blocks of about ``block``, so their size is bounded; each
    block reads the table twice, and no vector is shuffled.
    """
    spark = rows.sparkSession
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) != float("inf")))
    rows = rows.where(F.col(vec_id).isNotNull() & F.col(label).isNotNull() & finite) \
        .select(F.col(vec_id).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                F.col(vector).cast("array<double>").alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("asks"))
    # Stored, as an anchor's number must stay the same if a task runs again.
    asking = stored(rows.where("asks").drop("asks").withColumn("anchor", F.monotonically_increasing_id()), "anchors")
    rows = rows.drop("asks")
    blocks = -(-asking.count() // block)
    out = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                    "positive_score long, negative_score long")
    for number in range(blocks):
        anchors = _block(asking.where(F.pmod(F.xxhash64("anchor"), F.lit(blocks)) == number))
        if anchors is None:
            continue
        found = rows.mapInArrow(_search(anchors, positives, True), _FOUND)
        near = _best(found, positives).select("anchor", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"),
                                              (F.col("rank") - 1).alias("span"))
        near = stored(near, "positives")
        found = rows.mapInArrow(_search(_ranges(anchors, near, positives, least, most), negatives, False), _FOUND)
        names = asking.select("anchor", F.col("id").alias("anchor_id"))
        mined = _best(found, negatives).join(near, ["anchor", "span"]).join(names, "anchor") \
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score"))
        out = out.union(stored(mined, "negatives"))
    return out


def _block(asking: DataFrame) -> dict | None:
    """One block of anchors as arrays, with one range of scores that holds them all."""
    found = asking.toArrow()
    if not found.num_rows:
        return None
    vectors = [quantised(np.array(v)) for v in found["vector"].to_pylist()]
    return {"anchor": found["anchor"].to_numpy(), "id": found["id"].to_numpy(), "label": found["label"].to_numpy(),
            "vector": vectors, "size": np.array([len(v) for v in vectors]),
            "greatest": max(np.abs(v).max(initial=0) for v in vectors),
            "low": np.full((len(vectors), 1), _LEAST), "high": np.full((len(vectors), 1), _NO_ID)}


def _ranges(anchors: dict, near: DataFrame, positives: int, least: int, most: int) -> dict:
    """The anchors with the range of scores that each of their positives allows its negatives."""
    found = near.toArrow()
    order = np.argsort(anchors["anchor"])
    row = order[np.searchsorted(anchors["anchor"], found["anchor"].to_numpy(), sorter=order)]
    span, score = found["span"].to_numpy(), found["positive_score"].to_numpy()
    low, high = np.full((2, len(order), positives), 0)
    low[...] = 1  # a range that holds nothing, where an anchor has fewer positives
    low[row, span], high[row, span] = -(-least * score // 100), most * score // 100
    return anchors | {"low": low, "high": high}


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth embedding. The label of every seventh is taken to be the
    next one, as if a tenth or so of the labels were wrong."""
    rows = read_table(spark, folder, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(rows.select("vec_id", "embedding", label.alias("label")), F.col("vec_id") % 100 == 0)
