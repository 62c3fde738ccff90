"""Near-duplicate embeddings: random hyperplanes find them, exact cosines confirm them.

Vectors on the same side of a table's random planes share a bucket. Nearly parallel
vectors meet in at least one of several tables with high probability.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catqual.llm.components import connected_components
from catqual.llm.frames import read_table, stored

_LINKED = "id long, links long, root long"
_GROUP = ["bucket", "p", "q"]


def _sides(vectors: np.ndarray, tables: int, planes: int) -> np.ndarray:
    """Each vector's bucket in each table; the planes depend on the number of components only."""
    normal = np.random.default_rng([11, vectors.shape[1]]).normal(size=(vectors.shape[1], tables * planes))
    bits = (vectors @ normal > 0).reshape(len(vectors), tables, planes)
    return bits @ (1 << np.arange(planes))


def near_vectors(rows: DataFrame, threshold: float = 0.93, tables: int = 20, planes: int = 16,
                 block: int = 1000, vec_id: str = "vec_id", vector: str = "embedding",
                 within: str = "label") -> DataFrame:
    """Link vectors with equal ``within`` and as many components whose cosine is at least
    ``threshold``, and group what links connect.

    Returns one row per input row: its id, ``n_links`` (other rows linked directly) and
    ``component`` (the smallest id reachable, its own included). Rows with a null in
    ``within``, and vectors that are null, empty, all zero or hold a null or a number that
    is not finite, link with nothing.

    Equal vectors are compared once for all of their rows. A bucket with more than about
    ``block`` different vectors is cut into blocks, and each pair of blocks is a group of its
    own, so no task holds a whole bucket however full it is. A pair counts in the first
    table that brings it together.
    """
    # Infinities and NaN differ from themselves less themselves.
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.col(within).isNotNull() & finite & F.exists(vector, lambda x: x != 0)
    rows = rows.select(F.col(vec_id).alias("id"), F.col(within).alias("within"), F.col(vector).alias("vector"),
                       F.coalesce(usable, F.lit(False)).alias("usable"))
    unique = rows.where("usable AND id IS NOT NULL").groupBy("within", "vector") \
        .agg(F.min("id").alias("first"), F.count("*").alias("copies"))

    def sign(batches):
        for batch in batches:
            pdf = batch.to_pandas()
            sides = np.zeros((len(pdf), tables), np.int64)
            for _, at in pdf.groupby(pdf["vector"].map(len)).indices.items():
                sides[at] = _sides(np.stack(pdf["vector"].iloc[at].to_list()).astype(float), tables, planes)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(sides), pa.list_(pa.int64()))],
                                             [*batch.schema.names, "sides"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in unique.schema)
    unique = stored(unique.mapInArrow(sign, f"{kinds}, sides array<long>"), "vectors")

    key = ["within", "dim", "table", "side"]
    places = unique.select("first", "within", F.size("vector").alias("dim"), F.posexplode("sides").alias("table", "side"))
    full = places.groupBy(key).count().where("count > 1").withColumn("blocks", F.ceil(F.col("count") / block))
    # Stored, as a bucket's number must stay the same if a task runs again.
    full = stored(full.withColumn("bucket", F.monotonically_increasing_id()), "buckets")
    # A row meets the other rows of its own block and those of every other block.
    mine = F.pmod(F.xxhash64("first"), "blocks")
    pairs = places.join(full, key).withColumn("mine", mine) \
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))) \
        .select("first", "bucket", "table", F.least("mine", "other").alias("p"), F.greatest("mine", "other").alias("q"), "mine")
    groups = pairs.join(unique.select("first", "vector", "sides", "copies"), "first") \
        .repartition(*_GROUP).sortWithinPartitions(*_GROUP)
    linked = stored(groups.mapInArrow(_compare(threshold), _LINKED), "linked")

    roots = connected_components(linked, "id", "root")
    direct = linked.groupBy("id").agg(F.sum("links").alias("links"))
    classes = unique.join(direct, F.col("first") == F.col("id"), "left").drop("id") \
        .join(roots, F.col("first") == F.col("node"), "left") \
        .select("within", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "first").alias("component"))
    found = rows.where("usable AND id IS NOT NULL").join(classes, ["within", "vector"]).select("id", "n_links", "component")
    alone = rows.where("NOT usable OR id IS NULL").select("id", F.lit(0).cast("long").alias("n_links"),
                                                          F.col("id").alias("component"))
    return found.union(alone).withColumnRenamed("id", vec_id)


def _compare(threshold: float):
    """Within each group, count each vector's links, and name the smallest id that links of the
    group connect it with. Groups arrive in order, thousands of small ones in a batch."""
    def compare(batches):
        held = []
        for batch in batches:
            rows = pa.Table.from_batches([*held, batch])
            at = _starts(rows)
            # The last group may go on in the next batch.
            held = rows.slice(at[-2]).to_batches()
            yield _linked(rows, at[:-1], threshold)
        if held:
            rows = pa.Table.from_batches(held)
            yield _linked(rows, _starts(rows), threshold)
    return compare


def _starts(rows: pa.Table) -> np.ndarray:
    """Where each group begins, and the end of the last."""
    keys = np.column_stack([rows[c].to_numpy() for c in _GROUP])
    return np.flatnonzero(np.concatenate(([True], (keys[1:] != keys[:-1]).any(1), [True])))


def _lists(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The items of all lists end to end, and where each list starts."""
    lengths = np.concatenate([chunk.value_lengths().to_numpy(zero_copy_only=False) for chunk in column.chunks])
    items = np.concatenate([chunk.flatten().to_numpy(zero_copy_only=False) for chunk in column.chunks])
    return items, np.concatenate(([0], np.cumsum(lengths)))


def _linked(rows: pa.Table, at: np.ndarray, threshold: float) -> pa.RecordBatch:
    (items, item), (sides, _) = _lists(rows["vector"]), _lists(rows["sides"])
    sides = sides.reshape(rows.num_rows, -1)
    ids, table, p, q, mine, copies = (rows[c].to_numpy() for c in ("first", "table", "p", "q", "mine", "copies"))
    out = [np.empty((3, 0), np.int64)]
    for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
        x = items[item[a]:item[b]].reshape(b - a, -1).astype(float)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        near = x @ x.T >= threshold
        if p[a] != q[a]:
            near &= mine[a:b, None] != mine[a:b]
        np.fill_diagonal(near, False)
        if not near.any():
            continue
        for earlier in range(table[a]):
            near &= sides[a:b, None, earlier] != sides[a:b, earlier]
        root, before = ids[a:b], None
        while not np.array_equal(root, before):
            before = root
            root = np.minimum(root, np.where(near, root, np.iinfo(np.int64).max).min(1))
        some = near.any(1)
        out.append(np.stack((ids[a:b][some], (near @ copies[a:b])[some], root[some])))
    return pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(out, 1)], ["id", "links", "root"])


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector: its direct near-duplicates, the smallest id of its group, and whether it
    is the one to keep."""
    groups = near_vectors(read_table(spark, folder, "embeddings"))
    return groups.select("vec_id", "n_links", F.col("component").alias("component_id"),
                         (F.col("vec_id") == F.col("component")).alias("kept"))
