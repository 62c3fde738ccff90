"""SimHash near-duplicates: texts whose 64-bit fingerprints differ in few bits.

To find fingerprints within ``distance`` bits, each is cut into distance + 2 segments.
Two such fingerprints agree on two whole segments at least, so every two segments together
are an index key; an equality join on the keys finds the candidates and its condition
checks the whole distance. Where there are very many fingerprints, one more segment is cut
and the keys are three segments long, so that they stay selective.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catqual.llm.components import connected_components
from catqual.llm.frames import id_order, read_table, stored, texts, without_ids

BITS = 64
# From here on, keys of two segments would find too many candidates.
_MANY = 10_000_000


def fingerprint(text: bytes, shingle: int) -> int:
    """Majority of each bit over the XXH64 hashes of all runs of ``shingle`` words."""
    words = text.lower().split()
    if not words:
        return 0
    normal, hashed = b" ".join(words), xxhash.xxh64_intdigest
    if len(words) <= shingle:
        return hashed(normal, 42)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = len(words) - shingle + 1
    hashes = np.fromiter((hashed(normal[a:b], 42) for a, b in
                          zip(starts[:n].tolist(), ends[shingle - 1:].tolist())), np.uint64, n)
    ones = np.zeros(BITS, np.int64)
    for part in np.array_split(hashes.view(np.uint8).reshape(-1, 8), n // 100_000 + 1):
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 4, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """(id, fp) of every row; a null, empty or blank text has fingerprint 0."""
    def make(batches):
        for batch in batches:
            values = np.array([fingerprint(t, shingle) for t in texts(batch.column("text"))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(values.view(np.int64))],
                                             ["id", "fp"])
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(make, f"id {rows.schema['id'].dataType.simpleString()}, fp long")


def near_pairs(prints: DataFrame, distance: int = 4, agreeing: int = 2) -> DataFrame:
    """Pairs (a, b), a < b, of distinct fingerprints ``fp`` that differ in at most
    ``distance`` bits, each once. A key is made of ``agreeing`` segments."""
    cuts = np.linspace(0, BITS, distance + agreeing + 1).astype(int).tolist()
    segments = range(distance + agreeing)

    def mask(*chosen: int) -> Column:
        bits = sum(1 << i for s in chosen for i in range(cuts[s], cuts[s + 1]))
        return F.lit(bits - (1 << BITS) if bits >> 63 else bits)

    kinds = list(combinations(segments, agreeing))
    keys = F.array(*(F.struct(F.lit(n).alias("kind"), F.col("fp").bitwiseAND(mask(*kind)).alias("rest"))
                     for n, kind in enumerate(kinds)))
    index = prints.select("fp").distinct().select("fp", F.explode(keys).alias("key"))
    index = index.select("fp", "key.kind", "key.rest")
    left, right = index.withColumnRenamed("fp", "a"), index.withColumnRenamed("fp", "b")
    differ = F.col("a").bitwiseXOR(F.col("b"))

    # Pairs often share several keys. Only that of the first segments they agree on counts.
    def first(kind: tuple[int, ...]) -> Column:
        skipped = [s for s in range(kind[-1]) if s not in kind]
        return reduce(Column.__and__, (differ.bitwiseAND(mask(s)) != 0 for s in skipped), F.lit(True))

    matched = (left["kind"] == right["kind"]) & (left["rest"] == right["rest"]) & (F.col("a") < F.col("b")) \
        & (F.bit_count(differ) <= distance) \
        & reduce(Column.__or__, ((left["kind"] == n) & first(kind) for n, kind in enumerate(kinds)))
    return left.join(right.hint("merge"), matched).select("a", "b")


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Group texts whose fingerprints are linked by steps of at most ``distance`` bits.

    Returns one row per input row: ``id``, ``fp`` and ``component``, the smallest id
    of its group. Texts without words share fingerprint 0 and link like any other. Rows
    without an id take part; a group of only such rows has a null component. All joins are
    merge joins: a broadcast would gather links or classes on the driver.
    """
    prints = stored(fingerprints(docs, shingle, doc_id, text), "fingerprints")
    roots = connected_components(near_pairs(prints, distance, 2 if prints.count() < _MANY else 3))
    classes = prints.groupBy("fp").agg(F.min("id").alias("first"))
    classes = stored(classes.join(roots.hint("merge"), F.col("fp") == F.col("node"), "left")
                     .select("fp", "first", F.coalesce("component", "fp").alias("root")), "classes")
    groups = classes.groupBy("root").agg(F.min("first").alias("component"))
    named = classes.join(groups.hint("merge"), "root").select("fp", "component")
    return prints.join(named.hint("merge"), "fp") \
        .select("id", "fp", "component")


def first_of_each_group(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """The documents without near-duplicates of one with a smaller ``doc_id``."""
    groups = near_duplicates(docs, shingle, distance)
    dropped = groups.where(id_order("id") != id_order("component")).select(F.col("id").alias("doc_id"))
    return without_ids(docs, dropped)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its fingerprint and the smallest doc_id among its near-duplicates."""
    groups = near_duplicates(read_table(spark, folder, "documents"))
    return groups.select(F.col("id").alias("doc_id"),
                         F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
                         F.col("component").alias("component_id"))
