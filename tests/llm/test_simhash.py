"""Fingerprints and groups against plain Python over all pairs."""

import re

import pytest
import xxhash

from catqual.llm import simhash
from catqual.llm.components import _toward_larger, _toward_smaller, connected_components
from catqual.llm.frames import read_table
from conftest import data_dir
from corpus_rows import documents

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def fingerprint(text, size=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    if not words:
        return 0
    runs = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints, distance):
    """Smallest id reachable from each row, by spreading minima over all pairs."""
    least = [i for i, _ in prints]
    changed = True
    while changed:
        changed = False
        for x, (_, a) in enumerate(prints):
            for y, (_, b) in enumerate(prints):
                if least[y] < least[x] and (a ^ b).bit_count() <= distance:
                    least[x], changed = least[y], True
    return least


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_query_equals_all_pairs(spark, folder):
    rows = read_table(spark, data_dir(folder), "documents").select("doc_id", "text").collect()
    prints = [(i, fingerprint(t)) for i, t in rows]
    want = {(i, f"{fp:016x}", c) for (i, fp), c in zip(prints, groups(prints, 4))}
    got = simhash.document_groups(spark, data_dir(folder)).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(rows)


@pytest.mark.parametrize("distance", [0, 1, 4, 7])
def test_pairs_of_close_fingerprints(spark, distance):
    """Fingerprints made by flipping chosen bits, across and inside segments."""
    base = 0x0123456789ABCDEF
    flips = [0, 1, 3, 1 << 63, (1 << 63) | 1, 0b1111, 0b11111, (1 << 20) | (1 << 21) | (1 << 42) | (1 << 43),
             (1 << 5) | (1 << 25) | (1 << 45) | (1 << 60) | (1 << 61), 0x7F, 0xFF]
    values = [v - (1 << 64) if v >> 63 else v for v in (base ^ f for f in flips)]
    got = simhash.near_pairs(spark.createDataFrame([(v,) for v in values + values[:2]], "fp long"), distance)
    want = sorted((a, b) for a in values for b in values
                  if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= distance)
    assert sorted(map(tuple, got.collect())) == want


def test_keys_of_three_segments_find_the_same_pairs(spark):
    values = [0x0123456789ABCDEF ^ flip for flip in (0, 1, 0b1111, 0b11111, 1 << 40 | 1 << 50, 0x1111 << 30)]
    prints = spark.createDataFrame([(v,) for v in values], "fp long")
    assert sorted(simhash.near_pairs(prints, 4, 3).collect()) == sorted(simhash.near_pairs(prints, 4).collect())


def test_links_and_classes_are_not_gathered_on_the_driver(spark):
    """Small tables, which Spark would broadcast if it were free to choose."""
    groups = simhash.near_duplicates(documents(spark, [(5, "a b c d e"), (3, "A b c d e"), (9, "x y")]))
    pairs = simhash.near_pairs(spark.createDataFrame([(1,), (3,)], "fp long"))
    links = connected_components(pairs)
    for found in (groups, pairs, _toward_smaller(_toward_larger(links.toDF("u", "v")))):
        found.collect()
        assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()


def test_odd_rows(spark):
    rows = [(5, "a b c d e"), (3, "A b  c d e"), (3, "A b  c d e"), (None, "a b c d e"), (7, None), (6, ""),
            (8, " \n"), (9, "x"), (10, "word " * 60_000)]
    got = sorted((str(r.id), r.component) for r in simhash.near_duplicates(documents(spark, rows)).collect())
    assert got == sorted([("5", 3), ("3", 3), ("3", 3), ("None", 3), ("7", 6), ("6", 6), ("8", 6), ("9", 9),
                          ("10", 10)])
    assert simhash.near_duplicates(documents(spark, [])).count() == 0


def test_one_document_of_each_group_stays(spark):
    kept = simhash.first_of_each_group(documents(spark, [(5, "a b c d e"), (3, "A b c d e"), (9, "x y")]))
    assert sorted(r.doc_id for r in kept.collect()) == [3, 9]
