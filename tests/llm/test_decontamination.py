"""Benchmark passages against a plain search for every window of words."""

import hashlib
import re

import pytest

from catqual.llm import decontamination
from catqual.llm.frames import read_table
from conftest import data_dir
from corpus_rows import documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def plain(docs, items, size=13):
    """{doc_id: (n_words, n_hit, found item ids)} by comparing tuples of words."""
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - size + 1) if w else 0):
            windows.setdefault(tuple(w[i:i + size]), set()).add(item)
    sizes, out = {len(w) for w in windows}, []
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for n in sizes:
            for i in range(len(w) - n + 1):
                if (items_here := windows.get(tuple(w[i:i + n]))):
                    hit.update(range(i, i + n))
                    found |= items_here
        out.append((doc, len(w), len(hit), sorted(str(x) for x in found if x is not None)))
    return out


def key(rows):
    return sorted(rows, key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_query_equals_plain_search(spark, folder):
    path = data_dir(folder)
    docs = read_table(spark, path, "documents").select("doc_id", "text").collect()
    items = read_table(spark, path, "benchmark").select("item_id", "text").collect()
    got = decontamination.contamination(spark, path).drop("spans").collect()
    want = [(d, n, h, len(f), hashlib.sha256(",".join(f).encode()).hexdigest(), h > 0 and 20 * h >= n)
            for d, n, h, f in plain(docs, items)]
    assert key(map(tuple, got)) == key(want)
    assert any(r.contaminated for r in got)


ITEMS = [(1, "One two three four"), (2, "three, FOUR five"), (2, "Ünder ünder"), (None, "six seven"),
         (3, None), (4, "!?"), (5, "")]
TEXTS = ["one two three four five six seven", "One... TWO\nthree four!", None, "", "?!", "three four",
         "ünder ünder ünder", "Ünder  ünder", "ones two three four", "x " * 50_000 + "six seven",
         "one two three four", "one two three four"]


@pytest.mark.parametrize("block", [1, 2_000_000])
def test_odd_rows(spark, block):
    """Nulls, empty texts, overlapping windows, repeated rows; one block of windows or many."""
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    got = decontamination.find_items(documents(spark, TEXTS), items, window=4, block_chars=block)
    got_rows = [(r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got.collect()]
    assert key(got_rows) == key(plain(list(enumerate(TEXTS)), ITEMS, 4))


def test_spans_are_character_positions(spark):
    items = spark.createDataFrame([(1, "äb cd")], "item_id long, text string")
    text = "ü ÄB, no. äb -- CD! äb cd"
    spans = decontamination.find_items(documents(spark, [text]), items).first().spans
    assert [text[s.first:s.last] for s in spans] == ["äb -- CD! äb cd"]


def test_no_rows(spark):
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.find_items(documents(spark, []), items).count() == 0
    assert decontamination.find_items(documents(spark, ["a b"]), items).first().n_hit == 0
