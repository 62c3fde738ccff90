"""Cut stretches against a dictionary of all strings."""

import hashlib
import random
from collections import Counter

import pytest

from catqual.llm import substrings
from catqual.llm.frames import read_table
from conftest import data_dir
from corpus_rows import documents


def plain(rows, length):
    """(id, bytes, cut bytes, cuts, digest of the rest) from the smallest id of every string."""
    raw = [(i, (t or "").encode()) for i, t in rows]
    least = {}
    for i, t in raw:
        for k in range(len(t) - length + 1):
            s = t[k:k + length]
            least[s] = min(i, least.get(s, i))
    out = []
    for i, t in raw:
        cut = bytearray(len(t))
        for k in range(len(t) - length + 1):
            if least[t[k:k + length]] < i:
                cut[k:k + length] = b"\1" * length
        kept = bytes(b for b, c in zip(t, cut) if not c)
        out.append((i, len(t), sum(cut), len([x for x in cut.split(b"\0") if x]), hashlib.sha256(kept).hexdigest()))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_query_equals_dictionary_of_strings(spark, folder):
    rows = read_table(spark, data_dir(folder), "documents").select("doc_id", "text").collect()
    got = substrings.document_repeats(spark, data_dir(folder)).collect()
    assert sorted(map(tuple, got)) == sorted(plain(rows, 50))
    assert any(r.n_removed for r in got)


@pytest.mark.parametrize("length,buckets", [(16, 1), (20, 2), (50, 3)])
def test_made_texts(spark, length, buckets):
    """Runs of one pattern, repeats at the edges, repeats within a text, texts just too short."""
    words = [f"w{i * i % 97}é" for i in range(400)]
    base = " ".join(words)
    rows = [(9, base), (4, base[100:700]), (5, "x" * 300), (2, "x" * 120 + "y"), (7, "ab" * 200), (3, "ba" * 31),
            (8, base[:length]), (1, base[-length:]), (6, base[: length - 1]), (10, base + base), (11, ""),
            (12, None), (13, "z" * 5000), (14, "z" * length), (15, base[50:90] + "!" + base[90:400])]
    cut = substrings.without_repeats(documents(spark, rows), length, buckets)
    got = [(r.doc_id, len(r.kept) + sum(s.last - s.first for s in r.removed), sum(s.last - s.first for s in r.removed),
            len(r.removed), hashlib.sha256(r.kept).hexdigest()) for r in cut.collect()]
    assert sorted(got) == sorted(plain(rows, length))


def test_rows_without_id_and_no_rows(spark):
    text = "some words that are long enough to count as a repeated string of fifty bytes"
    got = substrings.without_repeats(documents(spark, [(None, text), (3, text), (3, text), (4, text)])).collect()
    assert sorted((str(r.doc_id), len(r.kept)) for r in got) == \
        [("3", len(text)), ("3", len(text)), ("4", 0), ("None", len(text))]
    assert substrings.without_repeats(documents(spark, [])).count() == 0


def test_kept_characters_stay_whole(spark):
    """The repeat begins in the middle of a two-byte character."""
    tail = "ein gemeinsamer Satz, der in beiden Texten genau gleich steht"
    rows = [(1, "ä" + tail), (2, "Ĥ" + tail), (3, "x" * 9), (4, None)]
    assert "ä".encode()[-1:] == "Ĥ".encode()[-1:]
    cut = substrings.without_repeats(documents(spark, rows), carried=("lang", "source"), characters=True)
    got = {r.doc_id: (bytes(r.kept).decode(), r.carried.lang) for r in cut.collect()}
    assert got == {1: ("ä" + tail, "en"), 2: ("Ĥ", "en"), 3: ("x" * 9, "en"), 4: ("", "en")}


def test_frequent_phrase_is_spread(spark):
    """A phrase in every text, in other surroundings each time: no part gets most of it, and
    the same bytes are found as when it stays together."""
    letters = random.Random(3)
    noise = lambda: "".join(letters.choices("abcdefghijklmnopqrstuvwxyz ", k=60))
    rows = [(i, noise() + "the same forty bytes stand in all of these" + noise()) for i in range(2000)]
    rows += [(i + 2000, text[20:100]) for i, text in rows[:300]]
    docs = documents(spark, rows).selectExpr("doc_id AS id", "text").repartition(40).cache()
    total = sum(len(text) for _, text in rows)

    frequent = substrings._frequent(docs, total, 50, 20_000)
    sizes = Counter()
    for batch in docs.toArrow().to_batches(50):
        for bucket in range(3):
            for sent in substrings._send(50, bucket, 3, 200, frequent)([batch]):
                for part, stretches in zip(sent["part"].to_pylist(), sent["stretches"].to_pylist()):
                    sizes[bucket, part] += len(stretches)
    assert max(sizes.values()) < 0.03 * sum(sizes.values())

    def covered(part_bytes):
        found = substrings.repeated_stretches(docs, 50, 3, part_bytes).collect()
        return {(r.id, k) for r in found for k in range(r.first, r.last)}
    assert covered(20_000) == covered(1 << 30) != set()
