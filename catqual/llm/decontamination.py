"""Benchmark decontamination: find test questions and answers inside training texts.

The normalised word windows of all benchmark items form one Aho-Corasick automaton.
Each text is normalised and scanned once; hits are mapped back to character
positions of the original text.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catqual.llm.frames import packed, read_table

# Words are runs of ASCII letters and digits and of any non-ASCII characters.
# Works on UTF-8 bytes: letters become lower case, other ASCII becomes a space.
_NORMAL = bytes(ord(chr(c).lower()) if c > 127 or chr(c).isalnum() else 32 for c in range(128)) \
    + bytes(range(128, 256))

_FOUND = ("n_words long, n_hit long, items array<string>, "
          "spans array<struct<first:int,last:int>>")


def find_items(docs: DataFrame, items: DataFrame, window: int = 13, doc_id: str = "doc_id",
               text: str = "text", item_id: str = "item_id", item_text: str = "text",
               block_chars: int = 2_000_000) -> DataFrame:
    """Find every occurrence of ``window`` consecutive words of an item in the texts.

    An item with fewer words is looked for as a whole; one without words is never
    found. Returns one row per input row: its id, ``n_words``, ``n_hit`` (words
    inside an occurrence), ``items`` (distinct ids found, sorted as strings; items
    without an id count as hits but are not listed) and ``spans`` (character
    positions [first, last) of each run of hit words). A null text has no words.

    The automaton is broadcast, so it takes at most ``block_chars`` characters of
    windows; a larger benchmark is looked for in several such blocks, one after the
    other on the same rows.
    """
    spark = docs.sparkSession
    found = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"),
                        F.array().cast("array<int>").alias("hits"),
                        F.array().cast("array<string>").alias("items"))
    rows = items.select(F.col(item_id).cast("string"), F.col(item_text)).toLocalIterator()
    scans = [_scan(spark.sparkContext.broadcast(block)) for block in _blocks(rows, window, block_chars)]
    for scan in scans[:-1]:
        found = found.mapInArrow(scan, found.schema)

    def finish(batches):
        return _summary(scans[-1](batches) if scans else batches)
    out = found.mapInArrow(finish, f"id {found.schema['id'].dataType.simpleString()}, {_FOUND}")
    return out.withColumnRenamed("id", doc_id)


def _words(text: bytes) -> list[bytes]:
    return text.translate(_NORMAL).split()


def _blocks(items, window: int, limit: int):
    """Dicts from a window (its words between spaces, as Latin-1 text of the UTF-8
    bytes) to its number of words and the items it stands in."""
    block, size = {}, 0
    for item, text in items:
        words = _words((text or "").encode())
        for i in range(max(1, len(words) - window + 1) if words else 0):
            part = words[i:i + window]
            key = b" %b " % b" ".join(part)
            size += len(key)
            block.setdefault(key.decode("latin-1"), (len(part), set()))[1].add(item)
        if size >= limit:
            yield block
            block, size = {}, 0
    if block:
        yield block


def _scan(windows):
    """Add the hits of one block of windows: pairs (first word, number of words)."""
    def scan(batches):
        automaton = ahocorasick.Automaton()
        for key, (n, items) in windows.value.items():
            automaton.add_word(key, (len(key), n, items))
        automaton.make_automaton()
        for batch in batches:
            data, at = packed(batch.column("text"))
            hits, items = batch.column("hits").to_pylist(), batch.column("items").to_pylist()
            for row, (a, b) in enumerate(zip(at[:-1].tolist(), at[1:].tolist())):
                normal = b" %b " % b" ".join(_words(data[a:b].tobytes()))
                ends = list(automaton.iter(normal.decode("latin-1")))
                if ends:
                    gaps = np.flatnonzero(np.frombuffer(normal, np.uint8) == 32)
                    first = np.searchsorted(gaps, [end + 1 - size for end, (size, _, _) in ends])
                    count = [n for _, (_, n, _) in ends]
                    hits[row] = hits[row] + np.column_stack((first, count)).ravel().tolist()
                    items[row] = sorted({*items[row]}.union(*(x for _, (_, _, x) in ends)) - {None})
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("text"), pa.array(hits, pa.list_(pa.int32())),
                 pa.array(items, pa.list_(pa.string()))], ["id", "text", "hits", "items"])
    return scan


def _summary(batches):
    """Count words and hit words, and place the hits in the original texts."""
    for batch in batches:
        data, at = packed(batch.column("text"))
        n_words, n_hit, spans = [], [], []
        for a, b, hits in zip(at[:-1].tolist(), at[1:].tolist(), batch.column("hits").to_pylist()):
            raw = data[a:b].tobytes()
            n_words.append(len(_words(raw)))
            runs = []
            if hits:
                change = np.zeros(n_words[-1] + 1, np.int64)
                first, count = np.array(hits).reshape(-1, 2).T
                np.add.at(change, first, 1)
                np.add.at(change, first + count, -1)
                inside = np.diff(np.concatenate(([0], np.cumsum(change) > 0)).astype(np.int8))
                starts, ends = np.flatnonzero(inside == 1), np.flatnonzero(inside == -1)
                runs = _characters(raw, starts, ends - 1)
                n_hit.append(int((ends - starts).sum()))
            else:
                n_hit.append(0)
            spans.append(runs)
        pair = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()),
             batch.column("items"), pa.array(spans, pair)], ["id", "n_words", "n_hit", "items", "spans"])


def _characters(raw: bytes, first: np.ndarray, last: np.ndarray) -> list[dict]:
    """Character positions from the start of word ``first`` to the end of word ``last``."""
    inside = np.concatenate(([0], np.frombuffer(raw.translate(_NORMAL), np.uint8) != 32, [0]))
    edge = np.diff(inside.astype(np.int8))
    starts, ends = np.flatnonzero(edge == 1)[first], np.flatnonzero(edge == -1)[last]
    before = np.concatenate(([0], np.cumsum((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)))
    return [{"first": int(a), "last": int(b)} for a, b in zip(before[starts], before[ends])]


def is_contaminated(n_hit, n_words):
    """Whether at least a twentieth of the words, and not none, stand in test items."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, those inside benchmark passages, the number of items
    found, a digest of their ids, and whether the document counts as contaminated."""
    found = find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"), "spans")
