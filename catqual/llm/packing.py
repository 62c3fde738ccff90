"""Pack tokenized documents into as few training sequences as possible.

Sequences that hold a few documents and no gap are the patterns. Non-negative least
squares fits how often to repeat each pattern so that together they use up the histogram
of lengths; the repeats are rounded, and the documents left over go where they fit best.
All of this works on the histogram, whose size the sequence length bounds, so the
documents themselves are only numbered per length and looked up in the plan.
"""

from __future__ import annotations

import base64
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from catqual.llm.frames import portions, read_table, stored

# How the byte-level vocabulary splits text before merging bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END = 0
# The vocabulary's one added token, which stands for itself wherever a text holds it.
ADDED, ADDED_ID = "<|endoftext|>", 50256
# A long run of what \s means in WORDS: leaving one for its look-ahead has a limit.
_SPACE = "[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_LONG_GAP = re.compile(f"(?<!{_SPACE}){_SPACE}{{100000,}}")


def _patterns(counts: np.ndarray) -> np.ndarray:
    """All ways to fill a sequence exactly with two or three of the lengths present,
    one row each; a third length of 0 means there are only two."""
    size = len(counts) - 1
    present = np.flatnonzero(counts[:size])
    rows = []
    for a in present[present <= size // 2]:
        b = np.concatenate(([0], present[(present >= a) & (present <= (size - a) // 2)]))
        c = size - a - b
        fits = counts[c] > 0
        rows.append(np.column_stack((np.full(fits.sum(), a), c[fits], b[fits])))
    return np.concatenate(rows) if rows else np.empty((0, 3), np.int64)


def _repeats(patterns: np.ndarray, counts: np.ndarray, steps: int = 150) -> np.ndarray:
    """Non-negative repeats of each pattern whose lengths add up to ``counts`` as nearly as
    possible in the least-squares sense, by accelerated projected gradients."""
    target = counts.astype(float)
    target[0] = 0

    def used(x):
        total = sum(np.bincount(p, x, len(target)) for p in patterns.T)
        total[0] = 0
        return total

    def gradient(x):
        return (used(x) - target)[patterns].sum(1) + target[0]

    probe = np.ones(len(patterns))
    for _ in range(12):
        probe = used(probe)[patterns].sum(1)
        largest = np.linalg.norm(probe)
        probe /= largest
    x = ahead = np.zeros(len(patterns))
    for k in range(steps):
        new = np.maximum(ahead - gradient(ahead) / (1.05 * largest), 0)
        x, ahead = new, new + k / (k + 3) * (new - x)
    return x


def plan(counts: np.ndarray) -> tuple[np.ndarray, int]:
    """Place ``counts[n]`` documents of each length n in sequences of ``len(counts) - 1``.

    Returns rows (length, rank, number, sequence, offset): documents number ``rank`` to
    ``rank + number - 1`` of that length go to as many sequences, from ``sequence`` on, at
    ``offset``. Also returns the number of sequences.
    """
    left, size = counts.astype(np.int64).copy(), len(counts) - 1
    left[0] = 0
    ranks, rows, sequences = np.zeros(size + 1, np.int64), [], 0

    def place(length, number, sequence, offset):
        rows.append((length, ranks[length], number, sequence, offset))
        ranks[length] += number
        left[length] -= number

    if left[size]:
        place(size, left[size], 0, 0)
        sequences = int(counts[size])
    patterns = _patterns(left)
    if len(patterns):
        repeats = np.diff(np.floor(np.cumsum(_repeats(patterns, left)) + 0.5), prepend=0).astype(np.int64)
        for k in np.flatnonzero(repeats):
            lengths = [int(n) for n in patterns[k] if n]
            number = min(int(repeats[k]), *(int(left[n]) // lengths.count(n) for n in lengths))
            if number > 0:
                offset = 0
                for n in lengths:
                    place(n, number, sequences, offset)
                    offset += n
                sequences += number

    # What is left, longest first: into the fullest sequences that still have room.
    room: dict[int, list[tuple[int, int]]] = {}
    for length in range(size, 0, -1):
        space = length
        while left[length]:
            while space <= size and not room.get(space):
                space += 1
            if space > size:
                each = size // length
                number = max(1, int(left[length]) // each)
                here = min(each, int(left[length]))
                for k in range(here):
                    place(length, number, sequences, k * length)
                room.setdefault(size - here * length, []).append((sequences, number))
                sequences += number
                space = length
                continue
            sequence, free = room[space].pop()
            number = min(free, int(left[length]))
            place(length, number, sequence, size - space)
            if free > number:
                room[space].append((sequence + number, free - number))
            room.setdefault(space - length, []).append((sequence, number))
            space = length
    return np.array(rows, np.int64).reshape(-1, 5), sequences


def _encoder(table: dict[bytes, int]):
    """A function from a text to its ids."""
    words, whole = (tiktoken.Encoding("bytes", pat_str=pattern, mergeable_ranks=table, special_tokens={})
                    for pattern in (WORDS, "(?s:.+)"))

    def plain(text: str) -> list[int]:
        ids, at = [], 0
        for gap in _LONG_GAP.finditer(text):
            # White space is one word up to its last character, which stands before the next word.
            end = gap.end() - (gap.end() < len(text))
            ids += words.encode_ordinary(text[at:gap.start()]) + whole.encode_ordinary(text[gap.start():end])
            at = end
        return ids + words.encode_ordinary(text[at:])

    def encode(text: str) -> list[int]:
        first, *others = text.split(ADDED)
        ids = plain(first)
        for part in others:
            ids += [ADDED_ID, *plain(part)]
        return ids
    return encode


def pieces(docs: DataFrame, ranks_file: str, size: int = 2048, with_ids: bool = False,
           doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenize whole texts, end each with id 0 and cut what is longer than ``size``.

    Returns one row per piece: id, ``piece`` (from 0), ``start``, ``length``, ``ids_crc32``
    and, if asked for, the ``ids``. All pieces of a cut document but the first have ``size``
    ids. A null or empty text is one piece that holds only the end. ``<|endoftext|>`` written
    out in a text is its one id 50256. ``ranks_file`` lists the vocabulary's byte strings in
    base64 with their ids; the driver reads it and sends it to the tasks.
    """
    with open(ranks_file, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches):
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.value.splitlines())}
        encode = _encoder(table)
        for batch in portions(batches, "text"):
            rows, row_of = [], []
            for row, content in enumerate(batch.column("text").to_pylist()):
                ids = np.array(encode(content or "") + [END], "<u4")
                first = len(ids) % size or size
                bounds = [0, *range(first, len(ids) + 1, size)] if len(ids) > size else [0, len(ids)]
                for piece, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                    row_of.append(row)
                    rows.append((piece, a, b - a, zlib.crc32(ids[a:b].tobytes()),
                                 ids[a:b].astype(np.int32) if with_ids else None))
            columns = list(zip(*rows))
            arrays = [batch.column("id").take(pa.array(row_of)), pa.array(columns[0], pa.int32()),
                      *(pa.array(c, pa.int64()) for c in columns[1:4])]
            names = ["id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                arrays, names = arrays + [pa.array(columns[4], pa.list_(pa.int32()))], names + ["ids"]
            yield pa.RecordBatch.from_arrays(arrays, names)

    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"
    return rows.mapInArrow(cut, schema + (", ids array<int>" if with_ids else "")).withColumnRenamed("id", doc_id)


def packed_pieces(cut: DataFrame, size: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``size``.

    Sequences have no gaps before or between their pieces. Rows of one length are numbered
    in many groups at once, so a length that most rows share is spread as well.
    """
    spark = cut.sparkSession
    cut = stored(cut, "pieces")
    counts = np.zeros(size + 1, np.int64)
    for length, number in cut.groupBy("length").count().collect():
        counts[length] = number
    rows, _ = plan(counts)
    rows = spark.sparkContext.broadcast(rows[np.lexsort((rows[:, 1], rows[:, 0]))])

    groups = int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = [c for c in cut.columns if c != "ids"]
    dealt = cut.withColumn("deal", F.pmod(F.xxhash64(*key), F.lit(groups)))
    before = W.partitionBy("length").orderBy("deal").rowsBetween(W.unboundedPreceding, -1)
    starts = dealt.groupBy("length", "deal").count().select(
        "length", "deal", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    number = F.row_number().over(W.partitionBy("length", "deal").orderBy(*key))
    ranked = dealt.withColumn("number", number).join(starts, ["length", "deal"]) \
        .select(*cut.columns, (F.col("before") + F.col("number") - 1).alias("rank"))

    names = cut.columns

    def look_up(batches):
        length, first, number, sequence, offset = rows.value.T
        step = int((first + number).max(initial=0))
        starts = length * step + first
        for batch in batches:
            n, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            at = np.searchsorted(starts, n * step + rank, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), pa.array(sequence[at] + rank - first[at]),
                 pa.array(offset[at])], [*names, "sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in cut.schema)
    return ranked.mapInArrow(look_up, f"{schema}, sequence_id long, offset long")


def token_sequences(docs: DataFrame, ranks_file: str, size: int = 2048) -> DataFrame:
    """The packed training sequences: ``sequence_id``, ``ids`` and the ``doc_ids`` in order."""
    packed = packed_pieces(pieces(docs, ranks_file, size, with_ids=True), size)
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids", "doc_id")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.flatten("parts.ids").alias("ids"), F.col("parts.doc_id").alias("doc_ids"))


def vocabulary() -> str:
    """The public 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Per piece of a document: where it starts, its length, a digest of its token ids, and
    its place in the packed sequences of 2,048 tokens."""
    return packed_pieces(pieces(read_table(spark, folder, "documents"), vocabulary()))
