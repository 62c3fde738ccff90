"""Exact substring deduplication by blockwise suffix sorting.

Two texts share a string of ``length`` bytes exactly when suffixes of theirs agree that
far. All suffixes of a large corpus fit neither in memory nor on the disks at once, so
they are sorted one bucket after the other.

A cover sample decides a suffix's bucket: of the 16-byte strings inside its first
``length`` bytes, the one with the smallest hash. Equal strings contain the same sample,
so they meet in the same bucket, and neighbouring suffixes mostly share theirs, so a
stretch of text travels once for about 18 suffixes. The suffixes around a sample that is
frequent would be too many for one task, so those are dealt by their whole first
``length`` bytes. Ties between long equal stretches
are decided by names (64-bit hashes) of whole strings, never by comparing texts further.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catqual.llm.frames import packed, portions, read_table, stored

SAMPLE = 16
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


def _names(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit name for the string of ``length`` (16 or more) bytes at every position."""
    if len(data) < length:
        return np.empty(0, np.uint64)
    name = np.ndarray(len(data) - 7, "<u8", np.ascontiguousarray(data), strides=(1,)).copy()
    size = 8
    while size < length:
        step = min(size, length - size)
        left = name[:-step] * _ODD[0]
        left ^= left >> np.uint64(29)
        left += name[step:]
        left *= _ODD[1]
        left ^= left >> np.uint64(32)
        name, size = left, size + step
    return name


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    size = 1
    while size < width:
        step = min(size, width - size)
        values = np.minimum(values[:-step], values[step:])
        size += step
    return values


def _split(values: np.ndarray) -> bytes:
    """Numbers as bytes, all first bytes before all second ones, which compresses well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()


def _joined(raw: bytes, kind: type) -> np.ndarray:
    rows = np.frombuffer(raw, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(rows.T).reshape(-1).view(kind)


def _stretches(lengths: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """All positions of the stretches that begin at ``starts``, one after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def _samples(data: np.ndarray, length: int) -> np.ndarray:
    """The sample of the suffix at every position."""
    return _lowest((_names(data, SAMPLE) >> np.uint64(32)).astype(np.uint32), length - SAMPLE + 1)


def _count(length: int):
    """How often each sample decides about a stretch of text."""
    def count(batches):
        for batch in portions(batches, "text", 1 << 20):
            data, _ = packed(batch.column("text"))
            if len(data) >= length:
                sample = _samples(data, length)
                found, n = np.unique(sample[np.append(True, sample[1:] != sample[:-1])], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), pa.array(n)], ["sample", "n"])
    return count


def _frequent(rows: DataFrame, total: int, length: int, part_bytes: int) -> np.ndarray:
    """The samples whose stretches would fill a quarter of a part or more, in order.

    Some of the texts are enough to tell: which samples are in here changes how evenly the
    suffixes are dealt, not what is found."""
    share = max(1 / 64, min(1, (4 << 20) / max(1, total)))
    least = max(2, part_bytes * share / 4 / (length + 17))
    some = rows.sample(share, 7) if share < 1 else rows
    found = some.mapInArrow(_count(length), "sample long, n long").groupBy("sample").agg(F.sum("n").alias("n"))
    return np.sort(np.array([r.sample for r in found.where(F.col("n") >= least).select("sample").collect()], np.uint32))


def _send(length: int, bucket: int, buckets: int, parts: int, frequent: np.ndarray):
    """Deal the suffixes of one bucket, as stretches of text, to the tasks that sort them."""
    def send(batches):
        for batch in portions(batches, "text", 1 << 20):
            data, at = packed(batch.column("text"))
            if len(data) < length:
                continue
            sample = _samples(data, length)
            # A stretch: neighbouring suffixes of one text with the same sample.
            cut = np.zeros(len(sample) + 1, bool)
            cut[1:-1] = sample[1:] != sample[:-1]
            ends = np.maximum(at[1:] - length + 1, at[:-1])
            cut[at[at <= len(sample)]] = cut[ends[ends <= len(sample)]] = cut[0] = cut[-1] = True
            first = np.flatnonzero(cut)
            # Around a frequent sample every suffix goes its own way.
            cut[:-1] |= np.repeat(np.isin(sample[first[:-1]], frequent), np.diff(first))
            first = np.flatnonzero(cut)
            first, last = first[:-1], first[1:]
            doc = np.searchsorted(at, first, "right") - 1
            mine = (last <= ends[doc]) & (sample[first] % buckets == bucket)
            first, last, doc = first[mine], last[mine], doc[mine]
            if not len(first):
                continue
            ids = batch.column("id").to_numpy(zero_copy_only=False)[doc]
            # Of equal stretches only those of the smallest id need sorting; the others are
            # repeats already. Longer stretches than this come from runs of one pattern.
            name = _names(data, length)
            same = name[first] * _ODD[0] + name[last - 1] * _ODD[1] + (last - first).astype(np.uint64)
            same = np.where(last - first <= length, same, np.arange(len(first), dtype=np.uint64))
            order = np.lexsort((ids, same))
            head = np.concatenate(([True], same[order][1:] != same[order][:-1]))
            least = np.empty(len(ids), np.int64)
            least[order] = ids[order][head][np.cumsum(head) - 1]
            known = ids > least

            part = (sample[first] // buckets % parts).astype(np.int64)
            alone = np.isin(sample[first], frequent)
            part[alone] = name[first[alone]] % np.uint64(parts)
            part[known] = np.flatnonzero(known) % parts
            order = np.argsort(part, kind="stable")
            part, first, last, known = part[order], first[order], last[order], known[order]
            ids, place = ids[order], (first - at[doc[order]]).astype(np.int32)
            size = (last - first + length - 1).astype(np.int32)
            to = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1], [True])))
            rows = [(int(part[a]), _split(ids[a:b]), _split(place[a:b]),
                     _split(np.where(known[a:b], -size[a:b], size[a:b])),
                     data[_stretches(size[a:b][~known[a:b]], first[a:b][~known[a:b]])].tobytes())
                    for a, b in zip(to[:-1].tolist(), to[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] + [pa.binary()] * 4)],
                ["part", "ids", "places", "sizes", "stretches"])
    return send


def _sort(length: int):
    """Sort the suffixes of one part and return those that stand in a smaller id too."""
    def sort(part: pa.Table) -> pa.Table:
        ids, place, size = (np.concatenate([_joined(x.as_py(), kind) for x in part[name]])
                            for name, kind in (("ids", np.int64), ("places", np.int32), ("sizes", np.int32)))
        known = size < 0
        found = [(ids[known], place[known], place[known] - size[known])]
        ids, place, size = ids[~known], place[~known], size[~known]
        data = np.concatenate([np.frombuffer(x.as_buffer(), np.uint8) for x in part["stretches"]])
        if len(data):
            count = (size - length + 1).astype(np.int64)
            at = np.cumsum(size, dtype=np.int64) - size
            name = _names(data, length)[_stretches(count, at)]
            owner = np.repeat(np.arange(len(size)), count)
            # Sort by the upper bits with the position in the lower ones, which is fast, and
            # then the few suffixes that tie there by their whole names.
            low = np.uint64((1 << int(len(name)).bit_length()) - 1)
            mixed = np.sort((name & ~low) | np.arange(len(name), dtype=np.uint64))
            tie = (mixed[1:] ^ mixed[:-1]) <= low
            tied = np.concatenate((tie, [False])) | np.concatenate(([False], tie))
            tied = (mixed[tied] & low).astype(np.int64)
            tied = tied[np.argsort(name[tied], kind="stable")]
            if len(tied):
                head = np.concatenate(([True], name[tied][1:] != name[tied][:-1]))
                least = np.minimum.reduceat(ids[owner[tied]], np.flatnonzero(head))
                again = np.sort(tied[ids[owner[tied]] > least[np.cumsum(head) - 1]])
                who = owner[again]
                first = again - (np.cumsum(count) - count)[who] + place[who]
                new = np.concatenate(([True], (np.diff(again) != 1) | (np.diff(who) != 0)))[:len(again)]
                begin = np.flatnonzero(new)
                end = np.concatenate((begin[1:], [len(again)]))[:len(begin)] - 1
                found.append((ids[who[begin]], first[begin], first[end] + length))
        out = [np.concatenate(x) for x in zip(*found)]
        return pa.table({"id": pa.array(out[0], pa.int64()), "first": pa.array(out[1].astype(np.int32)),
                         "last": pa.array(out[2].astype(np.int32))})
    return sort


def repeated_stretches(docs: DataFrame, length: int = 50, buckets: int = 3,
                       part_bytes: int = 6 << 20) -> DataFrame:
    """Stretches [first, last) of UTF-8 bytes of each text in which every byte stands in a
    string of ``length`` bytes that also starts in a text with a smaller id.

    ``docs`` has a numeric ``id`` and a ``text``. The stretches can overlap and touch. The
    corpus is read once for each of the ``buckets``; more of them need less disk at a time.
    A task sorts about ``part_bytes`` of text at once.
    """
    rows = docs.where("id IS NOT NULL").select(F.col("id").cast("long"), "text")
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # A stretch carries about 18 suffixes in length + 17 bytes.
    parts = max(12, int(total * (length + 17) / 18 / buckets / part_bytes))
    frequent = _frequent(rows, total, length, part_bytes)
    sent = "part long, ids binary, places binary, sizes binary, stretches binary"
    found = [stored(rows.mapInArrow(_send(length, bucket, buckets, parts, frequent), sent)
                    .groupBy("part").applyInArrow(_sort(length), "id long, first int, last int"), "stretches")
             for bucket in range(buckets)]
    return functools.reduce(DataFrame.union, found)


def without_repeats(docs: DataFrame, length: int = 50, buckets: int = 3, doc_id: str = "doc_id",
                    text: str = "text", carried: tuple[str, ...] = (), characters: bool = False) -> DataFrame:
    """Cut from each text every byte that ``repeated_stretches`` covers.

    Returns one row per input row: its id, ``removed`` (the cut stretches [first, last) of
    UTF-8 bytes, merged) and ``kept`` (the remaining bytes). A null text counts as empty.
    The columns named in ``carried`` come along in a struct of that name. With
    ``characters``, a character that is covered in part stays, so what is kept is text.
    Rows without an id are kept whole and cut nothing from others. Rows that repeat an id
    should hold the same text; each is cut at the places found for that id.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"),
                       F.struct(F.col(doc_id), *carried).alias("carried"))
    places = repeated_stretches(rows, length, buckets).groupBy("id").agg(
        F.collect_list("first").alias("first"), F.collect_list("last").alias("last"))
    kinds = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in ("id", "carried"))
    return rows.join(places, "id", "left").mapInArrow(
        functools.partial(_cut, characters), f"{kinds}, removed array<struct<first:int,last:int>>, kept binary") \
        .withColumnRenamed("id", doc_id)


def _cut(characters: bool, batches):
    for batch in portions(batches, "text"):
        data, at = packed(batch.column("text"))
        removed, kept = [], []
        for row, (a, b) in enumerate(zip(at[:-1].tolist(), at[1:].tolist())):
            first, last = batch.column("first")[row], batch.column("last")[row]
            if not first.is_valid:
                removed.append([])
                kept.append(data[a:b].tobytes())
                continue
            change = np.zeros(b - a + 1, np.int32)
            np.add.at(change, np.minimum(first.values.to_numpy(), b - a), 1)
            np.add.at(change, np.minimum(last.values.to_numpy(), b - a), -1)
            covered = np.cumsum(change[:-1]) > 0
            if characters and covered.any():
                begins = (data[a:b] & 0xC0) != 0x80
                covered = np.logical_and.reduceat(covered, np.flatnonzero(begins))[np.cumsum(begins) - 1]
            edge = np.diff(np.concatenate(([False], covered, [False])).astype(np.int8))
            removed.append([{"first": x, "last": y} for x, y in
                            zip(np.flatnonzero(edge == 1).tolist(), np.flatnonzero(edge == -1).tolist())])
            kept.append(data[a:b][~covered].tobytes())
        pair = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("carried"), pa.array(removed, pair), pa.array(kept, pa.binary())],
            ["id", "carried", "removed", "kept"])


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its bytes, those cut as repeats of 50 bytes or more of earlier
    documents, the number of cuts, and a digest of what remains."""
    cut = without_repeats(read_table(spark, folder, "documents"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])
    return cut.select("doc_id", (F.octet_length("kept") + n_removed).alias("n_bytes"),
                      n_removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))
