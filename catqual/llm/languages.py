"""Language identification by rank-order profiles.

A language's profile lists its most frequent letter groups in order. A text gets the
language whose profile its own list differs from least, by the sum of how far each group
is out of place.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from catqual.llm.frames import packed, portions, read_table

PROFILE = 300

# 64 symbols for the bytes of UTF-8: 0 for what is no letter, 1 to 26 for the letters of
# either case, and the rest for bytes of other characters. The second bytes of accented
# Latin capitals and small letters differ in one bit, which is left out.
_SYMBOL = np.zeros(256, np.int32)
_SYMBOL[0x41:0x5B] = _SYMBOL[0x61:0x7B] = np.arange(1, 27)
_SYMBOL[0x80:0xC0] = 28 + (np.arange(0x80, 0xC0) & 31)
_SYMBOL[0xC0:] = 60 + (np.arange(0xC0, 0x100) & 3)
_SYMBOL[0xC3] = 27
_CODES = 64 + 64 ** 2 + 64 ** 3


def groups(raw: np.ndarray) -> np.ndarray:
    """Codes of all groups of one to three symbols; runs of non-letters count as one."""
    s = np.concatenate(([0], _SYMBOL[raw], [0])).astype(np.int32)
    s = s[np.concatenate(([True], (s[1:] != 0) | (s[:-1] != 0)))]
    pairs = s[:-1] * 64 + s[1:]
    return np.concatenate((s[s > 0], 64 + pairs, 64 + 4096 + pairs[:-1] * 64 + s[2:]))


def ranked(codes: np.ndarray) -> np.ndarray:
    """The most frequent codes, ties by code."""
    found, number = np.unique(codes, return_counts=True)
    order = np.sort((len(codes) - number) * _CODES + found)[:PROFILE]
    return order % _CODES


def profiles(docs: DataFrame, lang: str = "lang", text: str = "text") -> dict[str, np.ndarray]:
    """The profile of every language, from all rows with a language and a text."""
    def count(batches):
        total: dict[str, np.ndarray] = {}
        for batch in portions(batches, "text"):
            data, at = packed(batch.column("text"))
            names = batch.column("lang").to_pylist()
            for name in set(names):
                parts = [data[a:b] for a, b, n in zip(at[:-1], at[1:], names) if n == name]
                # A space between texts keeps their words apart.
                joined = np.concatenate([x for p in parts for x in (p, np.array([32], np.uint8))])
                total[name] = total.get(name, 0) + np.bincount(groups(joined), minlength=_CODES)
        for name, number in total.items():
            code = np.flatnonzero(number)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(code), pa.string()), pa.array(code.astype(np.int32)), pa.array(number[code])],
                ["lang", "code", "n"])

    counts = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()) \
        .select(F.col(lang).alias("lang"), F.col(text).alias("text")) \
        .mapInArrow(count, "lang string, code int, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    place = F.row_number().over(W.partitionBy("lang").orderBy(F.desc("n"), "code"))
    best: dict[str, list] = {}
    for row in counts.withColumn("place", place).where(F.col("place") <= PROFILE).collect():
        best.setdefault(row.lang, []).append((row.place, row.code))
    return {name: np.array([code for _, code in sorted(rows)]) for name, rows in sorted(best.items())}


def predicted(docs: DataFrame, known: dict[str, np.ndarray], doc_id: str = "doc_id",
              text: str = "text") -> DataFrame:
    """(id, lang_pred, score) of every row's whole text.

    The score is 1 for a text whose groups stand in just the profile's order and 0 for one
    that shares none with it. Ties go to the first language by name. A text that is null or
    has no letter is ``und`` with score 0, as is every text if no profile is known.
    """
    names = list(known)
    places = np.full((len(names), _CODES), PROFILE, np.int32)
    for row, name in enumerate(names):
        places[row, known[name]] = np.arange(len(known[name]))
    tables = docs.sparkSession.sparkContext.broadcast(places)

    def one(raw: np.ndarray) -> tuple[str, float]:
        letters = (_SYMBOL[raw] > 0) & (raw < 128)
        if not names or not (letters.any() or any(c.isalpha() for c in raw.tobytes().decode("utf-8", "replace"))):
            return "und", 0.0
        top = ranked(groups(raw))
        away = np.minimum(np.abs(tables.value[:, top] - np.arange(len(top))), PROFILE)
        away[tables.value[:, top] == PROFILE] = PROFILE
        away = away.sum(1)
        best = int(np.argmin(away))
        return names[best], 1 - float(away[best]) / (PROFILE * len(top))

    def predict(batches):
        for batch in portions(batches, "text"):
            data, at = packed(batch.column("text"))
            found = [one(data[a:b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], ["id", "lang_pred", "score"])

    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(predict, f"id {rows.schema['id'].dataType.simpleString()}, lang_pred string, score double") \
        .withColumnRenamed("id", doc_id)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: whether it was kept from learning, its language and the score."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    return predicted(docs, profiles(docs.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")
