"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder), where ``docs`` is what the stage before kept and
``folder`` holds the labels and the benchmark. All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catqual.llm import decontamination, packing, quality, simhash, substrings
from catqual.llm.frames import read_table, stored, without_ids


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = read_table(spark, folder, "labels").where(~quality.held_out(F.col("doc_id")))
    scores = quality.scored(docs, quality.learn(docs, labels))
    return without_ids(docs, scores.where(F.col("score") < quality.THRESHOLD).select(F.col("id").alias("doc_id")))


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return simhash.first_of_each_group(docs)


def distinct_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that stand in an earlier document too. A document of which nothing
    remains stays as an empty text."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    cut = substrings.without_repeats(docs, carried=tuple(others), characters=True)
    text = F.col("kept").cast("string")
    made = {"doc_id": F.col("doc_id"), "text": text, "n_chars": F.length(text).cast("long")}
    return cut.select(*((made[c] if c in made else F.col("carried")[c]).alias(c) for c in docs.columns))


def clean_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents contaminated with benchmark items."""
    found = decontamination.find_items(docs, read_table(spark, folder, "benchmark"))
    return without_ids(docs, found.where(decontamination.is_contaminated(F.col("n_hit"), F.col("n_words"))))


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document's tokens in training sequences of 2,048. A row is a piece of a
    document and its place; ``packing.token_sequences`` gives the token ids themselves."""
    return packing.packed_pieces(packing.pieces(docs, packing.vocabulary()))


STAGES = [
    ("quality", good_documents),
    ("near duplicates", distinct_documents),
    ("repeated passages", distinct_passages),
    ("decontamination", clean_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written and read back."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
