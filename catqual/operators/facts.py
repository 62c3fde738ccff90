"""Facts of records: what the scores need to know of each record without its values.

A fact row names a record's keys and a digest of its content. Columns, missing cells and possible
repeats are counted from facts alone, which are a small part of the pages. Equal
records are then told from chance equal digests by comparing the content of just those
records whose digest repeats in their dataset, so unique records never cross the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catqual.functions.json_values import null_keys, row_key
from catqual.operators import profile
from catqual.operators.pages import page_results
from catqual.sources.storage import stored

_PAGE = ["uid", "page_offset"]


def record_facts(pages: DataFrame, lasting: bool = False) -> DataFrame:
    """(uid, page_offset, pos, bad, is_record, keys, nulls, digest) per record of good pages, and one row
    without a record per failed or empty page.

    ``lasting`` facts outlive their pages, so that contents can't be compared later: their digest
    is a SHA-256, which no two different records share in practice. Otherwise it is a 64-bit hash.
    Other columns of ``pages`` stay."""
    rows = pages.withColumn("bad", ~F.col("good")).select(
        *[c for c in pages.columns if c not in ("good", "items", "records")], "bad",
        F.posexplode_outer("items").alias("pos", "_record"))
    record, key = F.col("_record"), F.col("_key")
    none = F.array().cast(T.ArrayType(T.StringType()))
    digest = F.unhex(F.sha2(F.to_json(key), 256)) if lasting else F.xxhash64(key)
    keyed = rows.withColumns({"_key": F.when(record.isNotNull(), row_key(record)),
                              "nulls": F.coalesce(F.array_sort(null_keys(record)), none)})
    return keyed.select(*[c for c in keyed.columns if not c.startswith("_") and c != "nulls"],
                        record.isNotNull().alias("is_record"), key["key"].alias("keys"), "nulls",
                        F.when(record.isNotNull(), digest).alias("digest"))


def key_measures(facts: DataFrame) -> DataFrame:
    """Per uid: failed, n (records), c (columns) and z (missing cells)."""
    return profile.group_stats(profile.count_key_sets(facts), duplicates=False)


def repeats(facts: DataFrame) -> DataFrame:
    """(uid, digest, copies) for digests that occur more than once in a dataset."""
    return facts.where("is_record").groupBy("uid", "digest").agg(F.count("*").alias("copies")).where("copies > 1")


def repeated_places(facts: DataFrame) -> DataFrame:
    """(uid, page_offset, places): the records of each page whose digest repeats in the dataset."""
    return (facts.where("is_record").join(repeats(facts).drop("copies"), ["uid", "digest"])
            .groupBy(*_PAGE).agg(F.collect_set("pos").alias("places")))


def equal_records(fetches: DataFrame, facts: DataFrame) -> DataFrame:
    """Groups of two or more equal records: (uid, first_row_pos, copies). Reads again only the
    pages with a repeated digest, and compares the content of these records alone."""
    places = stored(repeated_places(facts), "repeated_places")
    pages = page_results(fetches.join(places, _PAGE, "left_semi")).join(places, _PAGE)
    records = pages.select("uid", "page_offset", "items", F.explode("places").alias("pos")) \
        .select("uid", (F.col("page_offset") + F.col("pos")).alias("row_pos"), row_key(F.get("items", F.col("pos"))).alias("content"))
    return (records.groupBy("uid", "content").agg(F.min("row_pos").alias("first_row_pos"), F.count("*").alias("copies"))
            .where("copies > 1").select("uid", "first_row_pos", "copies"))


def _measures(facts: DataFrame, groups: DataFrame) -> DataFrame:
    repeated = groups.groupBy("uid").agg(F.sum("copies").alias("r"))
    return key_measures(facts).join(repeated, "uid", "left").withColumn("r", F.coalesce("r", F.lit(0)).cast("long"))


def dataset_measures(fetches: DataFrame) -> DataFrame:
    """Per fetched uid: failed, n, c, z and r (records that equal another of the dataset)."""
    facts = stored(record_facts(page_results(fetches)), "facts")
    return _measures(facts, equal_records(fetches, facts))


def lasting_measures(facts: DataFrame) -> DataFrame:
    """The same from lasting facts of several landings, without their pages. A page landed again
    counts as its latest good attempt says, and what an earlier landing said of it no longer does."""
    order = F.struct("attempt", "fetched_at", "fetch_id", "landing")
    latest = facts.groupBy(*_PAGE).agg(F.max(order).alias("latest"))
    current = facts.join(latest, _PAGE).where(order == F.col("latest"))
    return _measures(current, repeats(current))
