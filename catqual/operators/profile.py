"""Profiles of many datasets at once, from their landed pages.

Datasets with different schemas share one record stream: a dataset's columns are
the union of the keys of its records, and a missing cell is an absent key or a
JSON null.

Every profile is one chain of aggregations, never a fork of the record stream,
so the page bodies are parsed and shuffled exactly once per query:

1. ``record_stream``: one row per record of each good page, plus one status row
   (no record) per page that failed or is empty, carrying ``bad``.
2. ``key_groups``: count records by their keys, which shuffles no values. Landed pages get
   their equal records from ``facts``. For any other table, ``record_groups`` aggregates on
   ``(uid, row key, null key)``: the row key is the exact content of a record (key order
   ignored), and each record also emits one row, without content, per key holding JSON
   null. That shuffle is keyed on content, so one large dataset spreads over every task.
3. ``key_stats``: each group row contributes to its dataset's columns and to a
   dataset-level row (column NULL) holding n, r and filled cells; aggregated
   on ``(uid, column)``, one row per dataset column.
4. ``dataset_stats``: aggregate on ``uid``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catqual.functions.json_values import null_keys, row_key, text_record, underscore_key



def _empty_keys():
    return F.array().cast(T.ArrayType(T.StringType()))


def _no_key():
    return F.lit(None).cast("string")


def record_stream(pages: DataFrame, cap: int | None = None) -> DataFrame:
    """(uid, bad, row_pos, vrec): records of good pages (all, or the ``cap``
    smallest row positions of each uid) plus one status row per failed or empty
    page, with vrec NULL.

    With a cap, a running count of records over each dataset's pages tells how
    many leading records of each page to keep. The running count is a window
    over a page index without bodies (one small row per page), joined back on
    the page key, so no task ever holds all bodies of one large dataset.
    """
    if cap is None:
        base = pages.select("uid", "page_offset", (~F.col("good")).alias("bad"),
                            F.when(F.col("good"), F.col("items")).alias("items"))
    else:
        w = (Window.partitionBy("uid").orderBy("page_offset")
             .rowsBetween(Window.unboundedPreceding, -1))
        before = F.coalesce(F.sum("records").over(w), F.lit(0))
        index = (pages.select("uid", "page_offset", "good", "records")
                 .withColumn("_before", before)
                 .filter(~F.col("good") | (F.col("_before") < cap))
                 .select("uid", "page_offset",
                         F.greatest(F.least(F.col("records"), F.lit(cap) - F.col("_before")),
                                    F.lit(0)).alias("_keep")))
        kept = pages.join(index, ["uid", "page_offset"])
        base = kept.select("uid", "page_offset", (~F.col("good")).alias("bad"),
                           F.when(F.col("good"), F.slice("items", 1, F.col("_keep")))
                           .alias("items"))
    exploded = base.select("uid", "bad", "page_offset",
                           F.posexplode_outer("items").alias("_pos", "vrec"))
    return exploded.select("uid", "bad", (F.col("page_offset") + F.col("_pos")).alias("row_pos"),
                           "vrec")


def table_stream(df: DataFrame, by: list[str] | None = None,
                 columns: list[str] | None = None) -> DataFrame:
    """Any DataFrame as a record stream, so tables are profiled like landed
    pages: one dataset per value of the ``by`` columns (the whole table when
    none), one record per row with every other column (or ``columns``) as a key.
    Scalars become VARIANT values; structs, maps and arrays become VARIANT
    objects and arrays, so they compare by content. A NULL cell is a missing
    value of a present key, as a JSON null is."""
    by = by or []
    columns = columns or [c for c in df.columns if c not in by]
    values = []
    for field in df.select(*[F.col(f"`{c}`") for c in columns]).schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.StructType, T.MapType, T.ArrayType)):
            values.append(F.to_variant_object(c))
        elif isinstance(field.dataType, T.VariantType):
            values.append(c)
        else:
            values.append(c.cast("variant"))
    vrec = F.map_from_arrays(F.array(*[F.lit(c) for c in columns]), F.array(*values))
    uid = (F.to_json(F.array(*[F.col(f"`{b}`").cast("string") for b in by])) if by
           else F.lit("table"))
    return df.select(uid.alias("uid"), F.lit(False).alias("bad"),
                     F.monotonically_increasing_id().alias("row_pos"), vrec.alias("vrec"))


def text_records(stream: DataFrame) -> DataFrame:
    """(uid, row_pos, record map<string,string>) for the records of a stream."""
    return (stream.filter(F.col("vrec").isNotNull())
            .select("uid", "row_pos", text_record(F.col("vrec")).alias("record")))


def record_groups(stream: DataFrame, fingerprint: bool = False) -> DataFrame:
    """One row per (uid, row_key, keys, nk): nk NULL rows count every record of
    that content (copies, first_row_pos); nk = k rows count records holding k as
    JSON null. ``keys`` lists the record's keys holding values. Status rows have
    row_key NULL and copies 0.

    With ``fingerprint`` the content is grouped by a SHA-256 digest of its
    canonical JSON instead of the content itself: the shuffle then carries 32
    bytes and the key names per record rather than every value. Two different
    records share a digest with negligible probability even for 10^12 records;
    the default compares the content itself."""
    vrec = F.col("vrec")
    content = F.when(vrec.isNotNull(), row_key(vrec))
    per_record = stream.select(
        "uid", "bad", "row_pos", vrec.isNotNull().alias("_record"), content.alias("row_key"),
        F.coalesce(null_keys(vrec), _empty_keys()).alias("_nulls"))
    content_keys = ["row_key"]
    if fingerprint:
        # the key names travel with the digest (they cannot be read back from it)
        per_record = per_record.withColumns({
            "keys": F.col("row_key.key"),
            "row_key": F.unhex(F.sha2(F.to_json(F.col("row_key")), 256))})
        content_keys.append("keys")
    # Only the row that counts the record itself carries its content.
    nk = F.col("nk")
    keyed = (per_record
             .withColumn("nk", F.explode(F.concat(F.array(_no_key()), F.col("_nulls"))))
             .withColumns({c: F.when(nk.isNull(), F.col(c)) for c in content_keys}))
    groups = (keyed.groupBy("uid", *content_keys, "nk")
              .agg(F.count_if("_record").alias("copies"),
                   F.min("row_pos").alias("first_row_pos"),
                   F.bool_or("bad").alias("bad")))
    if not fingerprint:
        groups = groups.withColumn("keys", F.col("row_key.key"))
    return groups


def key_groups(stream: DataFrame) -> DataFrame:
    """Records counted by the keys they hold, in the columns of ``record_groups``
    (row_key is the list of keys with a value). Values are never shuffled, and a
    dataset whose records share one set of keys leaves each task as a single row.
    Equal records cannot be told from records that share their keys."""
    vrec = F.col("vrec")
    filled = F.map_keys(F.map_filter(vrec, lambda k, v: v.isNotNull() & ~F.is_variant_null(v)))
    return count_key_sets(stream.select(
        "uid", "bad", vrec.isNotNull().alias("is_record"), F.array_sort(filled).alias("keys"),
        F.coalesce(F.array_sort(null_keys(vrec)), _empty_keys()).alias("nulls")))


def count_key_sets(records: DataFrame) -> DataFrame:
    """``key_groups`` of records given by their keys with and without a value."""
    sets = (records.groupBy("uid", "keys", "nulls")
            .agg(F.count_if("is_record").alias("copies"), F.bool_or("bad").alias("bad")))
    return (sets.withColumn("nk", F.explode(F.concat(F.array(_no_key()), F.col("nulls"))))
            .select("uid", F.col("keys").alias("row_key"), "keys", "nk", "copies", "bad"))


def _contributions(groups: DataFrame, key_sets: bool) -> DataFrame:
    copies = F.col("copies")
    primary = F.col("nk").isNull()
    keys = F.coalesce(F.col("keys"), _empty_keys())
    zero = F.lit(0).cast("long")
    fields = ["column", "n", "r", "filled", "non_null", "null_valued", "bad", "key_set"]

    def row(column, n, r, filled, non_null, null_valued, bad, key_set):
        return F.struct(column.alias("column"), n.alias("n"), r.alias("r"),
                        filled.alias("filled"), non_null.alias("non_null"),
                        null_valued.alias("null_valued"), bad.alias("bad"),
                        key_set.alias("key_set"))

    key_set = (F.when(F.col("row_key").isNotNull(), keys) if key_sets
               else F.lit(None).cast(T.ArrayType(T.StringType())))
    no_set = F.lit(None).cast(T.ArrayType(T.StringType()))
    dataset_row = row(_no_key(), copies, F.when(copies > 1, copies).otherwise(zero),
                      copies * F.coalesce(F.size(keys), F.lit(0)), zero, zero,
                      F.col("bad"), key_set)
    per_key = F.transform(keys, lambda k: row(k, zero, zero, zero, copies, zero,
                                              F.lit(False), no_set))
    null_row = row(F.col("nk"), zero, zero, zero, zero, copies, F.lit(False), no_set)
    rows = F.when(primary, F.concat(F.array(dataset_row), per_key)).otherwise(F.array(null_row))
    return groups.select("uid", F.explode(rows).alias("x")).select(
        "uid", *[F.col(f"x.{f}").alias(f) for f in fields])


def key_stats(groups: DataFrame, key_sets: bool = False) -> DataFrame:
    """One row per (uid, column) plus one per uid with column NULL that holds
    n, r, filled, bad (and key_sets when asked); per column: non_null,
    null_valued."""
    aggs = [F.sum("n").cast("long").alias("n"), F.sum("r").cast("long").alias("r"),
            F.sum("filled").cast("long").alias("filled"),
            F.sum("non_null").cast("long").alias("non_null"),
            F.sum("null_valued").cast("long").alias("null_valued"),
            F.bool_or("bad").alias("bad")]
    if key_sets:
        aggs.append(F.count_distinct("key_set").alias("key_sets"))
    return _contributions(groups, key_sets).groupBy("uid", "column").agg(*aggs)


def dataset_stats(stream: DataFrame, key_sets: bool = False, fingerprint: bool = False,
                  duplicates: bool = True) -> DataFrame:
    """Per uid of the stream: failed, n, c (distinct keys), z (missing cells), r
    (records in duplicate groups); with ``key_sets`` also key_sets and
    common_columns (keys non-null in every record). ``fingerprint`` groups
    records by a digest of their content (see ``record_groups``). Without
    ``duplicates`` there is no r, and no record content is shuffled."""
    groups = record_groups(stream, fingerprint) if duplicates else key_groups(stream)
    return group_stats(groups, key_sets, duplicates)


def group_stats(groups: DataFrame, key_sets: bool = False, duplicates: bool = True) -> DataFrame:
    """``dataset_stats`` from ``record_groups``, or from ``key_groups`` without ``duplicates``."""
    ks = key_stats(groups, key_sets)
    is_ds = F.col("column").isNull()
    aggs = [F.max(F.when(is_ds, F.col("n"))).alias("n"),
            F.max(F.when(is_ds, F.col("r"))).alias("r"),
            F.max(F.when(is_ds, F.col("filled"))).alias("filled"),
            F.coalesce(F.max(F.when(is_ds, F.col("bad"))), F.lit(False)).alias("failed"),
            F.count(F.col("column")).alias("c")]
    if key_sets:
        aggs += [F.max(F.when(is_ds, F.col("key_sets"))).alias("key_sets"),
                 F.count_if(~is_ds & (F.col("non_null") == F.col("_rows"))).alias("common_columns")]
        ks = ks.withColumn("_rows", F.max(F.when(is_ds, F.col("n"))).over(Window.partitionBy("uid")))
    per_uid = ks.groupBy("uid").agg(*aggs)
    out = per_uid.select(
        "uid", "failed",
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        F.col("c").cast("long").alias("c"),
        (F.coalesce("n", F.lit(0)) * F.col("c") - F.coalesce("filled", F.lit(0)))
        .cast("long").alias("z"),
        *([F.coalesce("r", F.lit(0)).cast("long").alias("r")] if duplicates else []),
        *([F.col("key_sets").cast("long"), F.col("common_columns").cast("long")]
          if key_sets else []))
    return out


def column_profile(stream: DataFrame) -> DataFrame:
    """Per (uid, column): present, non_null, null_valued and rows (records of
    the uid)."""
    ks = key_stats(key_groups(stream))
    rows = F.max(F.when(F.col("column").isNull(), F.col("n"))).over(Window.partitionBy("uid"))
    return (ks.withColumn("rows", F.coalesce(rows, F.lit(0)).cast("long"))
            .filter(F.col("column").isNotNull())
            .select("uid", "column", (F.col("non_null") + F.col("null_valued")).alias("present"),
                    "non_null", "null_valued", "rows"))


def schema_drift(stream: DataFrame) -> DataFrame:
    """Per uid with records: rows, columns (keys seen), key_sets (distinct
    non-null key sets) and common_columns (keys non-null in every record)."""
    stats = dataset_stats(stream, key_sets=True, duplicates=False).filter(F.col("n") > 0)
    return stats.select("uid", F.col("n").alias("rows"), F.col("c").alias("columns"),
                        "key_sets", "common_columns")


def sample_stats(stream: DataFrame) -> DataFrame:
    """Measures of the original run over a (capped) record stream: failed, n, c,
    z (cells missing in the sample) and r under the underscore row key.

    Each record emits one row per key (present or null) besides its own. Only its own row
    carries its content, so the others leave each task as one row per dataset and key."""
    vrec = F.col("vrec")
    record = F.col("record")
    # Per-record values first, in their own projection, so the explode below
    # copies them instead of evaluating them once per key.
    per_record = (stream.select("uid", "bad", F.when(vrec.isNotNull(), text_record(vrec))
                                .alias("record"))
                  .select("uid", "bad",
                          F.when(record.isNotNull(), underscore_key(record)).alias("ukey"),
                          F.when(record.isNotNull(),
                                 F.size(F.map_filter(record, lambda k, v: v.isNotNull())))
                          .alias("filled"),
                          F.coalesce(F.map_keys(record), _empty_keys()).alias("keys")))
    keyed = per_record.select("uid", "bad", "ukey", "filled",
                              F.explode(F.concat(F.array(_no_key()), F.col("keys"))).alias("nk"))
    own = F.col("nk").isNull()
    keyed = keyed.withColumns({c: F.when(own, F.col(c)) for c in ("ukey", "filled")})
    groups = (keyed.groupBy("uid", "ukey", "nk")
              .agg(F.count("ukey").alias("cnt"), F.sum("filled").alias("filled"),
                   F.bool_or("bad").alias("bad")))
    primary = F.col("nk").isNull()
    per_uid = groups.groupBy("uid").agg(
        F.sum(F.when(primary, F.col("cnt"))).alias("n"),
        F.sum(F.when(primary & (F.col("cnt") > 1), F.col("cnt"))).alias("r"),
        F.sum(F.when(primary, F.col("filled"))).alias("filled"),
        F.count_distinct(F.col("nk")).alias("c"),
        F.coalesce(F.bool_or(F.when(primary, F.col("bad"))), F.lit(False)).alias("failed"))
    return per_uid.select(
        "uid", "failed", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        F.col("c").cast("long").alias("c"),
        (F.coalesce("n", F.lit(0)) * F.col("c") - F.coalesce("filled", F.lit(0)))
        .cast("long").alias("z"),
        F.coalesce("r", F.lit(0)).cast("long").alias("r"))


# Shapes of scalar text values, checked in this order.
VALUE_KINDS = [
    ("integer", r"^[+-]?[0-9]+$"),
    ("decimal", r"^[+-]?[0-9]*[.,][0-9]+([eE][+-]?[0-9]+)?$"),
    ("date", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$"),
    ("boolean", r"^(?i)(true|false)$"),
]
KIND_NAMES = ["integer", "decimal", "date", "boolean", "nested", "empty", "text"]


def value_kind(v):
    """Kind of one variant value: nested (JSON object or array), boolean (JSON
    true/false), integer or decimal (JSON number), or for strings the shape of
    the text (integer, decimal with point or comma, ISO date, true/false, empty
    or blank, other text). NULL for JSON null."""
    json_type = F.substring_index(F.schema_of_variant(v), "<", 1)
    text = F.try_variant_get(v, "$", "string")
    kind = F.when(F.is_variant_null(v), F.lit(None).cast("string"))
    kind = (kind.when(json_type.isin("OBJECT", "ARRAY"), "nested")
            .when(json_type == "BOOLEAN", "boolean")
            .when(json_type.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), "integer")
            .when(json_type.startswith("DECIMAL") | (json_type == "DOUBLE")
                  | (json_type == "FLOAT"), "decimal")
            .when(text.rlike(r"^\s*$"), "empty"))
    for name, pattern in VALUE_KINDS:
        kind = kind.when(text.rlike(pattern), name)
    return kind.otherwise("text")


def value_kinds(stream: DataFrame) -> DataFrame:
    """Per (uid, column): non-null cells, cells of each kind, the dominant kind
    (first in KIND_NAMES order on ties) and the share of cells of that kind."""
    cells = (stream.filter(F.col("vrec").isNotNull())
             .select("uid", F.explode("vrec").alias("column", "v"))
             .select("uid", "column", value_kind(F.col("v")).alias("kind")))
    counts = cells.groupBy("uid", "column").agg(
        F.count("kind").alias("non_null"),
        *[F.count_if(F.col("kind") == k).alias(k) for k in KIND_NAMES])
    ranked = F.array(*[F.struct(F.col(k).alias("n"), F.lit(-i).alias("order"),
                                F.lit(k).alias("kind")) for i, k in enumerate(KIND_NAMES)])
    top = F.array_max(ranked)
    return counts.select(
        "uid", "column", F.col("non_null").cast("long"),
        *[F.col(k).cast("long") for k in KIND_NAMES],
        F.when(F.col("non_null") > 0, top["kind"]).alias("dominant_kind"),
        F.when(F.col("non_null") > 0, top["n"] / F.col("non_null")).alias("dominant_share"))
