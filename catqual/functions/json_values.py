"""Decoding landed page bodies.

A page body is a JSON array of row objects. It is parsed once, JVM-side, into
``array<map<string,variant>>``: the map keeps every top-level key exactly as sent
and the VARIANT keeps each value's JSON type. From a variant value we derive

* its *text*: a JSON string gives its characters, other values their compact
  JSON text, with object keys sorted; JSON null gives NULL;
* its *canonical form*: compact JSON of the value itself (strings quoted), so
  ``1`` and ``"1"`` stay different and nested objects compare by content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ITEMS_TYPE = "array<map<string,variant>>"

# Strict JSON: no single quotes, no NaN/Infinity tokens.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


# Marks number text inside parsed values: a Unicode noncharacter, which no text may contain.
_MARK = "\ufdd0"
_STRING = r'"(?:[^"\\]|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
# What lies before the next number, then the number; each match begins where the last one ended.
_NEXT_NUMBER = rf'\G((?:[^"0-9\-]|{_STRING})*+)({_NUMBER})(?=[\s,\]}}])'


def with_number_text(body: Column) -> Column:
    """A JSON text whose numbers are marked strings, so that parsing keeps them as written
    (1.50 stays 1.50). ``number_text`` takes the marks off again. Other text, and whatever is
    no valid number, stays as it is."""
    some = body.rlike(r"[:\[,]\s*-?[0-9]")
    return F.when(some, F.regexp_replace(body, _NEXT_NUMBER, f'$1"{_MARK}$2"')).otherwise(body)


def number_text(record: Column) -> Column:
    """Value texts of a record parsed from ``with_number_text``, with the numbers as they were written."""
    return F.transform_values(record, lambda k, v: F.when(
        v.contains(_MARK), F.regexp_replace(v, f'"{_MARK}([^"]*)"|^{_MARK}', "$1")).otherwise(v))


def parse_items(df: DataFrame, name: str = "items", body: Column | None = None) -> DataFrame:
    """Adds the body (column ``body`` by default) as an array of row maps; NULL unless
    all of it is one JSON array of objects (a JSON null element also makes it NULL).

    Spark's parser stops after the first complete value, so text after the array would
    pass. The body is therefore read as the first of two elements of an outer array:
    anything left behind it breaks that array or changes its length. The parsed value
    is a column of its own, so that Spark evaluates it once however often it is used."""
    outer = F.concat(F.lit("["), F.col("body") if body is None else body, F.lit(",[]]"))
    parsed = F.col("_parsed")
    whole = (F.size(parsed) == 2) & (F.size(parsed[1]) == 0)
    return (df.withColumn("_parsed", F.from_json(outer, f"array<{ITEMS_TYPE}>", JSON_OPTIONS))
            .withColumn(name, F.when(whole & F.forall(parsed[0], lambda x: x.isNotNull()),
                                     parsed[0]))
            .drop("_parsed"))


def value_text(v: Column) -> Column:
    """Text of one variant value: strings unchanged, other values as compact JSON
    with sorted object keys, JSON null as NULL."""
    return F.try_variant_get(v, "$", "string")


def value_canonical(v: Column) -> Column:
    """Canonical JSON of one variant value; NULL for JSON null or a NULL cell."""
    return F.when(v.isNotNull() & ~F.is_variant_null(v), F.to_json(v))


def text_record(vrec: Column) -> Column:
    """map<string,variant> -> map<string,string> of value texts."""
    return F.transform_values(vrec, lambda k, v: value_text(v))


def row_key(vrec: Column) -> Column:
    """Exact equality key of a record: its non-null entries as canonical JSON,
    sorted by key, so key order does not matter."""
    canon = F.map_filter(F.transform_values(vrec, lambda k, v: value_canonical(v)),
                         lambda k, v: v.isNotNull())
    return F.array_sort(F.map_entries(canon))


def null_keys(vrec: Column) -> Column:
    """Keys of a record that hold JSON null (or a NULL cell, for tables)."""
    return F.map_keys(F.map_filter(vrec, lambda k, v: v.isNull() | F.is_variant_null(v)))


def underscore_key(record: Column) -> Column:
    """Row key of the original run: the non-null value texts in ascending key
    order joined with '_' (so ('a_b','c') equals ('a','b_c'))."""
    entries = F.array_sort(F.map_entries(F.map_filter(record, lambda k, v: v.isNotNull())))
    return F.array_join(F.transform(entries, lambda e: e["value"]), "_")
