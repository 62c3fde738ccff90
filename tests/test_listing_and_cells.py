"""The portal's listing, incremental runs, cell checks, and runs that write, against
plain-Python versions."""

import collections
import datetime as dt
import json
import os
import re
import unicodedata

import pytest
from pyspark.sql import functions as F

import brute_force as bf
from catqual.functions.json_values import parse_items
from catqual.plans import  page_queries
from catqual.sources.tables import  PAGE_FETCHES_SCHEMA

AS_OF = dt.date(2022, 11, 15)
FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("body, items", [
    ('[{"a":"1"}]', 1), (' [{"a":[1]}, {}] \n', 2), ("[]", 0),
    ('[{"a":"1"}] x', None), ('[{"a":1}][{"b":2}]', None), ('[{"a":1}],[{"b":2}]', None),
    ('[{"a":1}],[]', None), ('[{"a":1}]] x', None), ("[null]", None), ('{"a":1}', None),
    ('[{"a":1}', None), ("", None), (None, None)])
def test_a_body_is_one_whole_array_of_objects(spark, body, items):
    row = parse_items(spark.createDataFrame([(body,)], "body string")).select(
        F.when(F.col("items").isNotNull(), F.size("items"))).first()
    assert row[0] == items


def page(offset, assets, status=200):
    body = json.dumps(assets) if status == 200 else None
    return (offset + 1, offset, 2, 1, dt.datetime(2022, 11, 15), status, body, None)


def asset(uid, updated="2022-01-01", **fields):
    return {"uid": uid, "audience": "public", "approval_status": "approved", "type": "dataset",
            "row_count": "100", "last_data_updated_date": updated, **fields}


def test_numbers_keep_their_text(spark, scratch):
    """Numbers stay as written, at the top and inside nested values, and strings are left alone."""
    written = ["1.50", "1e5", "-0.0", "1E+2", "12345678901234567890123", "0"]
    text = r'say \"1.50\": [2, 3.0]\\'
    row = "{" + ",".join(f'"n{i}" : {n} ' for i, n in enumerate(written)) + f''',"s":"{text}","t":"2.50","o":{{"b":[1.0,"1.0",{{"c":2.50}}],"a":-3.10}},"z":null,"y":true}}'''
    bodies = [f"[{row}]", '[{"a":01}]', '[{"a":1.}]', '[{"a":1}{"a":2}]', '[{"a":-}]', "[" + ",".join(['{"a":1.0,"b":"x, 5"}'] * 30_000) + "]"]
    rows = [(i, f"u{i}", 0, 1000, 1, dt.datetime(2022, 11, 1), 200, b, None) for i, b in enumerate(bodies)]
    spark.createDataFrame(rows, PAGE_FETCHES_SCHEMA).write.parquet(f"{scratch}/page_fetches.parquet")
    got = {}
    for r in page_queries.json_records(spark, scratch).collect():
        got.setdefault(r.uid, []).append(r.record)
    assert set(got) == {"u0", "u5"}
    assert got["u0"] == [{**{f"n{i}": n for i, n in enumerate(written)}, "s": 'say "1.50": [2, 3.0]\\', "t": "2.50",
                          "o": '{"a":-3.10,"b":[1.0,"1.0",{"c":2.50}]}', "z": None, "y": "true"}]
    assert len(got["u5"]) == 30_000 and all(r == {"a": "1.0", "b": "x, 5"} for r in got["u5"])
