"""Plain-Python versions of the scoring rules, for small test tables only.

They read whole tables into memory and loop row by row, which is the point:
they share no code with the Spark plans and state each rule the simple way.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import pyarrow.parquet as pq

DECIMAL = re.compile(r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$")
LIMITS = {"anual": 365, "trienio": 1095, "semestral": 180, "trimestral": 90,
          "semanal": 8, "mensual": 30}
SCORES = ["completeness", "credibility", "freshness", "traceability", "availability",
          "conformity", "understandability", "portability", "consistency", "accuracy",
          "uniqueness"]


def rows(path):
    return pq.read_table(path).to_pylist()


def declared(text):
    if text is None or not DECIMAL.match(text):
        return None
    value = float(text)
    if math.isinf(value) or math.isnan(value):
        return None
    return int(value)


def iso_date(text):
    if text is None:
        return None
    head = text[:10]
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", head):
        return None
    try:
        return dt.date.fromisoformat(head)
    except ValueError:
        return None


def current_catalog(catalog_rows):
    cur, counts = {}, {}
    for r in catalog_rows:
        counts[r["uid"]] = counts.get(r["uid"], 0) + 1
        if r["uid"] not in cur or r["listing_seq"] > cur[r["uid"]]["listing_seq"]:
            cur[r["uid"]] = r
    out = {}
    for uid, r in cur.items():
        populated = sum(1 for k, v in r.items() if k != "listing_seq" and v is not None)
        out[uid] = dict(r, declared_rows=declared(r["row_count"]),
                        updated_on=iso_date(r["last_data_updated_date"]),
                        populated_fields=populated, listing_rows=counts[uid])
    return out


def is_eligible(r):
    return (r["audience"] == "public" and r["approval_status"] == "approved"
            and r["type"] == "dataset" and r["declared_rows"] is not None
            and r["declared_rows"] < 1_000_000)


class _Num(str):
    """A JSON number kept as the text it was written with."""


def parse_body(body):
    """List of records (dict key -> ('s', str) | ('n', text) | ('b', bool) |
    ('j', canonical json) | None) or None when not a JSON array of objects."""
    if body is None:
        return None
    try:
        value = json.loads(body, parse_float=_Num, parse_int=_Num)
    except ValueError:
        return None
    if not isinstance(value, list) or not all(isinstance(x, dict) for x in value):
        return None
    return [{k: _typed(v) for k, v in obj.items()} for obj in value]


def _plain(v):
    if isinstance(v, _Num):
        return json.loads(v)
    if isinstance(v, dict):
        return {k: _plain(x) for k, x in v.items()}
    if isinstance(v, list):
        return [_plain(x) for x in v]
    return v


def _typed(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return ("b", "true" if v else "false")
    if isinstance(v, _Num):
        return ("n", str(v))
    if isinstance(v, str):
        return ("s", v)
    return ("j", json.dumps(_plain(v), sort_keys=True, separators=(",", ":"),
                            ensure_ascii=False))


def text_of(tv):
    return None if tv is None else tv[1]


def page_results(fetch_rows):
    """(uid, page_offset) -> dict(attempts, good, fetch_id, body, items, last_status)."""
    by_page = {}
    for r in fetch_rows:
        by_page.setdefault((r["uid"], r["page_offset"]), {})[r["fetch_id"]] = r
    out = {}
    for key, atts in by_page.items():
        parsed = {fid: (parse_body(a["body"]) if a["http_status"] == 200 else None)
                  for fid, a in atts.items()}
        good = [a for fid, a in atts.items() if parsed[fid] is not None]
        best = max(good, key=lambda a: (a["attempt"], a["fetched_at"], a["fetch_id"])) if good else None
        last = max(atts.values(), key=lambda a: (a["attempt"], a["fetched_at"], a["fetch_id"]))
        out[key] = dict(attempts=len(atts), good=best is not None,
                        fetch_id=best["fetch_id"] if best else None,
                        body=best["body"] if best else None,
                        items=parsed[best["fetch_id"]] if best else None,
                        last_status=last["http_status"])
    return out


def records(pages):
    """uid -> list of (row_pos, record) in row_pos order."""
    out = {}
    for (uid, off), p in pages.items():
        if p["good"]:
            for i, rec in enumerate(p["items"]):
                out.setdefault(uid, []).append((off + i, rec))
    for uid in out:
        out[uid].sort(key=lambda x: x[0])
    return out


def exact_key(rec):
    return tuple(sorted((k, v) for k, v in rec.items() if v is not None))


def underscore_key(rec):
    return "_".join(text_of(rec[k]) for k in sorted(rec) if rec[k] is not None)


def measure(recs, key=exact_key):
    n = len(recs)
    cols = set()
    filled = 0
    counts = {}
    for _, rec in recs:
        cols.update(rec.keys())
        filled += sum(1 for v in rec.values() if v is not None)
        k = key(rec)
        counts[k] = counts.get(k, 0) + 1
    r = sum(c for c in counts.values() if c > 1)
    c = len(cols)
    return dict(n=n, c=c, z=n * c - filled, r=r)


def fetch_status(pages):
    out = {}
    for (uid, _), p in pages.items():
        out[uid] = out.get(uid, False) or not p["good"]
    return out


def freshness(r, as_of):
    label = r["update_frequency"]
    limit = LIMITS.get(label.lower(), 365) if label is not None else 365
    if r["updated_on"] is None:
        return 0, limit, None
    age = (as_of - r["updated_on"]).days
    return (10 if age <= limit else 0), limit, age


def trunc_div(a, b):
    q = abs(a) // abs(b)
    return q if (a >= 0) == (b > 0) else -q


def report(catalog_rows, fetch_rows, as_of, compat=False, uids=None):
    cur = current_catalog(catalog_rows)
    pages = page_results(fetch_rows)
    recs = records(pages)
    failed = fetch_status(pages)
    out = {}
    for uid, r in cur.items():
        if not is_eligible(r) or uid not in failed or failed[uid]:
            continue
        if uids is not None and uid not in uids:
            continue
        rs = recs.get(uid, [])
        if compat:
            rs = rs[:1000]
            m = measure(rs, underscore_key)
        else:
            m = measure(rs)
        N = r["declared_rows"]
        if compat:
            comp = 0 if (N < 50 or m["c"] == 0) else 10 - trunc_div(10 * m["z"], N * m["c"])
            uniq = 10 if m["n"] == 0 else 10 - trunc_div(10 * m["r"], m["n"])
        else:
            comp = 0 if (N < 50 or m["n"] == 0 or m["c"] == 0) else \
                max(0, min(10, 10 - (10 * m["z"]) // (m["n"] * m["c"])))
            uniq = 10 if m["n"] == 0 else max(0, min(10, 10 - (10 * m["r"]) // m["n"]))
        fresh, _, _ = freshness(r, as_of)
        trace = min(10, round(10 * r["populated_fields"] / 61))
        out[uid] = dict(uid=uid, owner=r["owner"], category=r["category"], name=r["name"],
                        declared_rows=N, updated_on=r["updated_on"], completeness=comp,
                        credibility=10, freshness=fresh, traceability=trace,
                        availability=(fresh + 10) // 2, conformity=10, understandability=10,
                        portability=trunc_div(comp + 10, 2), consistency=10, accuracy=10,
                        uniqueness=uniq)
    return out


def compat_batch(catalog_rows, skip=1, take=49):
    cur = current_catalog(catalog_rows)
    eligible = sorted((u for u, r in cur.items() if is_eligible(r)),
                      key=lambda s: s.encode("utf-8"))
    return {u: i for i, u in enumerate(eligible) if skip <= i < skip + take}
