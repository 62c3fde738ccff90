"""Reference SQL (DuckDB dialect) of the queries whose result plain SQL can state.

Each constant is named after the query it checks and reads the tables as views
named ``asset_catalog``, ``page_fetches``, ``score_history`` and ``audit_log``.
The tests run them in DuckDB and compare with the Spark plans. Parameters are
the queries' defaults (run date 2022-11-15, snapshot 2022-07-18).
"""

from __future__ import annotations

from catqual.policy import CADENCE_DAYS
from catqual.sources.tables import CATALOG_FIELDS, SCORE_COLUMNS

_DECIMAL = r"\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*"
_POPULATED = " + ".join(f'("{c}" IS NOT NULL)::INT' for c in CATALOG_FIELDS)
_LIMIT = ("CASE lower(update_frequency) "
          + " ".join(f"WHEN '{k}' THEN {v}" for k, v in CADENCE_DAYS.items())
          + " ELSE 365 END")

_TYPED = f"""
cur AS (
  SELECT *, count(*) OVER (PARTITION BY uid) AS listing_rows
  FROM asset_catalog
  QUALIFY row_number() OVER (PARTITION BY uid ORDER BY listing_seq DESC) = 1
),
typed AS (
  SELECT cur.*,
    CASE WHEN regexp_full_match(row_count, '{_DECIMAL}')
         THEN TRY_CAST(trunc(TRY_CAST(trim(row_count, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE)) AS BIGINT)
    END AS declared_rows,
    CASE WHEN regexp_full_match(substr(last_data_updated_date, 1, 10), '\\d{{4}}-\\d{{2}}-\\d{{2}}')
         THEN TRY_CAST(try_strptime(substr(last_data_updated_date, 1, 10), '%Y-%m-%d') AS DATE)
    END AS updated_on,
    ({_POPULATED})::INT AS populated_fields
  FROM cur
),
eligible AS (
  SELECT * FROM typed
  WHERE audience = 'public' AND approval_status = 'approved' AND type = 'dataset'
    AND declared_rows IS NOT NULL AND declared_rows < 1000000
)"""

_FRESH = f"""
fresh AS (
  SELECT eligible.*, ({_LIMIT})::INT AS limit_days,
         (DATE '2022-11-15' - updated_on)::INT AS age_days
  FROM eligible
),
scored AS (
  SELECT fresh.*, (CASE WHEN age_days <= limit_days THEN 10 ELSE 0 END)::INT AS freshness
  FROM fresh
)"""

catalog_scan = f"""
WITH {_TYPED}
SELECT uid, name, owner, category, audience, approval_status, type, update_frequency,
       declared_rows, updated_on, populated_fields, listing_rows::BIGINT AS listing_rows
FROM typed
"""

eligible_datasets = f"""
WITH {_TYPED}
SELECT uid, owner, category, name, declared_rows FROM eligible
"""

catalog_funnel = f"""
WITH {_TYPED}
SELECT (SELECT count(*) FROM asset_catalog)::BIGINT AS listed_rows,
       (SELECT count(DISTINCT uid) FROM asset_catalog)::BIGINT AS listed_assets,
       (SELECT count(*) FROM eligible)::BIGINT AS eligible_assets
"""

catalog_batch = f"""
WITH {_TYPED},
ranked AS (SELECT uid, (row_number() OVER (ORDER BY uid) - 1)::INT AS position FROM eligible)
SELECT position, uid FROM ranked WHERE position >= 1 AND position < 50
"""

catalog_preview = f"""
WITH {_TYPED},
ranked AS (SELECT *, (row_number() OVER (ORDER BY uid) - 1)::INT AS position FROM eligible)
SELECT position, uid, name, owner, declared_rows FROM ranked WHERE position < 5
"""

metadata_coverage = f"""
WITH {_TYPED}
SELECT uid, populated_fields, 61 AS expected_fields, populated_fields / 61.0 AS share FROM typed
"""

page_plan = f"""
WITH {_TYPED}
SELECT uid, unnest(generate_series(0, greatest(declared_rows, 1) - 1, 1000))::BIGINT AS page_offset,
       1000 AS page_limit
FROM eligible
"""

freshness = f"""
WITH {_TYPED}, {_FRESH}
SELECT uid, updated_on, limit_days, age_days, freshness FROM scored
"""

traceability = f"""
WITH {_TYPED}
SELECT uid, populated_fields, round_even(10.0 * populated_fields / 61, 0)::INT AS traceability
FROM eligible
"""

availability = f"""
WITH {_TYPED}, {_FRESH}
SELECT uid, freshness, ((freshness + 10) // 2)::INT AS availability FROM scored
"""

stale_datasets = f"""
WITH {_TYPED}, {_FRESH}
SELECT uid, owner, update_frequency, updated_on, limit_days,
       (age_days - limit_days)::INT AS days_overdue
FROM scored WHERE freshness = 0
"""

freshness_by_cadence = f"""
WITH {_TYPED}, {_FRESH}
SELECT update_frequency, owner, count(*)::BIGINT AS datasets,
       count(*) FILTER (WHERE freshness = 10)::BIGINT AS fresh,
       (count(*) FILTER (WHERE freshness = 10))::DOUBLE / count(*) AS fresh_share,
       max(limit_days)::INT AS limit_days
FROM scored GROUP BY update_frequency, owner
"""

frequency_label_audit = f"""
WITH {_TYPED}
SELECT update_frequency AS label, count(*)::BIGINT AS assets, ({_LIMIT})::INT AS limit_days,
       coalesce(lower(update_frequency) IN ({", ".join(f"'{k}'" for k in CADENCE_DAYS)}), false)
         AS known
FROM typed GROUP BY update_frequency
"""

row_count_parse_audit = f"""
WITH {_TYPED}
SELECT uid, row_count,
       CASE WHEN row_count IS NULL THEN 'missing'
            WHEN trim(row_count) = '' THEN 'blank'
            ELSE 'unreadable' END AS problem
FROM typed WHERE row_count IS NULL OR NOT regexp_full_match(row_count, '{_DECIMAL}')
"""

catalog_field_fill = f"""
WITH {_TYPED}
""" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS field, count(*)::BIGINT AS assets, count("{c}")::BIGINT AS filled,
       count(*) FILTER (WHERE trim("{c}", ' ' || chr(9) || chr(10) || chr(13)) = '')::BIGINT AS blank,
       count("{c}") / count(*) AS share FROM typed""" for c in CATALOG_FIELDS)

listing_changes = f"""
WITH v AS (
  SELECT uid, count(DISTINCT listing_seq) AS versions, min(listing_seq) AS lo, max(listing_seq) AS hi
  FROM asset_catalog GROUP BY uid HAVING count(DISTINCT listing_seq) >= 2
),
f AS (SELECT DISTINCT a.* FROM asset_catalog a JOIN v ON a.uid = v.uid AND a.listing_seq = v.lo),
l AS (SELECT DISTINCT a.* FROM asset_catalog a JOIN v ON a.uid = v.uid AND a.listing_seq = v.hi)
SELECT v.uid, v.versions::BIGINT AS versions,
       ({" + ".join(f'(f."{c}" IS DISTINCT FROM l."{c}")::INT' for c in CATALOG_FIELDS)})::INT
         AS changed_fields
FROM v JOIN f ON f.uid = v.uid JOIN l ON l.uid = v.uid
"""

# ---------------------------------------------------------------- page fetches

_GOOD = """(http_status = 200 AND coalesce(json_valid(body), false)
            AND json_type(body) = 'ARRAY'
            AND coalesce(list_bool_and(list_transform(json_extract(body, '$[*]'),
                                                      lambda x: json_type(x) = 'OBJECT')), true))"""

_PAGES = f"""
att AS (SELECT DISTINCT ON (fetch_id) *, coalesce({_GOOD}, false) AS good FROM page_fetches),
pages AS (
  SELECT uid, page_offset, count(DISTINCT fetch_id)::BIGINT AS attempts, bool_or(good) AS good,
         max(page_limit) AS page_limit,
         arg_max(CASE WHEN good THEN fetch_id END,
                 CASE WHEN good THEN [attempt::BIGINT, epoch_us(fetched_at), fetch_id] END) AS fetch_id,
         arg_max(http_status, [attempt::BIGINT, epoch_us(fetched_at), fetch_id]) AS last_status
  FROM att GROUP BY uid, page_offset
),
chosen AS (
  SELECT pages.*, att.body, json_array_length(att.body)::INT AS records
  FROM pages LEFT JOIN att ON att.fetch_id = pages.fetch_id
)"""

landed_pages = f"""
WITH {_PAGES}
SELECT uid, page_offset, attempts, good, fetch_id, body, records FROM chosen
"""

failed_datasets = f"""
WITH {_PAGES}
SELECT uid, count(*)::BIGINT AS failed_pages, arg_min(last_status, page_offset) AS last_status,
       'fetch failed' AS message
FROM chosen WHERE NOT good GROUP BY uid
"""

retry_stats = f"""
WITH {_PAGES}
SELECT attempts, count(*)::BIGINT AS pages, count(*) FILTER (WHERE good)::BIGINT AS good_pages,
       count(*) FILTER (WHERE NOT good)::BIGINT AS failed_pages
FROM chosen GROUP BY attempts
"""

fetch_error_summary = f"""
WITH {_PAGES},
o AS (
  SELECT fetch_id, uid, CAST(fetched_at AS DATE) AS fetch_date,
         CASE WHEN good THEN 'ok' WHEN http_status = 200 THEN 'bad_body'
              WHEN http_status IS NULL THEN 'no_response'
              ELSE 'http_' || http_status::VARCHAR END AS outcome
  FROM att
)
SELECT fetch_date, outcome, count(DISTINCT fetch_id)::BIGINT AS attempts,
       count(DISTINCT uid)::BIGINT AS datasets
FROM o GROUP BY fetch_date, outcome
"""

declared_vs_fetched_rows = f"""
WITH {_TYPED}, {_PAGES},
per_uid AS (
  SELECT uid, coalesce(sum(records), 0)::BIGINT AS fetched_rows, bool_or(NOT good) AS failed
  FROM chosen GROUP BY uid
)
SELECT e.uid, e.declared_rows, p.fetched_rows, (p.fetched_rows - e.declared_rows)::BIGINT AS gap,
       p.failed
FROM eligible e JOIN per_uid p ON p.uid = e.uid
"""

orphan_fetches = f"""
WITH {_TYPED},
f AS (SELECT uid, count(DISTINCT fetch_id)::BIGINT AS attempts FROM page_fetches GROUP BY uid)
SELECT f.uid,
       CASE WHEN NOT EXISTS (SELECT 1 FROM asset_catalog a WHERE a.uid = f.uid) THEN 'unlisted'
            ELSE 'ineligible' END AS status,
       f.attempts
FROM f WHERE f.uid NOT IN (SELECT uid FROM eligible)
"""

missing_fetches = f"""
WITH {_TYPED}
SELECT uid, declared_rows FROM eligible
WHERE uid NOT IN (SELECT uid FROM page_fetches)
"""

_CELLS = """
recs AS (SELECT uid, unnest(json_extract(body, '$[*]')) AS obj FROM chosen WHERE good),
rows_per_uid AS (SELECT uid, count(*) AS rows FROM recs GROUP BY uid),
cells AS (SELECT uid, obj, unnest(json_keys(obj)) AS k FROM recs),
per_column AS (
  SELECT c.uid, c.k AS "column", count(*)::BIGINT AS present,
         count(*) FILTER (WHERE json_type(c.obj -> c.k) <> 'NULL')::BIGINT AS non_null,
         any_value(r.rows)::BIGINT AS rows
  FROM cells c JOIN rows_per_uid r ON r.uid = c.uid
  GROUP BY c.uid, c.k
)"""

dataset_columns = f"""
WITH {_PAGES}, {_CELLS}
SELECT uid, "column", present, non_null, rows FROM per_column
"""

null_profile = f"""
WITH {_PAGES}, {_CELLS}
SELECT uid, "column", (rows - non_null)::BIGINT AS null_count FROM per_column
"""

schema_drift = f"""
WITH {_PAGES}, {_CELLS},
sets AS (
  SELECT uid, list_sort(list_filter(json_keys(obj), lambda k: json_type(obj -> k) <> 'NULL')) AS ks
  FROM recs
),
cols AS (
  SELECT uid, count(*) AS columns, count(*) FILTER (WHERE non_null = rows) AS common
  FROM per_column GROUP BY uid
),
distinct_sets AS (SELECT uid, count(DISTINCT ks) AS key_sets FROM sets GROUP BY uid)
SELECT r.uid, r.rows::BIGINT AS rows, coalesce(c.columns, 0)::BIGINT AS columns,
       d.key_sets::BIGINT AS key_sets, coalesce(c.common, 0)::BIGINT AS common_columns
FROM rows_per_uid r JOIN distinct_sets d ON d.uid = r.uid LEFT JOIN cols c ON c.uid = r.uid
"""

audit_append = f"""
WITH {_TYPED}, {_PAGES},
st AS (SELECT uid, bool_or(NOT good) AS failed FROM chosen GROUP BY uid)
SELECT e.uid,
       CASE WHEN st.uid IS NULL THEN 'not fetched' WHEN st.failed THEN 'fetch failed'
            ELSE 'procesado' END AS message
FROM eligible e LEFT JOIN st ON st.uid = e.uid
"""

run_resume_plan = f"""
WITH {_TYPED}, {_PAGES},
planned AS (
  SELECT uid, unnest(generate_series(0, greatest(declared_rows, 1) - 1, 1000))::BIGINT AS page_offset
  FROM eligible
),
tried AS (SELECT * FROM chosen WHERE uid IN (SELECT uid FROM eligible)),
never AS (
  SELECT p.uid, p.page_offset, 'planned' AS reason FROM planned p
  WHERE NOT EXISTS (SELECT 1 FROM tried t WHERE t.uid = p.uid AND t.page_offset = p.page_offset)
),
retry AS (SELECT uid, page_offset, 'retry' AS reason FROM tried WHERE NOT good),
last_good AS (
  SELECT uid, max(page_offset) AS off, arg_max(records, page_offset) AS recs,
         arg_max(page_limit, page_offset) AS lim
  FROM tried WHERE good GROUP BY uid
),
cont AS (
  SELECT g.uid, (g.off + g.lim)::BIGINT AS page_offset, 'continue' AS reason FROM last_good g
  WHERE g.recs = g.lim
    AND NOT EXISTS (SELECT 1 FROM planned p WHERE p.uid = g.uid AND p.page_offset = g.off + g.lim)
    AND NOT EXISTS (SELECT 1 FROM tried t WHERE t.uid = g.uid AND t.page_offset = g.off + g.lim)
)
SELECT * FROM never UNION ALL SELECT * FROM retry UNION ALL SELECT * FROM cont
"""

_KIND = r"""CASE
      WHEN json_type(obj -> k) = 'NULL' THEN NULL
      WHEN json_type(obj -> k) IN ('OBJECT', 'ARRAY') THEN 'nested'
      WHEN json_type(obj -> k) = 'BOOLEAN' THEN 'boolean'
      WHEN json_type(obj -> k) IN ('BIGINT', 'UBIGINT') THEN 'integer'
      WHEN json_type(obj -> k) = 'DOUBLE' THEN 'decimal'
      WHEN regexp_full_match(obj ->> k, '\s*') THEN 'empty'
      WHEN regexp_full_match(obj ->> k, '[+-]?[0-9]+') THEN 'integer'
      WHEN regexp_full_match(obj ->> k, '[+-]?[0-9]*[.,][0-9]+([eE][+-]?[0-9]+)?') THEN 'decimal'
      WHEN regexp_full_match(obj ->> k,
           '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?') THEN 'date'
      WHEN lower(obj ->> k) IN ('true', 'false') THEN 'boolean'
      ELSE 'text' END"""

_KIND_NAMES = ["integer", "decimal", "date", "boolean", "nested", "empty", "text"]

column_value_types = f"""
WITH {_PAGES}, {_CELLS},
kinds AS (SELECT uid, k AS "column", {_KIND} AS kind FROM cells),
counts AS (
  SELECT uid, "column", count(kind)::BIGINT AS non_null,
         """ + ",\n         ".join(
    f"count(*) FILTER (WHERE kind = '{k}')::BIGINT AS {k}" for k in _KIND_NAMES) + """
  FROM kinds GROUP BY uid, "column"
),
ranked AS (
  SELECT uid, "column", kind, n,
         row_number() OVER (PARTITION BY uid, "column" ORDER BY n DESC, ord ASC) AS rn
  FROM (""" + "\n        UNION ALL ".join(
    f"SELECT uid, \"column\", '{k}' AS kind, {k} AS n, {i} AS ord FROM counts"
    for i, k in enumerate(_KIND_NAMES)) + """)
)
SELECT c.uid, c."column", c.non_null, """ + ", ".join(f"c.{k}" for k in _KIND_NAMES) + """,
       CASE WHEN c.non_null > 0 THEN r.kind END AS dominant_kind,
       CASE WHEN c.non_null > 0 THEN r.n / c.non_null END AS dominant_share
FROM counts c JOIN ranked r ON r.uid = c.uid AND r."column" = c."column" AND r.rn = 1
"""

streaming_fetch_monitor = f"""
WITH {_PAGES}
SELECT CAST(date_trunc('hour', fetched_at) AS TIMESTAMP) AS window_start,
       count(DISTINCT fetch_id)::BIGINT AS attempts,
       count(DISTINCT fetch_id) FILTER (WHERE NOT good)::BIGINT AS failed,
       count(DISTINCT uid)::BIGINT AS datasets
FROM att GROUP BY 1
"""

# ---------------------------------------------------------------- history

_REBUCKET = """CASE
  WHEN run_date >= DATE '2022-07-18' AND run_date < DATE '2022-08-28' THEN DATE '2022-07-18'
  WHEN run_date > DATE '2022-05-31' AND run_date < DATE '2022-07-18' THEN DATE '2022-07-15'
  WHEN run_date >= DATE '2022-08-29' THEN DATE '2022-08-27'
  ELSE run_date END"""

_HISTORY_COLUMNS = ["uid", "owner", "category", "name", "row_count", "updated_on",
                    *SCORE_COLUMNS]
_TIE = ", ".join(f"{c} ASC NULLS FIRST" for c in
                 ["completeness", "freshness", "traceability", "uniqueness", "availability",
                  "portability", "credibility", "conformity", "understandability",
                  "consistency", "accuracy", "owner", "category", "name", "row_count",
                  "updated_on"])
_OVERALL = ("(" + " + ".join(f"coalesce({c}, 0)" for c in SCORE_COLUMNS) + ")::DOUBLE / "
            "nullif(" + " + ".join(f"({c} IS NOT NULL)::INT" for c in SCORE_COLUMNS) + ", 0)")

snapshot_rebucket = f"""
SELECT {", ".join(_HISTORY_COLUMNS)}, {_REBUCKET} AS run_date FROM score_history
"""

snapshot_counts = f"""
WITH r AS (SELECT run_date AS d0, {_REBUCKET} AS d1 FROM score_history),
b AS (SELECT d0 AS run_date, count(*) AS n FROM r GROUP BY d0),
a AS (SELECT d1 AS run_date, count(*) AS n FROM r GROUP BY d1)
SELECT coalesce(b.run_date, a.run_date) AS run_date, coalesce(b.n, 0)::BIGINT AS rows_before,
       coalesce(a.n, 0)::BIGINT AS rows_after
FROM b FULL JOIN a ON b.run_date IS NOT DISTINCT FROM a.run_date
"""

snapshot_slice = f"""
SELECT * FROM ({snapshot_rebucket}) WHERE run_date = DATE '2022-07-18'
"""

repeat_scorings = f"""
SELECT uid, count(*)::BIGINT AS scorings FROM ({snapshot_slice})
GROUP BY uid ORDER BY scorings DESC, uid ASC
"""

dataset_history = """
WITH top AS (SELECT uid FROM score_history GROUP BY uid ORDER BY count(*) DESC, uid ASC LIMIT 1)
SELECT * FROM score_history WHERE uid = (SELECT uid FROM top)
"""

history_dedupe = f"""
SELECT uid, run_date, scorings, owner, category, name, row_count, updated_on,
       {", ".join(SCORE_COLUMNS)}
FROM (
  SELECT *, count(*) OVER (PARTITION BY uid, run_date)::BIGINT AS scorings,
         row_number() OVER (PARTITION BY uid, run_date ORDER BY {_TIE}) AS rn
  FROM score_history)
WHERE rn = 1
"""

latest_scores = f"""
WITH dated AS (SELECT * FROM score_history WHERE run_date IS NOT NULL),
last AS (SELECT uid, max(run_date) AS run_date FROM dated GROUP BY uid)
SELECT uid, run_date, scorings, {", ".join(SCORE_COLUMNS)}
FROM (
  SELECT d.*, count(*) OVER (PARTITION BY d.uid)::BIGINT AS scorings,
         row_number() OVER (PARTITION BY d.uid ORDER BY {_TIE}) AS rn
  FROM dated d JOIN last l ON d.uid = l.uid AND d.run_date = l.run_date)
WHERE rn = 1
"""

score_trend = f"""
WITH d AS (SELECT DISTINCT * FROM score_history WHERE run_date IS NOT NULL),
m AS (SELECT uid, run_date, avg({_OVERALL}) AS mean_score FROM d GROUP BY uid, run_date)
SELECT uid, run_date, mean_score,
       lag(run_date) OVER (PARTITION BY uid ORDER BY run_date) AS prev_run_date,
       mean_score - lag(mean_score) OVER (PARTITION BY uid ORDER BY run_date) AS change
FROM m
"""

score_distribution = "\nUNION ALL\n".join(
    f"""SELECT run_date, '{c}' AS score, {c} AS value, count(*)::BIGINT AS rows
FROM score_history WHERE run_date IS NOT NULL GROUP BY run_date, {c}""" for c in SCORE_COLUMNS)

new_and_dropped_datasets = """
WITH p AS (SELECT DISTINCT uid, run_date FROM score_history WHERE run_date IS NOT NULL),
d AS (SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS prev
      FROM (SELECT DISTINCT run_date FROM p)),
s AS (SELECT * FROM d WHERE prev IS NOT NULL)
SELECT s.run_date, p.uid, 'new' AS status FROM s JOIN p ON p.run_date = s.run_date
WHERE NOT EXISTS (SELECT 1 FROM p q WHERE q.uid = p.uid AND q.run_date = s.prev)
UNION ALL
SELECT s.run_date, p.uid, 'dropped' AS status FROM s JOIN p ON p.run_date = s.prev
WHERE NOT EXISTS (SELECT 1 FROM p q WHERE q.uid = p.uid AND q.run_date = s.run_date)
"""

# ---------------------------------------------------------------- audit

audit_distinct_count = """
SELECT count(*)::BIGINT AS distinct_entries FROM (SELECT DISTINCT uid, message FROM audit_log)
"""

audit_error_summary = """
SELECT lower(trim(rtrim(split_part(message, chr(10), 1), chr(13)), ' ')) AS kind,
       count(*)::BIGINT AS entries, count(DISTINCT lower(trim(uid, ' ')))::BIGINT AS datasets
FROM audit_log WHERE uid <> 'inicio'
GROUP BY 1
"""

QUERIES = {
    name: value for name, value in dict(globals()).items()
    if not name.startswith("_") and isinstance(value, str) and name not in ("annotations",)
}
