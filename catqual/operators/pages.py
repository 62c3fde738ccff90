"""Landed page attempts -> one final result per page -> dataset records.

A page is ``(uid, page_offset)``. The portal may have been asked for a page
several times (retries after 5xx, 429 or timeouts) and the landing may hold the
same attempt twice (identical rows, same ``fetch_id``). An attempt is *good* when
``http_status = 200`` and its body is a JSON array of objects.

``page_results`` gathers each page's attempts in one shuffle, parses each body
once after it, and keeps per page the good attempt with the greatest attempt
number (then the latest ``fetched_at``, then the greatest ``fetch_id``). Pages are small groups, so the
shuffle on ``(uid, page_offset)`` has no hot key even when one dataset holds a
large share of all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catqual.functions.json_values import parse_items, with_number_text


def good_attempt(status: Column, items: Column) -> Column:
    return F.coalesce((status == 200) & items.isNotNull(), F.lit(False))


def attempts(fetches: DataFrame) -> DataFrame:
    """One row per landed attempt row with ``items`` (parsed body) and ``good``."""
    return parse_items(fetches).withColumn(
        "good", good_attempt(F.col("http_status"), F.col("items")))


def outcome_label(status: Column, good: Column) -> Column:
    """'ok', 'bad_body' (200 but not a JSON array of objects), 'no_response' or
    'http_<status>'."""
    return (F.when(good, "ok")
            .when(status == 200, "bad_body")
            .when(status.isNull(), "no_response")
            .otherwise(F.concat(F.lit("http_"), status.cast("string"))))


def page_results(fetches: DataFrame, with_body: bool = False, detail: bool = False, with_order: bool = False,
                 keys: tuple[str, ...] = ("uid", "page_offset"), numbers_as_text: bool = False) -> DataFrame:
    """One row per page (per value of ``keys``): good (some attempt is good), the
    chosen good attempt's fetch_id and parsed items (and body if asked) and records in it.

    Attempts are gathered per page first (a page has a handful of attempts, and
    ``collect_set`` drops landed copies map-side), so the shuffle carries raw
    bodies, which are smaller than parsed ones. Each body of a 200 response is then
    parsed once, spread over all page partitions, and the best attempt is picked
    without a second shuffle.

    ``detail`` adds attempts (distinct fetch_ids), page_limit and last_status
    (http_status of the page's greatest attempt). ``with_order`` adds the chosen attempt's number
    and time, by which results of several landings can be ranked. ``numbers_as_text`` keeps numbers as
    they were written, for ``json_values.number_text``.
    """
    fields = ["attempt", "fetched_at", "fetch_id", "http_status", "body", "page_limit"]
    # The page key is always set; saying so up front keeps every use of the page
    # results in one plan identical, so Spark shares one scan and shuffle.
    keyed = fetches
    for key in keys:
        keyed = keyed.filter(F.col(key).isNotNull())
    gathered = (keyed.select(*keys, F.struct(*fields).alias("a"))
                .groupBy(*keys).agg(F.collect_set("a").alias("_atts")))
    tried = gathered.select(*keys, F.explode("_atts").alias("a")).select(*keys, "a.*")
    body = with_number_text(F.col("body")) if numbers_as_text else F.col("body")
    parsed = parse_items(tried, body=F.when(F.col("http_status") == 200, body))

    order = F.struct("attempt", "fetched_at", "fetch_id")
    kept = ["fetch_id", "items", *(["body"] if with_body else []), *(["attempt", "fetched_at"] if with_order else [])]
    aggs = [F.max_by(F.struct(*kept), F.when(F.col("items").isNotNull(), order)).alias("_best")]
    if detail:
        aggs += [F.size(F.collect_set("fetch_id")).cast("long").alias("attempts"),
                 F.max("page_limit").alias("page_limit"),
                 F.max_by("http_status", order).alias("last_status")]
    best = F.col("_best")
    return parsed.groupBy(*keys).agg(*aggs).select(
        *keys, best.isNotNull().alias("good"), *[best[c].alias(c) for c in kept],
        F.when(best.isNotNull(), F.size(best["items"])).cast("int").alias("records"),
        *(["attempts", "page_limit", "last_status"] if detail else []))


def dataset_fetch_status(pages: DataFrame) -> DataFrame:
    """Per uid: pages, failed_pages, fetched_rows (records in good pages) and
    failed (some page without a good attempt)."""
    return (pages.groupBy("uid")
            .agg(F.count(F.lit(1)).alias("pages"),
                 F.count_if(~F.col("good")).alias("failed_pages"),
                 F.coalesce(F.sum("records"), F.lit(0)).cast("long").alias("fetched_rows"))
            .withColumn("failed", F.col("failed_pages") > 0))


def resume_plan(eligible: DataFrame, pages: DataFrame, page_size: int) -> DataFrame:
    """Requests still needed, from landed state only: planned pages never tried
    ('planned'), pages of eligible datasets tried but never good ('retry'), and
    the page after a dataset's last good page when that page was full and the
    next one is neither planned nor tried ('continue'). ``pages`` needs the
    ``detail`` columns of ``page_results``."""
    from catqual.operators.catalog import plan_pages
    planned = plan_pages(eligible, page_size).select("uid", "page_offset")
    tried = (pages.join(eligible.select("uid"), "uid", "left_semi")
             .select("uid", "page_offset", "good", "records", "page_limit"))
    never_tried = (planned.join(tried.select("uid", "page_offset"), ["uid", "page_offset"],
                                "left_anti")
                   .withColumn("reason", F.lit("planned")))
    retry = (tried.filter(~F.col("good")).select("uid", "page_offset")
             .withColumn("reason", F.lit("retry")))
    last_good = (tried.filter(F.col("good")).groupBy("uid")
                 .agg(F.max_by(F.struct("page_offset", "records", "page_limit"),
                               F.col("page_offset")).alias("g"))
                 .filter(F.col("g.records") == F.col("g.page_limit"))
                 .select("uid", (F.col("g.page_offset") + F.col("g.page_limit"))
                         .alias("page_offset")))
    known = planned.unionByName(tried.select("uid", "page_offset"))
    cont = (last_good.join(known, ["uid", "page_offset"], "left_anti")
            .withColumn("reason", F.lit("continue")))
    return never_tried.unionByName(retry).unionByName(cont)
