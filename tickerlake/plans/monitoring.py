"""Extraction-quality reports over the stored provider responses.

These jobs explain what the loaders did: which items were flattened, which
were rejected and why, which lost their key to an earlier arrival, which
arrived late, how listings changed and which payload keys drifted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlake.functions import is_truthy, json_kind, match_key, parse_instant
from tickerlake.operators.loading import drop_copies
from tickerlake.plans import payloads
from tickerlake.plans.ingest import (
    RESPONSE_STORES,
    company_docs_cte,
    new_indicators,
    new_quotes,
    quote_appended_cte,
    quote_items_cte,
    quote_key_winners,
)
from tickerlake.plans.staging import INDICATOR_COLUMNS, INDICATOR_FIELDS
from tickerlake.session import cut_lineage, load

# Width, in seq units, of the arrival buckets used for running maxima.
SEQ_BUCKET = 1 << 16


def _string(item, key: str):
    v = F.variant_get(item, f"$.{key}", "variant")
    return F.when(json_kind(v) == "string", F.try_variant_get(v, "$", "string"))


def extract_quotes(responses: DataFrame, *columns: str) -> DataFrame:
    """Every item of accepted quote responses, flattened and typed, without
    validation or de-duplication (copies of a response count once). ``columns``
    of the response may be added."""
    items = payloads.quote_items(responses)
    item = F.col("__item")
    price = F.variant_get(item, "$.regularMarketPrice", "variant")
    out = items.select(
        "seq", "pos", "request_symbol", "fetched_at",
        is_truthy(F.variant_get(item, "$.error", "variant")).alias("failed"),
        _string(item, "symbol").alias("symbol"),
        F.when(json_kind(price) == "number", F.try_variant_get(price, "$", "double")).alias("price"),
        parse_instant(_string(item, "regularMarketTime")).alias("time"),
        _string(item, "shortName").alias("shortName"),
        _string(item, "longName").alias("longName"),
        _string(item, "logourl").alias("logourl"), *columns,
    )
    return drop_copies(out, ["seq", "pos"])


def request_latency(responses: DataFrame) -> DataFrame:
    """Per run date and requested symbol, how many seconds after its quotes' own time a response was fetched."""
    quotes = extract_quotes(responses, "run_date").where("not failed and time is not null")
    delay = (F.unix_micros(F.col("fetched_at").cast("timestamp")) - F.unix_micros("time")) / 1e6
    return quotes.groupBy("run_date", "request_symbol").agg(
        F.count(F.lit(1)).alias("quotes"), F.min(delay).alias("min_delay"), F.avg(delay).alias("mean_delay"),
        F.max(delay).alias("max_delay"))


def reject_summary(rejects: DataFrame) -> DataFrame:
    return rejects.groupBy("source", "stage").agg(F.count(F.lit(1)).alias("rejects"))


def duplicate_quotes(responses: DataFrame, quotes: DataFrame) -> DataFrame:
    """Valid dated items that lost their (symbol, time) key, with the winner:
    the earliest valid item, or the stored row that already held it."""
    cand, winners = quote_key_winners(responses, quotes)
    w = winners.select(
        "__k", "__t", F.col("stored").alias("__stored"), F.col("seq").alias("winner_seq"),
        F.col("pos").alias("winner_pos"), F.col("id").alias("winner_id"),
    )
    joined = cand.select("__k", "__t", "seq", "pos", "symbol", "regularMarketTime").join(w, on=["__k", "__t"])
    losers = joined.where(
        F.col("__stored") | (F.col("seq") != F.col("winner_seq")) | (F.col("pos") != F.col("winner_pos"))
    )
    out = losers.select(
        "seq", "pos", "symbol", "regularMarketTime",
        F.when(~F.col("__stored"), F.col("winner_seq")).alias("winner_seq"),
        F.when(~F.col("__stored"), F.col("winner_pos")).alias("winner_pos"),
        F.when(F.col("__stored"), F.col("winner_id")).alias("winner_id"),
    )
    return drop_copies(out, ["seq", "pos"])


def prefix_max_before(df: DataFrame, key: str, order: str, value: str, out: str,
                      bucket: int = SEQ_BUCKET) -> DataFrame:
    """Adds ``out``: the greatest ``value`` among rows of the same ``key``
    with a strictly lower ``order``.

    Computed in two levels so a key holding a large share of the rows is
    not one window partition: a running maximum over per-(key, bucket)
    maxima carries earlier buckets in, and a window per (key, bucket) covers
    the rows inside a bucket.
    """
    b = df.withColumn("__b", F.floor(F.col(order) / F.lit(bucket)))
    per_bucket = b.groupBy(key, "__b").agg(F.max(value).alias("__bm"))
    earlier = Window.partitionBy(key).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(key, "__b", F.max("__bm").over(earlier).alias("__carry"))
    inside = Window.partitionBy(key, "__b").orderBy(F.col(order)).rangeBetween(Window.unboundedPreceding, -1)
    within = b.withColumn("__in", F.max(value).over(inside))
    joined = within.join(carry, on=[key, "__b"], how="left")
    return joined.withColumn(out, F.greatest("__carry", "__in")).drop("__b", "__carry", "__in")


def late_quotes(responses: DataFrame) -> DataFrame:
    """Valid items older than a valid item of the same symbol that arrived
    earlier (lower seq)."""
    good, _ = payloads.quote_candidates(responses)
    items = drop_copies(good, ["seq", "pos"]).select(
        "seq", "pos", "symbol", parse_instant("regularMarketTime").alias("time")
    ).where(F.col("time").isNotNull()).withColumn("__k", match_key("symbol"))
    with_prev = prefix_max_before(items, "__k", "seq", "time", "newest_before")
    return with_prev.where(F.col("time") < F.col("newest_before")).select(
        "seq", "pos", "symbol", "time", "newest_before"
    )


def listing_changes(responses: DataFrame) -> DataFrame:
    """Symbols added to or removed from each page between consecutive
    accepted listing responses (exact text, repeats once)."""
    elems = payloads.listing_elements(responses)
    pages = drop_copies(
        payloads.accepted_listings(responses).select("page", "seq"), ["page", "seq"]
    )
    prev = Window.partitionBy("page").orderBy("seq")
    pairs = pages.withColumn("prev_seq", F.lag("seq").over(prev)).where(F.col("prev_seq").isNotNull())
    symbols = elems.where(F.col("kind") == "string").select("seq", "symbol").distinct()
    cur = pairs.join(symbols, on="seq")
    before = pairs.join(symbols.withColumnRenamed("seq", "prev_seq"), on="prev_seq")
    keys = ["page", "seq", "prev_seq", "symbol"]
    added = cur.select(*keys).join(before.select(*keys), on=keys, how="left_anti").withColumn("change", F.lit("added"))
    removed = before.select(*keys).join(cur.select(*keys), on=keys, how="left_anti").withColumn(
        "change", F.lit("removed"))
    return added.unionByName(removed).select("page", "seq", "prev_seq", "symbol", "change")


def unknown_payload_keys(responses: DataFrame) -> DataFrame:
    """Keys of unfailed quote items that the staging quote table does not know."""
    items = drop_copies(payloads.quote_items(responses), ["seq", "pos"])
    item = F.col("__item")
    keys = F.map_keys(F.try_variant_get(item, "$", "map<string,variant>"))
    unfailed = items.where(~is_truthy(F.variant_get(item, "$.error", "variant")))
    known = F.array(*[F.lit(k) for k in payloads.QUOTE_KEYS])
    exploded = unfailed.select("seq", F.explode(F.array_except(keys, known)).alias("key"))
    return exploded.groupBy("key").agg(F.count(F.lit(1)).alias("items"), F.min("seq").alias("first_seq"))


def run_report(responses: DataFrame, quotes: DataFrame) -> DataFrame:
    """Per run date: responses, failed responses, items, failed and invalid
    items, and items appended by one load over all responses. The load parses
    the responses; what it found in them is counted too."""
    step = new_quotes(responses, quotes)
    (found,) = step.cached
    per_seq = responses.select("seq", "run_date").distinct()
    resp = per_seq.groupBy("run_date").agg(F.count(F.lit(1)).alias("responses"))
    items = drop_copies(found.where("pos is not null").select("seq", "pos", "run_date"), ["seq", "pos"])
    n_items = items.groupBy("run_date").agg(F.count(F.lit(1)).alias("items"))
    rej = step.rejects.join(per_seq, on="seq")
    stages = rej.groupBy("run_date").agg(
        F.count(F.when(F.col("stage") == "response", 1)).alias("failed_responses"),
        F.count(F.when(F.col("stage") == "item", 1)).alias("failed_items"),
        F.count(F.when(F.col("stage") == "validate", 1)).alias("invalid_items"),
    )
    appended = step.rows.groupBy("run_date").agg(F.count(F.lit(1)).alias("appended"))
    out = resp
    for part in (n_items, stages, appended):
        out = out.join(part, on="run_date", how="left")
    counts = ["failed_responses", "items", "failed_items", "invalid_items", "appended"]
    report = cut_lineage(out.select(
        "run_date", "responses", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts]))
    step.release()
    return report


def indicator_drift(info: DataFrame) -> DataFrame:
    """Indicator fields that changed for a ticker between the two latest
    refresh runs (NULL against a value counts as a change)."""
    dates = [r["run_date"] for r in info.select("run_date").distinct().orderBy(F.desc("run_date")).limit(2).collect()]
    if len(dates) < 2:
        return info.sparkSession.createDataFrame([], "ticker string, field string, run_date date")
    def run(d):
        rows = new_indicators(info.where(F.col("run_date") == F.lit(d))).rows
        return rows.select(match_key("symbol").alias("__k"), "symbol", *INDICATOR_COLUMNS)

    latest, previous = run(dates[0]), run(dates[1])
    prev = previous.select("__k", *[F.col(c).alias("__p_" + c) for c in INDICATOR_COLUMNS])
    both = latest.join(prev, on="__k")
    changed = F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col("__p_" + c)), F.lit(c)) for c in INDICATOR_COLUMNS
    ])
    return both.select(
        F.col("symbol").alias("ticker"), F.explode(F.filter(changed, lambda x: x.isNotNull())).alias("field"),
        F.lit(dates[0]).cast("date").alias("run_date"),
    )


# -- runners -------------------------------------------------------------------------
def _all_rejects(spark: SparkSession, folder: str) -> DataFrame:
    r = {name: load(spark, folder, name) for name in RESPONSE_STORES}
    return payloads.all_rejects(r["symbol_lists"], r["quote_responses"], r["company_info"], r["dividend_series"])


def run_extract_quotes(spark: SparkSession, folder: str) -> DataFrame:
    return extract_quotes(load(spark, folder, "quote_responses"))


def run_reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reject_summary(_all_rejects(spark, folder))


def run_duplicate_quotes(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_quotes(load(spark, folder, "quote_responses"), load(spark, folder, "stock_quotes"))


def run_late_quotes(spark: SparkSession, folder: str) -> DataFrame:
    return late_quotes(load(spark, folder, "quote_responses"))


def run_listing_changes(spark: SparkSession, folder: str) -> DataFrame:
    return listing_changes(load(spark, folder, "symbol_lists"))


def run_request_latency(spark: SparkSession, folder: str) -> DataFrame:
    return request_latency(load(spark, folder, "quote_responses"))


def run_unknown_payload_keys(spark: SparkSession, folder: str) -> DataFrame:
    return unknown_payload_keys(load(spark, folder, "quote_responses"))


def run_run_report(spark: SparkSession, folder: str) -> DataFrame:
    return run_report(load(spark, folder, "quote_responses"), load(spark, folder, "stock_quotes"))


def run_indicator_drift(spark: SparkSession, folder: str) -> DataFrame:
    return indicator_drift(load(spark, folder, "company_info"))


# -- reference SQL (DuckDB, with its own JSON parser) ------------------------------------
_ACCEPTED_ITEMS_CTE = """
r AS (SELECT DISTINCT ON (seq) * FROM quote_responses),
ok AS (
  SELECT seq, request_symbol, fetched_at, body::JSON AS j FROM r
  WHERE error IS NULL AND body IS NOT NULL AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'
    AND coalesce(json_type(body::JSON, '$.error'), 'NULL') = 'NULL'
    AND json_type(body::JSON, '$.results') = 'ARRAY'),
items AS (
  SELECT seq, request_symbol, fetched_at, CAST(p AS INTEGER) AS pos,
         json_extract(j, '$.results[' || p || ']') AS item
  FROM ok, range(CAST(json_array_length(j, '$.results') AS BIGINT)) t(p))
"""

_TRUTHY = """
CASE json_type(item, '$.error')
  WHEN 'BOOLEAN' THEN json_extract(item, '$.error')::BOOLEAN
  WHEN 'VARCHAR' THEN length(json_extract_string(item, '$.error')) > 0
  WHEN 'ARRAY' THEN json_array_length(item, '$.error') > 0
  WHEN 'OBJECT' THEN len(json_keys(item, '$.error')) > 0
  WHEN 'NULL' THEN false
  WHEN 'BIGINT' THEN json_extract(item, '$.error')::DOUBLE <> 0
  WHEN 'UBIGINT' THEN json_extract(item, '$.error')::DOUBLE <> 0
  WHEN 'DOUBLE' THEN json_extract(item, '$.error')::DOUBLE <> 0
  ELSE false END
"""


def _text_sql(key: str) -> str:
    return f"CASE WHEN json_type(item, '$.{key}') = 'VARCHAR' THEN json_extract_string(item, '$.{key}') END"


EXTRACT_QUOTES_SQL = "WITH " + _ACCEPTED_ITEMS_CTE + f"""
SELECT seq, pos, request_symbol, fetched_at,
       coalesce(CASE WHEN json_type(item) = 'OBJECT' THEN {_TRUTHY} END, false) AS failed,
       {_text_sql('symbol')} AS symbol,
       CASE WHEN json_type(item, '$.regularMarketPrice') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN json_extract(item, '$.regularMarketPrice')::DOUBLE END AS price,
       TRY_CAST({_text_sql('regularMarketTime')} AS TIMESTAMPTZ) AS time,
       {_text_sql('shortName')} AS shortName,
       {_text_sql('longName')} AS longName,
       {_text_sql('logourl')} AS logourl
FROM items
"""

REQUEST_LATENCY_SQL = f"""
WITH e AS ({EXTRACT_QUOTES_SQL}), r AS (SELECT DISTINCT seq, run_date FROM quote_responses),
d AS (SELECT run_date, request_symbol, (epoch_us(fetched_at) - epoch_us(time)) / 1e6 AS delay
      FROM e JOIN r USING (seq) WHERE NOT failed AND time IS NOT NULL)
SELECT run_date, request_symbol, count(*) AS quotes, min(delay) AS min_delay, avg(delay) AS mean_delay, max(delay) AS max_delay
FROM d GROUP BY ALL
"""

UNKNOWN_PAYLOAD_KEYS_SQL = "WITH " + _ACCEPTED_ITEMS_CTE + f"""
, objs AS (SELECT seq, item FROM items WHERE json_type(item) = 'OBJECT' AND NOT coalesce({_TRUTHY}, false)),
keys AS (SELECT seq, unnest(json_keys(item)) AS key FROM objs)
SELECT key, count(*) AS items, min(seq) AS first_seq FROM keys
WHERE key NOT IN ({", ".join("'" + k + "'" for k in payloads.QUOTE_KEYS)})
GROUP BY key
"""

_KEY = "upper(strip_accents(rtrim({0}, ' ')))"

DUPLICATE_QUOTES_SQL = f"""
WITH {quote_items_cte()},
dated AS (SELECT seq, pos, symbol, regularMarketTime, {_KEY.format('symbol')} AS k FROM valid
          WHERE regularMarketTime IS NOT NULL),
first_item AS (SELECT k, regularMarketTime AS t, seq AS winner_seq, pos AS winner_pos FROM dated
               QUALIFY row_number() OVER (PARTITION BY k, regularMarketTime ORDER BY seq, pos) = 1),
held AS (SELECT {_KEY.format('symbol')} AS k, regularMarketTime AS t, min(id) AS winner_id FROM stock_quotes
         WHERE regularMarketTime IS NOT NULL GROUP BY ALL)
SELECT d.seq, d.pos, d.symbol, d.regularMarketTime,
       CASE WHEN h.winner_id IS NULL THEN f.winner_seq END AS winner_seq,
       CASE WHEN h.winner_id IS NULL THEN f.winner_pos END AS winner_pos,
       h.winner_id
FROM dated d JOIN first_item f ON f.k = d.k AND f.t = d.regularMarketTime
LEFT JOIN held h ON h.k = d.k AND h.t = d.regularMarketTime
WHERE h.winner_id IS NOT NULL OR d.seq <> f.winner_seq OR d.pos <> f.winner_pos
"""

LATE_QUOTES_SQL = f"""
WITH {quote_items_cte()},
d AS (SELECT seq, pos, symbol, TRY_CAST(regularMarketTime AS TIMESTAMPTZ) AS time, {_KEY.format('symbol')} AS k
      FROM valid),
w AS (SELECT *, max(time) OVER (PARTITION BY k ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                AS newest_before
      FROM d WHERE time IS NOT NULL)
SELECT seq, pos, symbol, time, newest_before FROM w WHERE time < newest_before
"""

_LISTING_CTE = """
sr AS (SELECT DISTINCT ON (seq) * FROM symbol_lists),
sok AS (SELECT seq, page, body::JSON AS j FROM sr
        WHERE error IS NULL AND body IS NOT NULL AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'
          AND coalesce(json_type(body::JSON, '$.error'), 'NULL') = 'NULL'
          AND json_type(body::JSON, '$.stocks') = 'ARRAY'),
sel AS (SELECT seq, json_extract(j, '$.stocks[' || p || ']') AS e
        FROM sok, range(CAST(json_array_length(j, '$.stocks') AS BIGINT)) t(p))"""

LISTING_CHANGES_SQL = f"""
WITH {_LISTING_CTE},
el AS (SELECT DISTINCT seq, json_extract_string(e, '$') AS symbol FROM sel WHERE json_type(e) = 'VARCHAR'),
pairs AS (SELECT page, seq, lag(seq) OVER (PARTITION BY page ORDER BY seq) AS prev_seq FROM sok),
pp AS (SELECT * FROM pairs WHERE prev_seq IS NOT NULL),
cur AS (SELECT pp.page, pp.seq, pp.prev_seq, el.symbol FROM pp JOIN el ON el.seq = pp.seq),
prv AS (SELECT pp.page, pp.seq, pp.prev_seq, el.symbol FROM pp JOIN el ON el.seq = pp.prev_seq)
SELECT page, seq, prev_seq, symbol, 'added' AS change FROM (SELECT * FROM cur EXCEPT SELECT * FROM prv)
UNION ALL
SELECT page, seq, prev_seq, symbol, 'removed' AS change FROM (SELECT * FROM prv EXCEPT SELECT * FROM cur)
"""

def reject_summary_sql(latest_info_only: bool = True) -> str:
    """Reject counts per store and stage; company documents of the latest
    refresh run only, or of every run."""
    return f"""
WITH {quote_items_cte()},
{_LISTING_CTE},
{company_docs_cte(latest_only=latest_info_only)},
dr AS (SELECT DISTINCT ON (seq) * FROM dividend_series),
counts AS (
  SELECT 'quote_responses' AS source, 'response' AS stage, count(*) AS rejects
  FROM r WHERE seq NOT IN (SELECT seq FROM ok)
  UNION ALL SELECT 'quote_responses', 'item', count(*) FROM items WHERE failed
  UNION ALL SELECT 'quote_responses', 'validate', count(*) FROM items WHERE NOT failed AND NOT is_valid
  UNION ALL SELECT 'symbol_lists', 'response', count(*) FROM sr WHERE seq NOT IN (SELECT seq FROM sok)
  UNION ALL SELECT 'symbol_lists', 'validate', count(*) FROM sel
    WHERE NOT coalesce(json_type(e) = 'VARCHAR' AND suffix(json_extract_string(e, '$'), 'F'), false)
      AND NOT coalesce(json_type(e) = 'VARCHAR' AND length(json_extract_string(e, '$')) <= 10, false)
  UNION ALL SELECT 'company_info', 'response', count(*) FROM cr WHERE seq NOT IN (SELECT seq FROM cok)
  UNION ALL SELECT 'company_info', 'validate', count(*) FROM cdoc WHERE NOT doc_valid
  UNION ALL SELECT 'dividend_series', 'response', count(*) FROM dr
    WHERE error IS NOT NULL OR paid_at IS NULL OR amounts IS NULL
  UNION ALL SELECT 'dividend_series', 'validate', count(*)
    FROM dr, range(1, least(len(paid_at), len(amounts)) + 1) q(i)
    WHERE error IS NULL AND paid_at IS NOT NULL AND amounts IS NOT NULL
      AND (length(ticker) > 10 OR paid_at[i] IS NULL OR NOT coalesce(isfinite(amounts[i]), true)))
SELECT source, stage, rejects FROM counts WHERE rejects > 0
"""


REJECT_SUMMARY_SQL = reject_summary_sql()

RUN_REPORT_SQL = f"""
WITH {quote_appended_cte()},
per AS (SELECT run_date, count(*) AS responses FROM r GROUP BY run_date),
bad AS (SELECT run_date, count(*) AS failed_responses FROM r WHERE seq NOT IN (SELECT seq FROM ok) GROUP BY run_date),
it AS (SELECT run_date, count(*) AS items, count(*) FILTER (WHERE failed) AS failed_items,
              count(*) FILTER (WHERE NOT failed AND NOT is_valid) AS invalid_items
       FROM items GROUP BY run_date),
app AS (SELECT run_date, count(*) AS appended FROM appended GROUP BY run_date)
SELECT per.run_date, per.responses, coalesce(bad.failed_responses, 0) AS failed_responses,
       coalesce(it.items, 0) AS items, coalesce(it.failed_items, 0) AS failed_items,
       coalesce(it.invalid_items, 0) AS invalid_items, coalesce(app.appended, 0) AS appended
FROM per LEFT JOIN bad USING (run_date) LEFT JOIN it USING (run_date) LEFT JOIN app USING (run_date)
"""


def _drift_sql() -> str:
    from tickerlake.plans.ingest import indicator_values_sql

    fields = [dst for _, dst in INDICATOR_FIELDS]
    diffs = ", ".join(f"CASE WHEN a.{f} IS DISTINCT FROM b.{f} THEN '{f}' END" for f in fields)
    per_run = f"""
SELECT run_date, ticker, {_KEY.format('ticker')} AS k, {indicator_values_sql()}
FROM cdoc WHERE doc_valid
QUALIFY row_number() OVER (PARTITION BY run_date, {_KEY.format('ticker')} ORDER BY seq) = 1"""
    return f"""
WITH {company_docs_cte(latest_only=False)},
runs AS (SELECT DISTINCT run_date FROM company_info ORDER BY run_date DESC LIMIT 2),
latest AS (SELECT max(run_date) AS d FROM runs),
previous AS (SELECT min(run_date) AS d FROM runs),
ind AS ({per_run}),
a AS (SELECT * FROM ind WHERE run_date = (SELECT d FROM latest)),
b AS (SELECT * FROM ind WHERE run_date = (SELECT d FROM previous) AND (SELECT count(*) FROM runs) = 2),
changed AS (SELECT a.ticker, a.run_date, unnest(list_filter([{diffs}], lambda x: x IS NOT NULL)) AS field
            FROM a JOIN b ON a.k = b.k)
SELECT ticker, field, run_date FROM changed
"""


INDICATOR_DRIFT_SQL = _drift_sql()
