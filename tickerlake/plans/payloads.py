"""Parsing and validating stored provider responses.

Every response store is parsed once, map-side, into Spark's VARIANT type.
Each response, element, item, document or payment is either accepted with
typed columns or rejected with a stage and a reason:

* ``response``: the whole row fails (transport error, body not a JSON
  object, an ``error`` key that is not null, the array missing; for dividend
  series a NULL array);
* ``item``: a quote item's own ``error`` flag is truthy;
* ``validate``: the value breaks a staging declaration (unknown key, missing
  or over-long symbol, over-long text, non-number or non-finite number,
  integer out of range).

Rows with the same ``seq`` are replayed copies. They are not removed here;
they merge later, in the key aggregations of the loading steps and in
``drop_copies`` on small outputs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.functions import is_truthy, json_kind, local_date_text, parse_json_text
from tickerlake.functions.text import ends_with_upper_f
from tickerlake.operators.loading import drop_copies
from tickerlake.operators.relational import FENCE, fence, fenced_where
from tickerlake.plans.staging import INDICATOR_FIELDS, STOCK, STOCK_INDICATORS, STOCK_QUOTES

REJECT_COLUMNS = ("source", "seq", "pos", "stage", "key", "reason")

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def _first_reason(checks: Sequence[tuple[Column, str | Column]]) -> Column:
    """The reason of the first check that holds, else NULL."""
    return F.coalesce(*[F.when(c, r if isinstance(r, Column) else F.lit(r)) for c, r in checks])


def _field(v: Column, key: str) -> Column:
    return F.variant_get(v, f"$.{key}", "variant")


def _response_checks(df: DataFrame, array_key: str | None, check_error_key: bool) -> DataFrame:
    """Adds ``__arr`` (the expected array; without ``array_key`` the parsed body, as ``__v``)
    and ``__reason`` (why the response fails, NULL when accepted)."""
    # As the only element of an array, a body can't be followed by anything else.
    out = df.withColumn("__all", parse_json_text(F.concat(F.lit("["), F.col("body"), F.lit("]"))))
    only = F.try_variant_get("__all", "$[1]", "variant").isNull()
    v = F.when(only, F.try_variant_get("__all", "$[0]", "variant"))
    # Of valid JSON the first character tells an object; extracting it all would copy every body once more.
    is_object = F.ltrim(F.col("body"), F.lit(" \t\n\r")).startswith("{")
    checks: list[tuple[Column, str]] = [
        (F.col("error").isNotNull(), "transport error"),
        (F.col("body").isNull(), "no body"),
        (F.col("__all").isNull() | ~only | (~is_object & v.isNull()), "body is not JSON"),
        (~is_object, "body is not a JSON object"),
    ]
    if check_error_key:
        err = F.try_variant_get("__all", "$[0].error", "variant")
        checks.append((err.isNotNull() & ~F.is_variant_null(err), "error flag set"))
    if array_key is None:
        out = out.withColumn("__v", v)
    else:
        arr = F.try_variant_get("__all", f"$[0].{array_key}", "array<variant>")
        out = out.withColumn("__arr", F.when(only, arr))
        checks.append((F.col("__arr").isNull(), f"{array_key} array missing"))
    return fence(out.withColumn("__reason", _first_reason(checks)).drop("__all"))


def first_problem(members: Column, spec: Sequence[tuple[str, str, str, int | None]]) -> Column:
    """What is wrong with the first declared field of a JSON object that breaks its declaration, or NULL.

    ``members`` maps the object's keys to VARIANT values; ``spec`` lists (json
    key, label, type, max length) with type ``string``, ``double`` or ``int``.
    Absent keys and JSON nulls are fine. The declarations are data that one
    expression goes through, so its code stays small enough to be compiled,
    however many fields there are.
    """
    fields = F.array(*[
        F.struct(F.lit(key).alias("key"), F.lit(label).alias("label"), F.lit(type_name).alias("type"),
                 F.lit(longest).cast("int").alias("longest")) for key, label, type_name, longest in spec])

    def problem(f: Column) -> Column:
        v = F.try_element_at(members, f["key"])
        kind, number, is_text = json_kind(v), F.try_variant_get(v, "$", "double"), f["type"] == "string"
        return (
            F.when(kind.isNull() | (kind == "null"), None)
            .when(is_text & (kind != "string"), F.concat(f["label"], F.lit(" is not text")))
            .when(is_text & (F.length(F.try_variant_get(v, "$", "string")) > f["longest"]),
                  F.concat(f["label"], F.lit(" longer than "), f["longest"].cast("string")))
            .when(is_text, None)
            .when(kind != "number", F.concat(f["label"], F.lit(" is not a number")))
            .when(F.isnan(number) | (F.abs(number) == float("inf")), F.concat(f["label"], F.lit(" is not finite")))
            .when((f["type"] == "int") & ((number != F.floor(number)) | ~number.between(INT_MIN, INT_MAX)),
                  F.concat(f["label"], F.lit(" is not a 32-bit integer"))))

    return F.get(F.filter(F.transform(fields, problem), lambda p: p.isNotNull()), F.lit(0))


def declared_only(obj: str, spec: Sequence[tuple[str, str, str, int | None]], required: str) -> Column:
    """Whether a JSON object has the text ``required`` and otherwise only declared
    fields of their declared JSON type.

    A VARIANT's schema lists fields by name, so one pattern in that order matches
    it in a single pass. Not every such object passes, as numbers in scientific
    notation may be infinite; those that don't need the exact checks."""
    types = {"string": "STRING"}
    fields = [f"(?:{key}: (?:{types.get(type_name, 'BIGINT|DECIMAL[(][0-9,]+[)]')}|VOID)(?:, |>))?+"
              if key != required else f"{key}: STRING(?:, |>)" for key, _, type_name, _ in sorted(spec)]
    return F.schema_of_variant(obj).rlike(f"^OBJECT<{''.join(fields)}$")


def plausible(obj: str, spec: Sequence[tuple[str, str, str, int | None]]) -> Column:
    """A cheap test that every declared field of ``obj`` is absent, null or
    of its declared JSON type and length, with no non-finite number.

    One ``schema_of_variant`` of the whole object is normalised (numeric
    types read ``NUMBER``) and searched with one pattern for any declared
    field of another type; text lengths and integer ranges are compared
    directly. Objects that pass need no per-field checks; the others get
    exact reasons."""
    schema = f"regexp_replace(schema_of_variant({obj}), 'DECIMAL[(][0-9]+,[0-9]+[)]|BIGINT', 'NUMBER')"
    numbers = "|".join(k for k, _, t, _ in spec if t != "string")
    texts = "|".join(k for k, _, t, _ in spec if t == "string")
    wrong = []
    if numbers:
        wrong.append(f"(?:<|, )(?:{numbers}): (?!NUMBER[,>]|VOID[,>])")
    if texts:
        wrong.append(f"(?:<|, )(?:{texts}): (?!STRING[,>]|VOID[,>])")
    terms = [f"NOT ({schema} RLIKE '{'|'.join(wrong)}')"] if wrong else ["true"]
    for key, _, type_name, max_length in spec:
        if type_name == "string" and max_length is not None:
            terms.append(f"coalesce(length(try_variant_get({obj}, '$.{key}', 'string')) <= {max_length}, true)")
        elif type_name == "int":
            d = f"try_variant_get({obj}, '$.{key}', 'double')"
            terms.append(f"coalesce({d} = floor({d}) AND {d} BETWEEN {INT_MIN} AND {INT_MAX}, true)")
    return F.expr(" AND ".join(terms))


def _with_problems(df: DataFrame, early: Sequence[tuple[Column, str | Column]], obj: str,
                   spec: Sequence[tuple[str, str, str, int | None]], extra: Sequence[Column] = ()) -> DataFrame:
    """Adds ``__invalid``: the first of the ``early`` checks that holds, else
    the first field problem. Fields are checked one by one only in objects
    that fail the ``plausible`` fast path."""
    quick = fence(df.select("*", plausible(obj, spec).alias("__quick")))
    members = F.try_variant_get(obj, "$", "map<string,variant>")
    problem = F.when(~F.col("__quick"), first_problem(members, spec))
    return quick.select(*df.columns, FENCE, *extra, F.coalesce(_first_reason(early), problem).alias("__invalid"))


def _typed(value: Column, type_name: str) -> Column:
    target = {"string": "string", "double": "double", "int": "double", "bigint": "bigint"}[type_name]
    out = F.try_variant_get(value, "$", target)
    return out.try_cast("int") if type_name == "int" else out


def _rejects(df: DataFrame, source: str, stage: str | Column, key: Column | None, pos: Column | None) -> DataFrame:
    return df.select(
        F.lit(source).alias("source"),
        F.col("seq"),
        (pos if pos is not None else F.lit(None)).cast("int").alias("pos"),
        (stage if isinstance(stage, Column) else F.lit(stage)).alias("stage"),
        (key if key is not None else F.lit(None)).cast("string").alias("key"),
        F.col("__reason").alias("reason"),
    )


# -- symbol listings ----------------------------------------------------------------
def listing_elements(responses: DataFrame) -> DataFrame:
    """Elements of accepted listing responses: seq, page, pos, kind, symbol."""
    checked = fenced_where(_response_checks(responses, "stocks", check_error_key=True), F.col("__reason").isNull())
    exploded = checked.select("seq", "page", "run_date", F.posexplode("__arr").alias("pos", "__e"))
    return exploded.select(
        "seq", "page", "run_date", F.col("pos").cast("int"), json_kind("__e").alias("kind"),
        F.try_variant_get("__e", "$", "string").alias("symbol"),
    ).withColumn("symbol", F.when(F.col("kind") == "string", F.col("symbol")))


def listing_candidates(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted symbols with seq and pos, rejects). Fractional lots are
    skipped without a reject."""
    elems = listing_elements(responses)
    max_len = STOCK.column("symbol").max_length
    reason = _first_reason([
        (F.col("kind") == "null", "element is null"),
        (F.col("kind") != "string", "element is not text"),
        (F.length("symbol") > max_len, f"symbol longer than {max_len}"),
    ])
    elems = elems.where(~F.coalesce(ends_with_upper_f("symbol"), F.lit(False))).withColumn("__reason", reason)
    good = elems.where(F.col("__reason").isNull()).select("seq", "pos", "run_date", "symbol")
    bad = _rejects(elems.where(F.col("__reason").isNotNull()), "symbol_lists", "validate", None, F.col("pos"))
    return good, bad


def accepted_listings(responses: DataFrame) -> DataFrame:
    """Listing responses that pass the response checks."""
    return fenced_where(_response_checks(responses, "stocks", check_error_key=True), F.col("__reason").isNull())


def listing_response_rejects(responses: DataFrame) -> DataFrame:
    checked = _response_checks(responses, "stocks", check_error_key=True)
    return _rejects(fenced_where(checked, F.col("__reason").isNotNull()), "symbol_lists", "response", None, None)


# -- quotes -------------------------------------------------------------------------
QUOTE_KEYS = tuple(c.name for c in STOCK_QUOTES.payload_columns)


def quote_items(responses: DataFrame) -> DataFrame:
    """Elements of accepted quote responses, one row each: seq, pos,
    request_symbol, run_date, fetched_at and the element as ``__item``."""
    checked = fenced_where(_response_checks(responses, "results", check_error_key=True), F.col("__reason").isNull())
    return checked.select(
        "seq", "request_symbol", "run_date", "fetched_at", F.posexplode("__arr").alias("pos", "__item")
    ).withColumn("pos", F.col("pos").cast("int"))


def quote_response_checks(responses: DataFrame) -> DataFrame:
    """Quote responses with ``__reason`` (NULL when accepted) and the
    ``__arr`` of result items."""
    return _response_checks(responses, "results", check_error_key=True)


def quote_response_rejects(responses: DataFrame) -> DataFrame:
    checked = _response_checks(responses, "results", check_error_key=True)
    return _rejects(fenced_where(checked, F.col("__reason").isNotNull()), "quote_responses", "response",
                    F.col("request_symbol"), None)


def classify_quote_items(items: DataFrame, on_unknown: str = "reject") -> DataFrame:
    """Adds ``__stage`` (NULL, ``item`` or ``validate``), ``__reason`` and a
    typed column per staging quote column. Items with undeclared keys are
    rejected, or keep their declared ones if ``on_unknown`` is ``ignore``. If
    it is ``recover``, they alone are valid: an item without such keys is
    rejected, as another load takes it."""
    if on_unknown not in ("reject", "ignore", "recover"):
        raise ValueError(f"on_unknown must be 'reject', 'ignore' or 'recover', not {on_unknown!r}")
    spec = [(c.name, c.name, c.type, c.max_length) for c in STOCK_QUOTES.payload_columns]
    fields = ", ".join(f"{c.name} {c.type}" for c in STOCK_QUOTES.payload_columns)
    df = items.select(
        "*", F.try_variant_get("__item", "$", f"struct<{fields}>").alias("__typed"),
        declared_only("__item", spec, required="symbol").alias("__declared"))
    fits = F.col("__declared")
    for name, _, _, longest in spec:
        if longest is not None:
            fits = fits & F.coalesce(F.length(f"__typed.{name}") <= longest, F.lit(True))
    # Only items that fail this quick test are taken apart.
    df = fence(df.withColumn("__valid", F.coalesce(fits, F.lit(False)))).withColumn(
        "__m", F.when(~F.col("__valid"), F.try_variant_get("__item", "$", "map<string,variant>")))
    m = F.col("__m")
    unknown = F.array_sort(F.array_except(F.map_keys(m), F.array(*[F.lit(k) for k in QUOTE_KEYS])))
    sym = F.try_element_at(m, F.lit("symbol"))
    sym_kind = json_kind(sym)
    max_sym = STOCK_QUOTES.column("symbol").max_length
    problem = F.coalesce(_first_reason([
        (m.isNull(), "item is not a JSON object"),
        *([(F.size(unknown) > 0, F.concat(F.lit("unknown key: "), F.array_join(unknown, ", ")))]
          if on_unknown == "reject" else []),
        *([(F.size(unknown) == 0, "no unknown key")] if on_unknown == "recover" else []),
        (sym_kind.isNull() | (sym_kind == "null"), "missing symbol"),
        (sym_kind != "string", "symbol is not text"),
        (F.length(F.try_variant_get(sym, "$", "string")) > max_sym, f"symbol longer than {max_sym}"),
    ]), first_problem(m, [field for field in spec if field[0] != "symbol"]))
    checked = fence(df.drop(FENCE).select(
        *items.columns, *[F.col(f"__typed.{k}").alias(k) for k in QUOTE_KEYS],
        F.when(~F.col("__valid"), is_truthy(F.try_element_at(m, F.lit("error")))).otherwise(False).alias("__failed"),
        F.when(~F.col("__valid"), problem).otherwise("no unknown key" if on_unknown == "recover" else None)
        .alias("__invalid")))
    return checked.select(
        *[c for c in checked.columns if c not in ("__failed", "__invalid")],
        F.when(F.col("__failed"), F.lit("item")).when(F.col("__invalid").isNotNull(), F.lit("validate"))
        .alias("__stage"),
        F.when(F.col("__failed"), F.lit("item error flag set")).otherwise(F.col("__invalid")).alias("__reason"),
    )


def classified_quotes(responses: DataFrame, on_unknown: str = "reject") -> DataFrame:
    """Every quote response and item, parsed once: one row per rejected
    response (``pos`` NULL) and one per item of an accepted response, with
    ``__stage`` and ``__reason`` (NULL for valid items) and the typed
    staging columns. Loaders keep these rows while they write, so the parsed
    items themselves are left out."""
    checked = _response_checks(responses, "results", check_error_key=True)
    rows = checked.select(
        "seq", "request_symbol", "run_date", "fetched_at", F.col("__reason").alias("__response"), FENCE,
        F.posexplode_outer(F.when(F.col("__reason").isNull(), F.col("__arr"))).alias("pos", "__item"),
    )
    rows = fenced_where(rows, F.col("__response").isNotNull() | F.col("pos").isNotNull())
    classified = classify_quote_items(rows.withColumn("pos", F.col("pos").cast("int")), on_unknown)
    return classified.withColumn(
        "__stage", F.when(F.col("__response").isNotNull(), F.lit("response")).otherwise(F.col("__stage"))
    ).withColumn("__reason", F.coalesce(F.col("__response"), F.col("__reason"))).drop(
        "__item", "__response", "fetched_at")


def quote_candidates(responses: DataFrame, classified: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(valid quote items with seq, pos, run_date and the 31 staging
    columns, all rejects of the quote store)."""
    classified = classified_quotes(responses) if classified is None else classified
    good = fenced_where(classified, F.col("__stage").isNull()).select("seq", "pos", "run_date", *QUOTE_KEYS)
    bad = _rejects(fenced_where(classified, F.col("__stage").isNotNull()), "quote_responses",
                   F.col("__stage"), F.col("request_symbol"), F.col("pos"))
    return good, bad


# -- company documents ---------------------------------------------------------------
def indicator_documents(info: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted documents: seq, ticker and the eleven indicator columns;
    rejects). All-NULL documents are dropped without a reject."""
    checked = _response_checks(info, None, check_error_key=False)
    bad_resp = _rejects(fenced_where(checked, F.col("__reason").isNotNull()), "company_info", "response",
                        F.col("ticker"), None)
    ok = fenced_where(checked, F.col("__reason").isNull())
    max_ticker = STOCK_INDICATORS.column("symbol").max_length
    spec = [(src, src, STOCK_INDICATORS.column(dst).type, STOCK_INDICATORS.column(dst).max_length)
            for src, dst in INDICATOR_FIELDS]
    early: list[tuple[Column, str | Column]] = [
        (F.length("ticker") > max_ticker, f"ticker longer than {max_ticker}"),
    ]
    values = []
    doc = F.col("__v")
    for src, dst in INDICATOR_FIELDS:
        v = _field(doc, src)
        values.append(_typed(v, STOCK_INDICATORS.column(dst).type).alias(dst))
        values.append((v.isNotNull() & ~F.is_variant_null(v)).alias("__has_" + dst))
    docs = _with_problems(ok.select("seq", "ticker", "run_date", "__v"), early, "__v", spec, values)
    docs = docs.withColumnRenamed("__invalid", "__reason").drop("__v")
    present = F.lit(False)
    for _, dst in INDICATOR_FIELDS:
        present = present | F.col("__has_" + dst)
    docs = fenced_where(docs, present)
    bad_docs = _rejects(docs.where(F.col("__reason").isNotNull()), "company_info", "validate", F.col("ticker"), None)
    cols = [dst for _, dst in INDICATOR_FIELDS]
    good = docs.where(F.col("__reason").isNull()).select("seq", "ticker", "run_date", *cols)
    return good, bad_resp.unionByName(bad_docs)


# -- dividend series -------------------------------------------------------------------
def dividend_payments(series: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid payments: seq, pos, symbol, paymentDate text in the market
    zone, amount; rejects). Dates and amounts pair by position up to the
    shorter array."""
    reason = _first_reason([
        (F.col("error").isNotNull(), "transport error"),
        (F.col("paid_at").isNull() | F.col("amounts").isNull(), "series missing"),
    ])
    checked = series.withColumn("__reason", reason)
    bad_resp = _rejects(checked.where(F.col("__reason").isNotNull()), "dividend_series", "response",
                        F.col("ticker"), None)
    ok = checked.where(F.col("__reason").isNull())
    n = F.least(F.size("paid_at"), F.size("amounts"))
    pairs = F.arrays_zip(F.slice("paid_at", 1, n).alias("t"), F.slice("amounts", 1, n).alias("a"))
    exploded = ok.select("seq", "ticker", "run_date", F.posexplode(pairs).alias("pos", "__p"))
    max_ticker = STOCK_INDICATORS.column("symbol").max_length
    amount = F.col("__p.a")
    pay = exploded.select(
        "seq", F.col("pos").cast("int"), "run_date", F.col("ticker").alias("symbol"),
        local_date_text(F.col("__p.t")).alias("paymentDate"), amount.alias("amount"),
        _first_reason([
            (F.length("ticker") > max_ticker, f"ticker longer than {max_ticker}"),
            (F.col("__p.t").isNull(), "missing payment time"),
            (F.isnan(amount) | (F.abs(amount) == float("inf")), "amount is not finite"),
        ]).alias("__reason"),
    )
    bad_pay = _rejects(pay.where(F.col("__reason").isNotNull()), "dividend_series", "validate",
                       F.col("symbol"), F.col("pos"))
    good = pay.where(F.col("__reason").isNull()).drop("__reason")
    return good, bad_resp.unionByName(bad_pay)


def latest_run(df: DataFrame):
    """The greatest ``run_date`` (one value through the driver)."""
    return df.agg(F.max("run_date").alias("d")).first()["d"]


def all_rejects(symbol_lists: DataFrame, quote_responses: DataFrame, company_info: DataFrame,
                dividend_series: DataFrame, latest_info_only: bool = True) -> DataFrame:
    """Every reject of the four stores, copies counted once."""
    info = company_info
    if latest_info_only:
        info = company_info.where(F.col("run_date") == F.lit(latest_run(company_info)))
    parts = [
        listing_response_rejects(symbol_lists),
        listing_candidates(symbol_lists)[1],
        quote_candidates(quote_responses)[1],
        indicator_documents(info)[1],
        dividend_payments(dividend_series)[1],
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return drop_copies(out, ["source", "seq", "pos", "stage"])
