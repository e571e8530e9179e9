import datetime as dt
import urllib.parse

from pyspark.sql import functions as F

from tickerlake.functions import (
    is_truthy,
    json_kind,
    local_date,
    parse_date,
    parse_instant,
    parse_json_text,
    percent_encode,
    strip_suffix,
)


def test_strip_suffix_cuts_three_characters_whatever_they_are(spark):
    df = spark.createDataFrame([("ABCD3.SA",), ("ABCD3",), (".SA",), ("AB",), (None,), ("ÁÉÍ.SA",)], "s string")
    got = [r[0] for r in df.select(strip_suffix("s")).collect()]
    assert got == ["ABCD3", "AB", "", "", None, "ÁÉÍ"]


def test_percent_encode_matches_strict_rfc3986(spark):
    values = ["ABCD3", "a b", "x*y", "til~de", "ação", "a/b?c=d&e", "+plus", "%", "ÿ€😀"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(percent_encode("s")).collect()]
    assert got == [urllib.parse.quote(v, safe="-._~") for v in values]


def test_parse_date_accepts_only_real_yyyy_mm_dd(spark):
    df = spark.createDataFrame([("2024-02-29",), ("2023-02-30",), ("2024-1-05",), ("20240105",), (None,),
                                ("2024-01-05 ",)], "s string")
    got = [r[0] for r in df.select(parse_date("s")).collect()]
    assert got == [dt.date(2024, 2, 29), None, None, None, None, None]


def test_local_date_uses_market_zone_whatever_the_session_zone(spark):
    df = spark.createDataFrame([("2024-01-01T01:00:00.000Z",), ("2024-01-01T03:00:00.000Z",)], "s string")
    for zone in ("UTC", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        got = [r[0] for r in df.select(local_date(parse_instant("s"))).collect()]
        assert got == [dt.date(2023, 12, 31), dt.date(2024, 1, 1)]
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_json_kind_and_truthiness(spark):
    docs = ['{"e": true}', '{"e": false}', '{"e": 0}', '{"e": 2.5}', '{"e": ""}', '{"e": "x"}', '{"e": []}',
            '{"e": [1]}', '{"e": {}}', '{"e": {"a": 1}}', '{"e": null}', '{}']
    df = spark.createDataFrame([(d,) for d in docs], "b string")
    v = F.variant_get(parse_json_text("b"), "$.e", "variant")
    rows = df.select(json_kind(v).alias("k"), is_truthy(v).alias("t")).collect()
    assert [r.k for r in rows] == ["boolean", "boolean", "number", "number", "string", "string", "array",
                                   "array", "object", "object", "null", None]
    assert [r.t for r in rows] == [True, False, False, True, False, True, False, True, False, True, False, False]


def test_instants_need_a_full_date_and_dates_ignore_the_session_zone(spark):
    df = spark.createDataFrame([("2024-04-07T03:30:00Z",), ("2024-04-07 03:30:00",), ("12:30",), ("2024",)], "s string")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Santiago")
    try:
        got = [str(r[0]) for r in df.select(local_date(parse_instant("s"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == ["2024-04-07", "2024-04-07", "None", "None"]
