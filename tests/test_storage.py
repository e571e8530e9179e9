"""Lake tables, CSV round trips and the layer build's failure isolation."""

import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import data_dir
from tickerlake.plans.pipeline import STAGING, Lakehouse, medallion_run
from tickerlake.session import load
from tickerlake.sources.files import csv_scan, csv_sink, rows_source
from tickerlake.sources.tables import CatalogTable, SchemaConflict, load_path, read_loads, write_once


def _root():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _table(spark, name):
    return CatalogTable(spark, f"test_storage.{name}", _root() + "/t")


def test_replace_keeps_old_columns_and_only_new_rows(spark):
    t = _table(spark, "columns")
    t.replace(spark.createDataFrame([(1, "x")], "a int, b string"))
    t.replace(spark.createDataFrame([(2, 3.5)], "a int, c double"))
    df = t.read()
    assert df.columns == ["a", "b", "c"]
    assert [tuple(r) for r in df.collect()] == [(2, None, 3.5)]


def test_incompatible_type_change_fails_and_keeps_old_rows(spark):
    t = _table(spark, "types")
    t.replace(spark.createDataFrame([(1,)], "a int"))
    with pytest.raises(SchemaConflict):
        t.replace(spark.createDataFrame([("one",)], "a string"))
    assert [tuple(r) for r in t.read().collect()] == [(1,)]


def test_lossless_widening_is_allowed(spark):
    t = _table(spark, "wider")
    t.replace(spark.createDataFrame([(1,)], "a int"))
    t.replace(spark.createDataFrame([(2**40,)], "a bigint"))
    assert t.read().schema["a"].dataType.simpleString() == "bigint"


def test_a_stopped_replacement_leaves_the_old_rows(spark):
    t = _table(spark, "stopped")
    old = t.replace(spark.createDataFrame([("A",), ("B",)], "k string"), "one")
    with pytest.raises(Exception, match="export missing"):
        t.replace(spark.createDataFrame([("C",)], "k string").withColumn("k", F.raise_error(F.lit("export missing")).cast("string")), "two")
    assert t.version() == "one" and sorted(r.k for r in t.read().collect()) == ["A", "B"]
    t.replace(spark.createDataFrame([("B",)], "k string"), "two")
    assert [r.k for r in t.read().collect()] == ["B"]
    assert old.count() == 2  # a reader that began before still sees the rows of then


def test_a_name_taken_over_from_another_folder_starts_anew(spark):
    first, second = _table(spark, "moved"), _table(spark, "moved")
    first.replace(spark.createDataFrame([(1,)], "a int"))
    assert not second.exists()
    second.replace(spark.createDataFrame([("x",)], "a string"))
    assert [tuple(r) for r in second.read().collect()] == [("x",)] and not first.exists()


def test_a_load_is_written_once_and_whole(spark):
    table, rows = _root() + "/t", spark.createDataFrame([(1,), (2,)], "a int")
    assert read_loads(spark, table, rows.schema).count() == 0
    for load_name in ("one", "one", "two"):
        write_once(rows, load_path(table, load_name))
    rows.write.parquet(f"{table}/_load-three-stopped")  # what a stopped writer leaves
    assert sorted(tuple(r) for r in read_loads(spark, table, rows.schema).collect()) == [
        (1, "one"), (1, "two"), (2, "one"), (2, "two")]


def test_csv_round_trip_keeps_every_value(spark):
    # Made-up values chosen to break naive CSV handling.
    values = [("",), (None,), (" a ",), ("line\nbreak",), ('say "hi"',), ("a,b",), ("ação",), ("\\",)]
    df = spark.createDataFrame([(i, v[0], float(i) / 3) for i, v in enumerate(values)],
                               "id bigint, s string, x double")
    path = _root() + "/csv"
    csv_sink(df, path)
    back = csv_scan(spark, path, df.schema)
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == sorted(map(tuple, df.collect()),
                                                                           key=lambda r: r[0])


def test_csv_header_drift_fails(spark):
    path = _root() + "/csv"
    csv_sink(spark.createDataFrame([(1, "a")], "id bigint, s string"), path)
    with pytest.raises(Exception):
        csv_scan(spark, path, spark.createDataFrame([], "s string, id bigint").schema).collect()


def test_failed_table_skips_only_its_dependants(spark):
    folder = str(data_dir() / "sf0.01")
    staging = {n: load(spark, folder, n) for n in STAGING}
    staging["stock_dividends"] = staging["stock_dividends"].withColumn(
        "amount", F.raise_error(F.lit("dividend export missing")))
    report = {(r.layer, r.table_name): r.status for r in medallion_run(Lakehouse(spark, _root()), staging).collect()}
    assert report.pop(("bronze", "stock_dividends")) == "failed"
    assert report.pop(("silver", "stock_dividends")) == "skipped"
    assert report.pop(("gold", "stock_dividends")) == "skipped"
    assert set(report.values()) == {"ok"} and len(report) == 8


def test_bronze_holds_the_rows_of_the_latest_load(spark):
    staging = {n: load(spark, str(data_dir() / "sf0.001"), n) for n in STAGING}
    lake = Lakehouse(spark, _root())
    for count in (3, 7):
        few = staging | {"stock": spark.createDataFrame([(i, f"S{i}") for i in range(count)], "id bigint, symbol string")}
        medallion_run(lake, few, ("bronze/stock",)).collect()
        assert lake.table("bronze", "stock").read().count() == count


def test_text_like_the_null_marker_survives_csv(spark):
    from tickerlake.sources.files import csv_scan, csv_sink

    df = spark.createDataFrame([("\\N",), ("\\\\N",), (None,), ("",), ("a\\",)], "s string")
    path = _root() + "/csv"
    csv_sink(df, path)
    assert sorted(map(str, csv_scan(spark, path, df.schema).collect())) == sorted(map(str, df.collect()))


def test_same_run_id_continues_a_run(spark):
    folder = str(data_dir() / "sf0.001")
    staging = {n: load(spark, folder, n) for n in STAGING}
    lake = Lakehouse(spark, _root())
    first = {(r.layer, r.table_name): r.row_count for r in medallion_run(lake, staging, run_id="a").collect()}
    files = {k: lake.table(*k).read().inputFiles() for k in first}
    second = {(r.layer, r.table_name): r.row_count for r in medallion_run(lake, staging, run_id="a").collect()}
    assert first == second
    assert files == {k: lake.table(*k).read().inputFiles() for k in first}


def test_replay_adds_one_load_per_run_date(spark):
    from tickerlake.plans.ingest import RESPONSE_STORES, StagingStore, replay_by_run_date

    folder = str(data_dir() / "sf0.001")
    store = StagingStore(spark, _root() + "/staging", folder, "replayed")
    responses = {n: load(spark, folder, n) for n in RESPONSE_STORES}
    report = replay_by_run_date(store, responses, "replay").orderBy("run_date").collect()
    loads = {r["load"]: r["count"] for r in store.loads("stock_quotes").groupBy("load").count().collect()}
    assert loads == {f"replay-{r.run_date}": r.quotes for r in report if r.quotes}
    assert store.read("stock_quotes").count() == load(spark, folder, "stock_quotes").count() + sum(r.quotes for r in report)
    last = max(r.run_date for r in responses["company_info"].select("run_date").distinct().collect())
    assert store.indicators.version() == f"replay-{last}"
    assert store.read("stock_indicators").count() == report[-1].indicators


def test_types_inferred_from_landing_files(spark):
    df = spark.createDataFrame([("0012", "1.5", "x", None), ("7", "2", "3", None)], "a string, b string, c string, d string")
    path = _root() + "/csv"
    csv_sink(df, path)
    assert [t for _, t in csv_scan(spark, path).dtypes] == ["int", "double", "string", "string"]


def test_rows_held_by_the_caller_become_a_table(spark):
    assert [tuple(r) for r in rows_source(spark, ["a", "b"]).collect()] == [("a",), ("b",)]
    assert rows_source(spark, [(1, None)], "id int, name string").dtypes == [("id", "int"), ("name", "string")]
