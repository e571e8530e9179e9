"""First-wins keys, dense numbering and running maxima against brute force."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickerlake.functions import match_key
from tickerlake.operators.loading import first_wins, number_rows, with_keys_of
from tickerlake.plans.monitoring import prefix_max_before

SYMBOLS = ["AAAA3", "aaaa3", "AAAA3 ", "ÀAAA3", "BBBB4", " BBBB4", None]
TIMES = ["t1", "t2", None]


def _key(symbol):
    import unicodedata

    base = "".join(c for c in unicodedata.normalize("NFD", symbol.rstrip(" ")) if not unicodedata.combining(c))
    return base.upper()


def _model(stored, rows):
    """Sequential first-wins: rows in (seq, pos) order; NULL keys never match."""
    taken = {(_key(s), t) for s, t in stored if s is not None and t is not None}
    out, seen = [], set()
    for seq, pos, sym, t in sorted(rows, key=lambda r: (r[0], r[1])):
        if (seq, pos) in seen:
            continue
        seen.add((seq, pos))
        if sym is None or t is None:
            out.append((seq, pos))
            continue
        k = (_key(sym), t)
        if k not in taken:
            taken.add(k)
            out.append((seq, pos))
    return sorted(out)


row = st.tuples(st.integers(0, 6), st.integers(0, 2), st.sampled_from(SYMBOLS), st.sampled_from(TIMES))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, max_size=14), stored=st.lists(st.tuples(st.sampled_from(SYMBOLS[:-1]),
                                                                   st.sampled_from(TIMES)), max_size=3))
def test_first_wins_equals_sequential_model(spark, rows, stored):
    # Rows with the same (seq, pos) are copies of one item, as in replayed responses.
    canon = {}
    for r in rows:
        canon.setdefault((r[0], r[1]), r)
    rows = [canon[(r[0], r[1])] for r in rows]
    cand = spark.createDataFrame(rows, "seq long, pos int, symbol string, t string")
    cand = cand.withColumn("__k", match_key("symbol")).withColumn("__t", F.col("t"))
    st_df = spark.createDataFrame(stored, "symbol string, t string").select(
        match_key("symbol").alias("__k"), F.col("t").alias("__t"))
    won = first_wins(cand, ["__k", "__t"], ["seq", "pos"], st_df)
    got = sorted((r.seq, r.pos) for r in won.collect())
    assert got == _model(stored, rows)


def test_number_rows_is_dense_and_follows_order(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    try:
        data = [(s, p) for s in range(50, 0, -3) for p in range(3)]
        df = spark.createDataFrame(data, "seq long, pos int").repartition(7)
        got = sorted((r.seq, r.pos, r.n) for r in number_rows(df, ["seq", "pos"], "n", 100).collect())
        want = [(s, p, 101 + i) for i, (s, p) in enumerate(sorted(data))]
        assert sorted(got, key=lambda r: r[2]) == want
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_prefix_max_before_equals_brute_force(spark):
    rows = [(k, seq, float((seq * 7919) % 97)) for k in ("a", "b") for seq in range(0, 400, 3)]
    df = spark.createDataFrame(rows, "k string, seq long, v double")
    got = {(r.k, r.seq): r.best for r in prefix_max_before(df, "k", "seq", "v", "best", bucket=16).collect()}
    for k, seq, _ in rows:
        earlier = [v for kk, s, v in rows if kk == k and s < seq]
        assert got[(k, seq)] == (max(earlier) if earlier else None)


def test_stored_rows_are_reduced_before_they_are_shuffled(spark, tmp_path):
    stored = spark.range(1000).select(F.concat(F.lit("S"), "id").alias("symbol"), F.lit("t1").alias("t"))
    stored.write.parquet(str(tmp_path / "stored"))
    stored = spark.read.parquet(str(tmp_path / "stored")).select(match_key("symbol").alias("k"), "t")
    new = spark.createDataFrame([(1, "s5", "t1"), (2, "S6 ", "t2"), (3, "S7", None), (4, "new", "t1")], "seq int, symbol string, t string")
    new = new.withColumn("k", match_key("symbol"))
    held = with_keys_of(stored, new, ["k", "t"])
    assert [tuple(r) for r in held.collect()] == [("S5", "t1")]
    assert with_keys_of(stored, new, ["k", "t"], most=1).count() == 1000
    won = first_wins(new, ["k", "t"], ["seq"], held)
    assert sorted(r.seq for r in won.collect()) == [2, 3, 4]
    plan = won._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")  # the join comes first: plans print upwards
