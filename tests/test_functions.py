"""Hand-worked cases for the Column expressions and small operators."""

import itertools
import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from cropcast.functions import (
    gdd, parse_date, parse_decimal, recover_site_name, round_half_even, season_label,
    season_start_of_date, season_start_of_label, strip_ws, vpd, water_reserve,
)
from cropcast.operators import model_inputs as mi
from cropcast.operators import profiling as prof
from cropcast.operators.runlogs import latest_results, result_history
from cropcast.operators.windows import ordered_positions, rolling_sums


def one(spark, expr, value, schema):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize("label,expected", [
    ("x_unida_Vila_São_João_1_1", "Vila São João"),
    (" Rio_Azul ", "Rio Azul"),
    ("x_unida_Site_12_1_1", "Site"),
    (" Porto\t", "Porto"),
])
def test_recover_site_name(spark, label, expected):
    assert one(spark, recover_site_name(F.col("v")), label, "v string") == expected


def test_strip_keeps_inner_text(spark):
    assert one(spark, strip_ws(F.col("v")), "\t Boa  Vista ", "v string") == "Boa  Vista"


@pytest.mark.parametrize("text,expected", [
    ("12,5", 12.5), ("1.234,5", None), ("-", None), ("NaN", None), ("1d", None), ("", None), ("7", 7.0),
])
def test_parse_decimal(spark, text, expected):
    assert one(spark, parse_decimal(F.col("v")), text, "v string") == expected


@pytest.mark.parametrize("text,ok", [("2020-02-30", False), ("2020-02-29", True), ("31/12/2009", False),
                                     ("NA", False), ("20O5-03-12", False)])
def test_parse_date(spark, text, ok):
    assert (one(spark, parse_date(F.col("v")), text, "v string") is not None) == ok


@pytest.mark.parametrize("day,label", [("2000-09-01", "00/01"), ("2001-03-31", "00/01"),
                                       ("2000-08-31", "99/00")])
def test_season_of_date(spark, day, label):
    expr = season_label(season_start_of_date(F.col("v").cast("date")))
    assert one(spark, expr, day, "v string") == label


def test_season_of_label_pivot(spark):
    assert one(spark, season_start_of_label(F.col("v")), "96/97", "v string") == 1996
    assert one(spark, season_start_of_label(F.col("v")), "05/06", "v string") == 2005


@pytest.mark.parametrize("x,d,expected", [(0.125, 2, 0.12), (1.015, 2, 1.01), (0.33335, 4, 0.3334)])
def test_round_half_even(spark, x, d, expected):
    assert one(spark, round_half_even(F.col("v"), d), x, "v double") == pytest.approx(expected)


def test_gdd_and_vpd(spark):
    df = spark.createDataFrame([(30.0, 20.0), (10.0, 4.0), (None, 20.0)], "a double, b double")
    assert [r[0] for r in df.select(gdd("a", "b")).collect()] == [15.0, 0.0, None]
    rows = spark.createDataFrame([(0.0, 50.0), (0.0, 104.0)], "t double, rh double").select(
        vpd("t", "rh")).collect()
    assert rows[0][0] == pytest.approx(0.3054)
    assert rows[1][0] == 0.0


def test_water_reserve_bounds(spark):
    df = spark.createDataFrame([(-5.0,), (300.0,), (900.0,)], "s double")
    assert [r[0] for r in df.select(water_reserve("s")).collect()] == [0.0, 300.0, 780.0]


def test_rolling_sums_within_a_season_and_across_seasons(spark):
    rows = [("a", 2000, d, 1.0) for d in range(31)] + [("a", 2001, d, 1.0) for d in range(5)]
    df = spark.createDataFrame(rows, "entity string, season_start int, d int, rain double")
    bounded = rolling_sums(df, ["entity", "season_start"], ["d"],
                           {"r30": (F.col("rain"), 30, 15)}).orderBy("season_start", "d").collect()
    vals = [r["r30"] for r in bounded]
    assert vals[:14] == [None] * 14 and vals[14] == 15.0 and vals[29] == 30.0 and vals[30] == 30.0
    assert vals[31] is None
    cross = rolling_sums(df, ["entity"], ["season_start", "d"], {"r30": (F.col("rain"), 30, 1)})
    got = sorted((r["season_start"], r["d"], r["r30"]) for r in cross.collect())
    assert got == [(s, d, min(30.0, 31.0 * (s - 2000) + d + 1)) for s, n in ((2000, 31), (2001, 5)) for d in range(n)]


@pytest.mark.parametrize("group", [["site"], ["site", "season"], []])
def test_rolling_sums_match_a_loop_whatever_the_bucket(spark, group):
    rng = random.Random(9)
    rows = [(s, y, d, None if rng.random() < 0.2 else rng.choice((rng.uniform(-5, 5), 1e20, 3e9, 0.1)))
            for s in ("a", "b", None) for y in (1, 2, 3) for d in range(rng.randrange(1, 30))]
    df = spark.createDataFrame(rows, "site string, season int, d int, v double").repartition(5)
    sums = {"v5": (F.col("v"), 5, 1), "v7": (F.col("v"), 7, 3)}
    got = {tuple(r[:3]): tuple(r[4:]) for r in rolling_sums(df, group, ["site", "season", "d"], sums, bucket=8).collect()}
    ordered = sorted(rows, key=lambda r: (r[0] or "", *r[1:3]))
    keys = {"site": 0, "season": 1}
    for i, row in enumerate(ordered):
        same = [r[3] for r in ordered[:i + 1] if all(r[keys[g]] == row[keys[g]] for g in group)]
        for value, (_, size, least) in zip(got[row[:3]], sums.values()):
            frame = [v for v in same[-size:] if v is not None]
            if len(same) < least or not frame:
                assert value is None
            else:
                assert value == pytest.approx(math.fsum(frame), rel=1e-12, abs=1e-9)
    assert len(got) == len(rows)


def test_correlation_pairwise_complete(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0), (2.0, 3.0, 3.0), (None, 9.0, 3.0), (5.0, 4.0, 3.0),
                                (7.0, None, 3.0)], "a double, b double, c double")
    out = {(r["feature_a"], r["feature_b"]): r for r in prof.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert out[("a", "b")]["n"] == 3
    assert out[("a", "b")]["r"] == pytest.approx(0.960769, abs=1e-6)
    assert out[("b", "a")]["r"] == out[("a", "b")]["r"]
    assert out[("c", "a")]["r"] is None and out[("a", "a")]["r"] == 1.0


def test_correlation_does_not_multiply_rows(spark, capsys):
    rows = [(float(i), float(i * i % 17), None if i % 3 else 1e6 + i % 7, 5.0 if i % 3 else 5.0 + i) for i in range(500)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double").repartition(7)
    found = prof.correlation_matrix(df, "abcd")
    found.explain()
    assert "Generate" not in capsys.readouterr().out
    out = {(r["feature_a"], r["feature_b"]): r for r in found.collect()}
    for i, j in itertools.combinations(range(4), 2):
        x, y = zip(*((r[i], r[j]) for r in rows if r[i] is not None and r[j] is not None))
        got = out["abcd"[i], "abcd"[j]]
        assert got["n"] == len(x) and got["r"] == pytest.approx(statistics.correlation(x, y), abs=1e-9)
    # Where e is known, d is always the same.
    known = df.withColumn("e", F.when(F.col("a") % 3 != 0, F.col("a")))
    assert {r["r"] for r in prof.correlation_matrix(known, ["d", "e"]).collect() if r["feature_a"] != r["feature_b"]} == {None}


def test_minmax_and_codes(spark):
    df = spark.createDataFrame([("b", 10.0, 1.0), ("a", None, 1.0), (None, 20.0, 1.0), ("É", 15.0, 1.0)],
                               "k string, v double, c double")
    x = [r["x"] for r in mi.minmax_scale(df, ["v", "c"]).collect()]
    assert sorted(v[0] for v in x) == [0.0, 0.5, 0.75, 1.0] and all(v[1] == 0.0 for v in x)
    codes = {r["value"]: r["code"] for r in mi.category_dictionary(df, cols=["k"], season=None).collect()}
    assert codes == {"a": 0, "b": 1, "É": 2}
    coded = {r["k"]: r["k_code"] for r in mi.attach_codes(df, mi.category_dictionary(
        df, cols=["k"], season=None), ["k"]).collect()}
    assert coded[None] == -1


def test_ordered_positions_match_a_sort(spark):
    import random
    rnd = random.Random(7)
    rows = [(f"k{rnd.randrange(10**6):06d}-{i}", rnd.randrange(1, 9)) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, w int")
    ordered = sorted(rows)
    for parts in (1, 3, 16):
        got = {r["k"]: r["p"] for r in ordered_positions(df, ["k"], out="p", partitions=parts).collect()}
        assert got == {k: i for i, (k, _) in enumerate(ordered)}
        got = {r["k"]: r["p"] for r in ordered_positions(df, ["k"], weight="w", out="p",
                                                         partitions=parts).collect()}
        running, expected = 0, {}
        for k, w in ordered:
            expected[k] = running
            running += w
        assert got == expected
    assert ordered_positions(df.limit(0), ["k"], out="p").count() == 0


def test_contiguous_folds_follow_global_order(spark):
    rows = [(e, s) for e in ("b", "a", "c") for s in range(7)]
    df = spark.createDataFrame(rows, "entity string, s int")
    got = sorted((r["entity"], r["s"], r["position"], r["fold"])
                 for r in mi.contiguous_folds(df, ["s"], k=4).collect())
    # 21 rows in (entity, s) order; folds of sizes 6, 5, 5, 5.
    order = sorted(rows)
    sizes = [6, 5, 5, 5]
    folds = [f for f, n in enumerate(sizes) for _ in range(n)]
    assert got == sorted((e, s, i, folds[i]) for i, (e, s) in enumerate(order))


def test_sequences_cut_pad_and_summaries(spark):
    df = spark.createDataFrame([("a", 1, [0.5]), ("a", 2, [1.0])], "k string, o int, x array<double>")
    s = mi.build_sequences(df, ["k"], ["o"], "x", 4, 1).first()
    assert s["seq"] == [[0.5], [1.0], [0.0], [0.0]] and s["seq_len"] == 2
    summ = mi.sequence_summary(mi.build_sequences(df, ["k"], ["o"], "x", 4, 1), 1, 4).first()
    assert summ["seq_mean"] == [0.375] and summ["seq_max"] == [1.0]
    assert mi.build_sequences(df, ["k"], ["o"], "x", 1, 1).first()["seq"] == [[0.5]]


def test_contiguous_folds(spark):
    df = spark.createDataFrame([(f"e{i}", i) for i in range(7)], "entity string, s int")
    folds = [r["fold"] for r in mi.contiguous_folds(df, ["s"], 3).orderBy("position").collect()]
    assert folds == [0, 0, 0, 1, 1, 2, 2]


def test_holdout_rejects_empty_side(spark):
    df = spark.createDataFrame([("a", "22/23")], "entity string, season string")
    with pytest.raises(mi.EmptySplitError):
        mi.holdout_split(df, 2024)
    assert mi.normalise_test_season(2024) == "23/24"


def test_seeded_sample_ignores_partitioning(spark):
    df = spark.range(5000).select(F.col("id"), (F.col("id") % 7).alias("g"))
    a = sorted(r["id"] for r in mi.seeded_sample(df.repartition(3), 100).collect())
    b = sorted(r["id"] for r in mi.seeded_sample(df.repartition(11), 100).collect())
    assert a == b and len(a) == 100 and len(set(a)) == 100


MARK = "--- RESUMO FINAL DOS RESULTADOS ---"


def test_run_logs_last_block_and_history(spark):
    # Log lines made up for the test.
    lines = [
        "2024-01-01 10:00:00,000 - INFO - start", "2024-01-01 10:00:01,000 - INFO - ", MARK,
        "2024-01-01 10:00:02,000 - INFO - A    | R²: 0.5 | RMSE: 10.0 sc/ha",
        "2024-01-01 10:00:03,000 - INFO - done", MARK,
        "2024-01-01 10:00:04,000 - INFO - B    | R²: nan | RMSE: 3.5 sc/ha",
        "2024-01-01 10:00:05,000 - INFO - B    | R²: 0.7 | RMSE: 3.0 sc/ha",
        "2024-01-01 10:00:06,000 - INFO - C    | R² 0.1 | RMSE: 1.0 sc/ha",
        "2024-01-01 10:00:07,000 - INFO - D    | R²: 0.2 | RMSE: 1.0 sc/ha | extra",
        "2024-01-01 10:00:08,000 - WARNING - E | R²: 0.3 | RMSE: 1.0 sc/ha",
        "2024-01-01 10:00:09,000 - INFO - F    | R²: 0.4 | RMSE: 2.0 sc/ha",
    ]
    rows = [("log1", i + 1, l) for i, l in enumerate(lines)] + [("log2", 1, MARK)]
    logs = spark.createDataFrame(rows, "log_id string, line_no int, line string")
    last = {(r["log_id"], r["model"]): (r["r2"], r["rmse"]) for r in latest_results(logs).collect()}
    assert last == {("log1", "B"): (0.7, 3.0)}
    hist = sorted((r["block_no"], r["model"], r["is_latest"]) for r in result_history(logs).collect())
    assert hist == [(1, "A", False), (2, "B", True)]


def test_nan_reads_as_nan(spark):
    logs = spark.createDataFrame([("l", 1, MARK), ("l", 2, "t - INFO - X | R²: nan | RMSE: 1.0 sc/ha")],
                                 "log_id string, line_no int, line string")
    r = latest_results(logs).first()
    assert math.isnan(r["r2"]) and r["rmse"] == 1.0


def test_distinct_profile(spark):
    df = spark.createDataFrame([("a", 1.0), ("a ", None), (None, float("nan"))], "s string, v double")
    out = {r["column_name"]: r for r in prof.distinct_profile(df).collect()}
    assert out["s"]["nulls"] == 1 and out["s"]["distinct_approx"] == 2
    assert out["v"]["nulls"] == 1 and out["v"]["distinct_approx"] == 2


def test_ndvi_names_agree_with_and_without_broadcast(spark):
    from cropcast.operators.panel import clean_ndvi
    from cropcast.session import broadcast_limit
    readings = spark.createDataFrame([
        ("2020-01-01", 0.123456, "src — l_unida_Vila_Nova_3_1"),
        ("2020-01-06", float("nan"), "src — l_unida_Vila_Nova_3_1"),
        ("2020-01-06", 0.5, "  Rio Azul "),
        ("2020-01-06", 0.7, "src — l_unida_Elsewhere_9_1"),
        ("2020-01-11", 0.2, None),
    ], "obs_date string, ndvi double, entity_raw string")
    sites = spark.createDataFrame([("Vila Nova",), ("Rio Azul",), (None,)], "entity string")
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    try:
        assert broadcast_limit(spark) > 0
        dictionary = sorted(clean_ndvi(readings, sites).collect(), key=str)
        spark.conf.set(key, "-1")
        assert broadcast_limit(spark) == -1
        row_by_row = sorted(clean_ndvi(readings, sites).collect(), key=str)
    finally:
        spark.conf.set(key, before)
    assert dictionary == row_by_row
    assert sorted((r["entity"], r["ndvi"]) for r in dictionary if r["ndvi"] is not None) == [
        ("Rio Azul", 0.5), ("Vila Nova", 0.1235)]
    assert len(dictionary) == 3


@pytest.mark.parametrize("text,expected", [("10485760b", 10485760), ("10MB", 10 << 20), ("-1", -1), ("2g", 2 << 30)])
def test_broadcast_limit_reads_size_strings(spark, text, expected):
    from cropcast.session import broadcast_limit
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    try:
        spark.conf.set(key, text)
        assert broadcast_limit(spark) == expected
    finally:
        spark.conf.set(key, before)
