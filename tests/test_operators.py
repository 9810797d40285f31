"""Hand-worked edge cases of the column expressions and operators, on small frames
built here (the rows are made up for the tests)."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from parcelkit.functions import areas as ar
from parcelkit.functions import text as tx
from parcelkit.operators import stats as st
from parcelkit.operators.quantiles import grouped_quantiles
from parcelkit.plans import features as fe
from parcelkit.plans import repair as rp


def one(spark, expr, value, schema="x string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text,digits,want",
    [("45 Lac", 4, 0.45), ("1.47 Crore", 4, 1.47), (None, 4, None), ("45.67 Lac", 4, 0.4567), ("45.67 Lac", 2, 0.46)],
)
def test_parse_price(spark, text, digits, want):
    assert one(spark, tx.parse_price(F.col("x"), digits), text) == want


def test_price_validity(spark):
    assert one(spark, tx.is_valid_price(F.col("x")), "1.5 Lac") is True
    assert one(spark, tx.is_valid_price(F.col("x")), "Price on Request") is False


@pytest.mark.parametrize("text,want", [("4th of 9", 4), ("Ground of 4", 0), ("Lower Ground", 0), ("Basement of 4", -1), (None, None)])
def test_parse_floor(spark, text, want):
    assert one(spark, tx.parse_floor(F.col("x")), text) == want


def test_rate_balcony_and_name(spark):
    assert one(spark, tx.parse_rate(F.col("x")), "₹ 5,000/sq.ft.") == 5000.0
    assert one(spark, tx.parse_balcony(F.col("x")), "No Balcony") == "0"
    assert one(spark, tx.parse_balcony(F.col("x")), "3+ Balconies") == "3+"
    assert one(spark, tx.clean_name(F.col("x")), "Green\u00a0 Acres 4.2 ★\u200b") == "green acres"
    assert one(spark, tx.clean_name(F.col("x")), "Green Acres 3★") == "green acres"


def test_derive_area_half_even(spark):
    df = spark.createDataFrame([(0.45, 5000.0), (1.0, 0.0)], "p double, r double")
    assert [r[0] for r in df.select(tx.derive_area("p", "r")).collect()] == [900.0, None]


def test_extract_areas(spark):
    rows = [
        ("Super Built up area 1200(111.48 sq.m.)Carpet area: 650 sq.ft.", None),
        ("Carpet area: 1103.5 (102.52 sq.m.)", None),
        ("Carpet area: 1103 (102.47 sq.m.)", None),
        ("Plot area 200(167.23 sq.m.)", 1800.0),
        ("Plot area 100(83.61 sq.m.)", 1076.0),
        ("Plot area 900(752.51 sq.m.)", None),
    ]
    df = spark.createDataFrame(rows, "areaWithType string, area double")
    out = fe.with_areas(df).collect()
    assert (out[0]["super_built_up_area"], out[0]["built_up_area"], out[0]["carpet_area"]) == (1200.0, None, 650.0)
    assert math.isclose(out[1]["carpet_area"], 1103.515028, rel_tol=1e-9)
    assert out[2]["carpet_area"] == 1103.0
    assert [r["built_up_area"] for r in out[3:]] == [1800.0, pytest.approx(1070.0), 900.0]


@pytest.mark.parametrize(
    "text,want",
    [("Within 3 months", "New Property"), ("May 2024", "Under Construction"), ("undefined", "Undefined"), (None, "Undefined"), ("By 2025", "Under Construction")],
)
def test_age_class(spark, text, want):
    df = spark.createDataFrame([(text,)], "agePossession string")
    assert df.select(fe.age_class()).first()[0] == want


def test_furnishing_counts_whole_items(spark):
    df = spark.createDataFrame([("['3 Fan', 'No AC', 'Sofa', 'No Exhaust Fan']",), (None,)], "furnishDetails string")
    out = fe.with_furnishing_counts(df, ["AC", "Exhaust Fan", "Fan", "Sofa"]).select("_fc").collect()
    assert list(out[0][0]) == [0, 0, 3, 1]
    assert list(out[1][0]) == [0, 0, 0, 0]


def test_luxury_score_distinct_items(spark):
    df = spark.createDataFrame([("['a', 'a', 'b', 'z']",), (None,)], "features string")
    w = spark.createDataFrame([("a", 9), ("b", 4)], "amenity string, weight int")
    assert [r[0] for r in fe.with_luxury_score(df, w).select("luxury_score").collect()] == [13, 0]


def test_list_literal_quotes(spark):
    df = spark.createDataFrame([("['Spa', \"Children's Play Area\", 'Park']",)], "features string")
    assert sorted(df.select(fe.amenity_items()).first()[0]) == ["Children's Play Area", "Park", "Spa"]


def test_bands(spark):
    df = spark.createDataFrame([(49, 2.0), (50, 2.5), (150, 3.0), (176, 52.0)], "luxury_score int, floorNum double")
    out = df.select(fe.luxury_band(), fe.floor_band()).collect()
    assert [tuple(r) for r in out] == [("Low", "Low Floor"), ("Medium", None), ("High", "Mid Floor"), (None, None)]


def test_quantiles_and_shape(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    q = grouped_quantiles(df, "x", [0.25]).first()
    assert q["value"] == pytest.approx(1.75)
    s = st.shape_stats(df, "x").first()
    assert s["skewness"] == pytest.approx(1.763633, abs=1e-6)
    assert s["kurtosis"] == pytest.approx(3.228, abs=1e-3)


def test_bucketed_quantiles_match_in_memory(spark):
    rows = [(i % 3, float((i * 7919) % 1000) / 7.0) for i in range(3000)]
    df = spark.createDataFrame(rows, "g int, x double")
    fast = {(r["g"], r["p"]): r["value"] for r in grouped_quantiles(df, "x", [0.1, 0.5, 0.93], ["g"]).collect()}
    slow = {
        (r["g"], r["p"]): r["value"]
        for r in grouped_quantiles(df, "x", [0.1, 0.5, 0.93], ["g"], max_in_memory_values=1).collect()
    }
    assert fast.keys() == slow.keys()
    for k in fast:
        assert fast[k] == pytest.approx(slow[k])


def test_ecdf_counts_nulls(spark):
    df = spark.createDataFrame([(1.0,), (1.0,), (2.0,), (None,)], "price double")
    out = {r["price"]: r["ecdf"] for r in st.ecdf(df, "price").collect()}
    assert out == {1.0: 0.5, 2.0: 0.75}


def test_impute_built_up(spark):
    df = spark.createDataFrame(
        [(1105.0, 900.0, None, 1.0, None), (None, 650.0, None, 1.0, None), (None, None, None, 1.0, None)],
        "super_built_up_area double, carpet_area double, built_up_area double, price double, area double",
    )
    assert [r[0] for r in rp.impute_built_up(df).select("built_up_area").collect()] == [1000.0, 722.0, None]


def test_mode_pass_ties_and_votes(spark):
    rows = [("a", "Undefined"), ("a", "Undefined"), ("a", "Old Property"), ("b", "Undefined"), ("b", "Under Construction"), ("c", "Undefined"), ("c", "Old Property")]
    df = spark.createDataFrame(rows, "sector string, agePossession string")
    out = rp.mode_pass(df, "agePossession", ["sector"]).groupBy("sector").agg(F.collect_set("agePossession").alias("s"))
    got = {r["sector"]: sorted(r["s"]) for r in out.collect()}
    assert got["a"] == ["Old Property", "Undefined"]
    assert got["b"] == ["Undefined", "Under Construction"]
    assert got["c"] == ["Old Property"]
