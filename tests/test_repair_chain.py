"""From hand fixes to the model table, on made-up engineered listings."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from parcelkit.operators.joins import update_from
from parcelkit.operators.stats import target_correlation
from parcelkit.plans import repair
from parcelkit.plans.features import ENGINEERED_COLUMNS
from parcelkit.sources.tables import read_csv, write_csv

TYPES = {
    **dict.fromkeys(["property_id", "property_type", "society", "sector", "balcony", "facing", "agePossession"], "string"),
    **dict.fromkeys(["price", "price_per_sqft", "area", "super_built_up_area", "built_up_area", "carpet_area"], "double"),
    "scraped_at": "timestamp",
}
USUAL = {
    **{"property_type": "flat", "society": "s", "sector": "sector 1", "balcony": "1", "agePossession": "Old Property"},
    **{"price": 1.0, "price_per_sqft": 10_000.0, "area": 1000.0, "built_up_area": 900.0},
    **{"bedRoom": 2, "bathroom": 2, "floorNum": 3, "furnishing_type": 0, "luxury_score": 60},
    **dict.fromkeys(["study_room", "servant_room", "store_room", "pooja_room", "others"], 0),
}


def listings(spark, *changes):
    rows = [tuple({**USUAL, "property_id": f"p{i}", **c}.get(n) for n in ENGINEERED_COLUMNS) for i, c in enumerate(changes)]
    return spark.createDataFrame(rows, ", ".join(f"{c} {TYPES.get(c, 'int')}" for c in ENGINEERED_COLUMNS))


def by_id(df):
    return {r["property_id"]: r for r in df.collect()}


def test_fixes(spark):
    day = [dt.datetime(2024, 7, d) for d in range(1, 9)]
    fixes = [
        (1, "p0", "drop", None, None, None, day[0]),
        (2, "p1", "set", "area", "1200 sq.ft.", None, day[1]),
        (3, "p1", "set", "area", "1300", None, day[3]),
        (4, "p1", "set", "area", "1400", None, day[2]),
        (5, "p2", "set", "bedRoom", "9876543210", None, day[1]),  # no int holds it
        (6, "p2", "set", "price", "about 3", None, day[1]),
        (7, "p2", "set", "society", "4", None, day[1]),
        (8, "gone", "drop", None, None, None, day[1]),
        (9, "p2", "set", "floorNum", "7", None, day[1]),
    ]
    table = spark.createDataFrame(fixes, "fix_id long, property_id string, action string, field string, value string, note string, noted_at timestamp")
    got = by_id(repair.apply_fixes(listings(spark, {}, {}, {}, {}), table))
    assert set(got) == {"p1", "p2", "p3"}
    assert (got["p1"]["area"], got["p2"]["bedRoom"], got["p2"]["price"], got["p2"]["society"], got["p2"]["floorNum"]) == (1300, 2, 1, "s", 7)


def test_outliers_are_repaired_then_trimmed(spark):
    usual = [{"price_per_sqft": 10_000.0 + i} for i in range(20)]
    odd = [
        {"area": 100.0, "price_per_sqft": 90_000.0, "price": 0.9},  # in square yards: 900 sq.ft. at 10,000
        {"area": 1500.0, "price_per_sqft": 90_000.0, "price": 9.0},  # a true 60,000 a sq.ft.
        {"bedRoom": 21},
        {"area": 100_000.0},
        {"price_per_sqft": None},
    ]
    got = by_id(repair.treat(listings(spark, *usual, *odd)))
    assert set(got) == {f"p{i}" for i in range(21)}
    assert (got["p20"]["area"], got["p20"]["price_per_sqft"]) == (900, 10_000)


def test_imputation_and_model_table(spark):
    rows = [
        {"built_up_area": None, "super_built_up_area": 1105.0, "carpet_area": 909.0},  # mean of 1000 and 1010
        {"built_up_area": None, "super_built_up_area": None, "carpet_area": None},
        {"built_up_area": 900.0, "price": 3.0, "area": 2500.0},  # too small for its price
        {"floorNum": None, "agePossession": "Undefined"},
        {"property_type": "house", "floorNum": 2},
        {"property_type": "house", "floorNum": 3, "luxury_score": 20},
        {"property_type": "house", "floorNum": 40, "agePossession": "Undefined", "sector": "sector 2", "luxury_score": 160},
    ]
    imputed = repair.impute(listings(spark, *rows))
    got = by_id(imputed)
    assert [got[f"p{i}"]["built_up_area"] for i in range(3)] == [1005, None, 2500]
    assert got["p3"]["floorNum"] == 3 and got["p3"]["agePossession"] == "Old Property"
    # Alone in its sector, so only the listings of its type tell its age.
    assert got["p6"]["agePossession"] == "Old Property"
    table = by_id(repair.model_table(imputed))
    assert list(table["p0"].asDict()) == repair.MODEL_COLUMNS
    bands = [(table[p]["luxury_category"], table[p]["floor_category"]) for p in ("p4", "p5", "p6")]
    assert bands == [("Medium", "Low Floor"), ("Low", "Mid Floor"), ("High", "High Floor")]


def test_update_adds_no_rows_and_keeps_cells_without_news(spark):
    df = spark.createDataFrame([(1, "a", 1), (2, "b", 2)], "k int, s string, n int")
    news = spark.createDataFrame([(1, None, 5), (3, "z", 9)], "k int, s string, n int")
    assert sorted(map(tuple, update_from(df, news, ["k"], ["s", "n"]).collect())) == [(1, "a", 5), (2, "b", 2)]


def test_features_ranked_by_correlation(spark):
    df = spark.range(10).select(F.col("id").cast("double").alias("y"), (-F.col("id")).alias("down"), (F.col("id") * 3).alias("up"))
    ranked = target_correlation(df, "y", ["down", "up"]).orderBy("rank").collect()
    assert [(r["feature"], round(r["correlation"], 6)) for r in ranked] == [("up", 1), ("down", -1)]


def test_csv_round_trip(spark, tmp_path):
    rows = [("a, \"b\"\nc", 1.5), (None, None), ("₹ ★", -2.0)]
    write_csv(spark.createDataFrame(rows, "t string, x double"), str(tmp_path / "t"))
    back = read_csv(spark, str(tmp_path / "t"), "t string, x double")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    assert pytest.approx(-0.5) == back.agg(F.sum("x")).first()[0]
