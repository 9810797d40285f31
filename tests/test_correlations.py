"""Undefined correlations stay null, and jobs read only the columns that they need."""

import os

from parcelkit.operators.stats import correlation_matrix, crosstab
from parcelkit.plans import eda


def test_undefined_correlations_are_null(spark):
    rows = [(1.0, 2.0, 5.0, None), (2.0, 4.0, 5.0, 1.0), (3.0, 7.0, 5.0, None)]
    df = spark.createDataFrame(rows, "x double, y double, constant double, once double")
    got = {(r["column_a"], r["column_b"]): r for r in correlation_matrix(df, df.columns).collect()}
    # x deviates by -1, 0, 1 and y by -7/3, -1/3, 8/3: r = 5 / sqrt(2 * 38 / 3).
    assert abs(got["x", "y"]["correlation"] - 5 / (2 * 38 / 3) ** 0.5) < 1e-12
    assert got["x", "constant"]["correlation"] is None and got["constant", "constant"]["correlation"] is None
    assert got["x", "once"]["correlation"] is None and got["x", "once"]["n"] == 1


def test_crosstab_grid_holds_values_seen_beside_a_null(spark):
    df = spark.createDataFrame([(2, "flat"), (3, None), (None, "house")], "bedRoom int, property_type string")
    got = {(r["row_value"], r["property_type"]): r["rows"] for r in crosstab(df, "bedRoom", "property_type").collect()}
    assert got == {("2", "flat"): 1, ("2", "house"): 0, ("3", "flat"): 0, ("3", "house"): 0}


def test_sector_summary_reads_no_long_texts(spark, data_root):
    plan = eda.sector_price_summary(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().toString()
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas and not any(c in line for line in schemas for c in ("features:", "furnishDetails", "nearbyLocations", "areaWithType"))
