"""Declared schemas of the raw input tables.

Scrapers deliver every ad column as text; only the scrape time is typed. Reading
with a declared schema avoids inference passes and fails fast on drift.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()

_AD_COMMON_HEAD = ["property_id", "property_name", "link", "society", "price"]
_AD_COMMON_MID = ["areaWithType", "bedRoom", "bathroom", "balcony", "additionalRoom"]
_AD_COMMON_TAIL = ["facing", "agePossession", "nearbyLocations", "furnishDetails", "features"]


def _strings(names: list[str]) -> list[T.StructField]:
    return [T.StructField(n, _S, True) for n in names]


FLAT_ADS = T.StructType(
    _strings(_AD_COMMON_HEAD + ["area"] + _AD_COMMON_MID + ["floorNum"] + _AD_COMMON_TAIL)
    + [T.StructField("scraped_at", T.TimestampType(), True)]
)

HOUSE_ADS = T.StructType(
    _strings(_AD_COMMON_HEAD + ["rate"] + _AD_COMMON_MID + ["noOfFloor"] + _AD_COMMON_TAIL)
    + [T.StructField("scraped_at", T.TimestampType(), True)]
)

PROJECTS = T.StructType(
    _strings(
        [
            "PropertyName",
            "PropertySubName",
            "NearbyLocations",
            "LocationAdvantages",
            "Link",
            "PriceDetails",
            "TopFacilities",
        ]
    )
)

AMENITY_WEIGHTS = T.StructType(
    [T.StructField("amenity", _S, True), T.StructField("weight", T.IntegerType(), True)]
)

AD_FIXES = T.StructType(
    [
        T.StructField("fix_id", T.LongType(), True),
        T.StructField("property_id", _S, True),
        T.StructField("action", _S, True),
        T.StructField("field", _S, True),
        T.StructField("value", _S, True),
        T.StructField("note", _S, True),
        T.StructField("noted_at", T.TimestampType(), True),
    ]
)

PROJECT_LOOKUPS = T.StructType(
    [
        T.StructField("lookup_id", T.LongType(), True),
        T.StructField("project_name", _S, True),
        T.StructField("top_n", T.IntegerType(), True),
        T.StructField("requested_at", T.TimestampType(), True),
    ]
)

VALUATION_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("property_type", _S, True),
        T.StructField("sector", _S, True),
        T.StructField("bedRoom", T.DoubleType(), True),
        T.StructField("bathroom", T.DoubleType(), True),
        T.StructField("balcony", _S, True),
        T.StructField("agePossession", _S, True),
        T.StructField("built_up_area", T.DoubleType(), True),
        T.StructField("servant_room", T.DoubleType(), True),
        T.StructField("store_room", T.DoubleType(), True),
        T.StructField("furnishing_type", _S, True),
        T.StructField("luxury_category", _S, True),
        T.StructField("floor_category", _S, True),
        T.StructField("requested_at", T.TimestampType(), True),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "flat_ads": FLAT_ADS,
    "house_ads": HOUSE_ADS,
    "projects": PROJECTS,
    "amenity_weights": AMENITY_WEIGHTS,
    "ad_fixes": AD_FIXES,
    "project_lookups": PROJECT_LOOKUPS,
    "valuation_requests": VALUATION_REQUESTS,
}
