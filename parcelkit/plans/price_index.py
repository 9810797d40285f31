"""A monthly index of asking prices for homes of the same kind, from one regression."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelkit.plans.features import age_class
from parcelkit.plans.listings import typed_ads
from parcelkit.session import cut_lineage

MEASURES = ["log_area", "bedRoom", "bathroom", "log_price"]
LEVELS = ["property_type", "age", "month"]


def monthly_ads(ads: DataFrame) -> DataFrame:
    """The latest scrape of each ad in each month, with what the index compares.

    Ads without a sector, time, bedrooms, bathrooms, or a positive price and area are left out
    after the latest scrape is chosen.
    """
    order = F.struct(
        (-F.unix_micros("scraped_at")).alias("age"),
        F.col("price").isNull().alias("no_price"),
        "price",
        F.col("price_per_sqft").isNull().alias("no_rate"),
        "price_per_sqft",
        "area",
        "bedRoom",
        "bathroom",
        "agePossession",
    )
    month = F.to_date(F.trunc("scraped_at", "month")).alias("month")
    latest = (
        ads.filter("scraped_at is not null and sector is not null")
        .groupBy("property_type", "property_id", "sector", month)
        .agg(F.min(order).alias("ad"))
        .select("property_type", "sector", "month", "ad.price", "ad.area", "ad.bedRoom", "ad.bathroom", "ad.agePossession")
        .filter("price > 0 and area > 0 and bedRoom is not null and bathroom is not null")
    )
    return latest.select(
        "sector", "property_type", age_class().alias("age"), "month", F.log("area").alias("log_area"),
        F.col("bedRoom").cast("double").alias("bedRoom"), F.col("bathroom").cast("double").alias("bathroom"),
        F.log("price").alias("log_price"),
    )


def _products_within_sectors(levels: list[tuple[str, object]]):
    """A function that sums the products of all pairs of columns around a sector's means, and their number."""
    place = {level: len(MEASURES) + i for i, level in enumerate(levels)}
    width = len(MEASURES) + len(levels)

    def products(kinds: pd.DataFrame) -> pd.DataFrame:
        gram, total, n = np.zeros((width, width)), np.zeros(width), 0
        k = len(MEASURES)
        for row in kinds.to_dict("records"):
            marks = [place[name, row[name]] for name in LEVELS]
            sums = np.array([row[f"sum_{m}"] for m in MEASURES])
            gram[:k, :k] += np.array([[row[f"sum_{min(a, b)}_{max(a, b)}"] for b in MEASURES] for a in MEASURES])
            gram[:k, marks] += sums[:, None]
            gram[marks, :k] += sums
            gram[np.ix_(marks, marks)] += row["n"]
            total[:k] += sums
            total[marks] += row["n"]
            n += row["n"]
        within = gram - np.outer(total, total) / n
        i, j = np.nonzero(within)
        return pd.DataFrame({"i": i, "j": j, "value": within[i, j]})

    return products, width


def month_effects(within: np.ndarray, months: list[int]) -> list[float | None]:
    """Each month's effect less the first one's; None where the data don't determine it.

    ``within`` holds the products of the columns, the price among them as column 3; ``months``
    are the places of the months.
    """
    price = MEASURES.index("log_price")
    rest = [i for i in range(len(within)) if i != price]
    scale = np.sqrt(np.maximum(np.diag(within)[rest], 0))
    scale[scale < 1e-9] = 1.0
    values, vectors = np.linalg.eigh(within[np.ix_(rest, rest)] / np.outer(scale, scale))
    known = values > 1e-9 * len(rest)
    solution = vectors[:, known] @ ((vectors[:, known].T @ (within[rest, price] / scale)) / values[known])
    found = []
    for month in months:
        contrast = np.zeros(len(rest))
        contrast[rest.index(month)] += 1 / scale[rest.index(month)]
        contrast[rest.index(months[0])] -= 1 / scale[rest.index(months[0])]
        open_part = np.linalg.norm(vectors[:, ~known].T @ contrast)
        determined = open_part <= 1e-6 * max(np.linalg.norm(contrast), 1e-300)
        found.append(float(contrast @ solution) if determined else None)
    return found


def price_index(ads: DataFrame) -> DataFrame:
    """The index per month from rows of ``monthly_ads``; the earliest month has 100.

    Logarithmic prices are explained by area, rooms, type, age class, sector and month. Sectors
    are swept out one by one where they lie, on counts and sums per kind of ad, so only a small
    table of products per pair of columns reaches the driver, whatever the number of ads or
    sectors.
    """
    spark = ads.sparkSession
    pairs = sorted({(min(a, b), max(a, b)) for a in MEASURES for b in MEASURES})
    kinds = cut_lineage(
        ads.groupBy("sector", *LEVELS).agg(
            F.count(F.lit(1)).alias("n"),
            *[F.sum(m).alias(f"sum_{m}") for m in MEASURES],
            *[F.sum(F.col(a) * F.col(b)).alias(f"sum_{a}_{b}") for a, b in pairs],
        )
    )
    counts = {r["month"]: r["n"] for r in kinds.groupBy("month").agg(F.sum("n").alias("n")).collect()}
    if not counts:
        return spark.createDataFrame([], "month date, n long, price_index double")
    levels = [(name, r[0]) for name in LEVELS for r in kinds.select(name).distinct().orderBy(name).collect()]
    products, width = _products_within_sectors(levels)
    cells = kinds.groupBy("sector").applyInPandas(products, "i int, j int, value double")
    within = np.zeros((width, width))
    for r in cells.groupBy("i", "j").agg(F.sum("value").alias("value")).collect():
        within[r["i"], r["j"]] = r["value"]
    months = sorted(counts)
    effects = month_effects(within, [len(MEASURES) + levels.index(("month", m)) for m in months])
    rows = [(m, counts[m], None if e is None else 100 * float(np.exp(e))) for m, e in zip(months, effects)]
    return spark.createDataFrame(rows, "month date, n long, price_index double")


def quality_adjusted_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly index of asking prices for like homes over the whole scrape span."""
    return price_index(monthly_ads(typed_ads(spark, data_dir)))
