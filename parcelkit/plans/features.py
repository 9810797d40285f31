"""Feature engineering: areas, room flags, age classes, furnishing counts and
levels, amenities and luxury scores, per listing.

All per-listing features are projections of the listing row (no shuffle). The
only joins are the amenity fill from the project catalogue (hot-key aware) and
the amenity weights (a fixed, size-checked table applied as a map literal).
Furnishing levels come from one k-means fit over scaled count vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelkit.functions import areas as ar
from parcelkit.functions.literals import parse_list_or_empty
from parcelkit.functions.text import clean_name
from parcelkit.operators.joins import is_small, skew_aware_lookup
from parcelkit.operators.stats import target_correlation
from parcelkit.plans.listings import listings
from parcelkit.session import cut_lineage, store_table
from parcelkit.sources import read_table

KEY = ["property_id", "property_type"]

# Extra-room flags: output column → substring looked for in the lower-cased text.
ROOM_FLAGS = {
    "study_room": "study room",
    "servant_room": "servant room",
    "store_room": "store room",
    "pooja_room": "pooja room",
    "others": "others",
}

MAX_WEIGHTS_AS_LITERAL = 10_000


# ---------------------------------------------------------------- areas


def with_areas(df: DataFrame, text: str = "areaWithType", area: str = "area") -> DataFrame:
    """Add super_built_up_area, built_up_area and carpet_area in square feet."""
    sup = ar.super_built_up_area(text)
    built = ar.built_up_area_raw(text)
    carpet = ar.carpet_area(text)
    return df.withColumns(
        {
            "super_built_up_area": sup,
            "built_up_area": ar.plot_area_fallback(text, area, sup, built, carpet),
            "carpet_area": carpet,
        }
    )


def extract_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Super built-up, built-up and carpet area per listing."""
    return with_areas(listings(spark, data_dir)).select(*KEY, "super_built_up_area", "built_up_area", "carpet_area")


# ---------------------------------------------------------------- rooms and age


def room_flags(c: str = "additionalRoom") -> dict[str, Column]:
    text = F.lower(F.col(c))
    return {name: F.coalesce(text.contains(sub), F.lit(False)).cast("int") for name, sub in ROOM_FLAGS.items()}


def additional_room_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 flags for study, servant, store and pooja rooms and other rooms."""
    return listings(spark, data_dir).select(*KEY, *[v.alias(k) for k, v in room_flags().items()])


def age_class(c: str = "agePossession") -> Column:
    """One of six age classes from the possession text (first rule wins)."""
    x = F.col(c)
    last = F.element_at(F.split(x, " "), -1)
    return (
        F.when(x.isNull(), F.lit("Undefined"))
        .when(
            x.contains("0 to 1 Year Old") | x.contains("Within 6 months") | x.contains("Within 3 months"),
            F.lit("New Property"),
        )
        .when(x.contains("1 to 5 Year Old"), F.lit("Relatively New"))
        .when(x.contains("5 to 10 Year Old"), F.lit("Moderately Old"))
        .when(x.contains("10+ Year Old"), F.lit("Old Property"))
        .when(x.contains("Under Construction") | x.contains("By"), F.lit("Under Construction"))
        .when(last.rlike(r"^[+-]?[0-9]+$"), F.lit("Under Construction"))
        .otherwise(F.lit("Undefined"))
    )


def age_possession_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw possession text and its age class per listing."""
    return listings(spark, data_dir).select(*KEY, F.col("agePossession").alias("raw"), age_class().alias("agePossession"))


# ---------------------------------------------------------------- furnishings


def furnishing_entries(c: str = "furnishDetails") -> Column:
    """Array of struct(item, count) from a furnishing list: 'No X' → 0, 'n X' → n, 'X' → 1."""
    items = F.filter(parse_list_or_empty(c), lambda s: s.isNotNull())
    return F.transform(
        items,
        lambda s: F.struct(
            F.regexp_replace(F.regexp_replace(s, r"^No ", ""), r"^[0-9]+ ", "").alias("item"),
            F.when(s.startswith("No "), F.lit(0))
            .when(s.rlike(r"^[0-9]+ "), F.regexp_extract(s, r"^([0-9]+) ", 1).try_cast("int"))
            .otherwise(F.lit(1))
            .alias("count"),
        ),
    )


def furnishing_vocabulary(df: DataFrame, c: str = "furnishDetails") -> list[str]:
    """Sorted distinct furnishing item names. Every listing gets a count for each, so they fit a row."""
    names = df.select(F.explode(furnishing_entries(c)["item"]).alias("item")).distinct()
    return sorted(r[0] for r in names.collect())


def with_furnishing_counts(df: DataFrame, vocab: Sequence[str], c: str = "furnishDetails", out: str = "_fc") -> DataFrame:
    """Add an array of counts per vocabulary item, in vocabulary order (0 when absent).

    When an item repeats, its first occurrence counts. The parsed entries are a column of
    their own, so the list is parsed once per row.
    """
    parsed = df.withColumn("_fe", furnishing_entries(c))
    items, counts = F.col("_fe")["item"], F.col("_fe")["count"]
    found = [F.get(counts, (F.array_position(items, F.lit(v)) - 1).cast("int")) for v in vocab]
    return parsed.withColumn(out, F.array(*[F.coalesce(n, F.lit(0)) for n in found])).drop("_fe")


def furnishing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listing and furnishing item with its count."""
    df = listings(spark, data_dir)
    vocab = furnishing_vocabulary(df)
    v = F.array(*[F.lit(x) for x in vocab])
    counted = with_furnishing_counts(df, vocab)
    return counted.select(*KEY, F.explode(F.arrays_zip(v.alias("item"), F.col("_fc").alias("count"))).alias("e")).select(
        *KEY, F.col("e.item").alias("item"), F.col("e.count").cast("int").alias("count")
    )


def scaled_counts(df: DataFrame, vocab: Sequence[str], counts_col: str = "_fc") -> tuple[DataFrame, int]:
    """z-score each count column with its population std (constant columns give 0);
    returns the frame with a ``features`` vector and the number of non-constant items.

    The per-item statistics come from one aggregate over (item position, count)
    pairs, so the count array is read once per row.
    """
    n_items = len(vocab)
    stats = (
        df.select(F.posexplode(counts_col).alias("pos", "x"))
        .groupBy("pos")
        .agg(F.avg("x").alias("m"), F.stddev_pop("x").alias("s"))
        .collect()
    )
    by_pos = {r["pos"]: r for r in stats}
    means = [float(by_pos[i]["m"] or 0.0) if i in by_pos else 0.0 for i in range(n_items)]
    stds = [float(by_pos[i]["s"] or 0.0) if i in by_pos else 0.0 for i in range(n_items)]
    mean_arr = F.array(*[F.lit(m) for m in means])
    inv_arr = F.array(*[F.lit(1.0 / s if s > 0 else 0.0) for s in stds])
    z = F.transform(
        F.col(counts_col),
        lambda x, i: (x.cast("double") - F.element_at(mean_arr, i + 1)) * F.element_at(inv_arr, i + 1),
    )
    out = df.withColumn("features", array_to_vector(z))
    return out, sum(1 for s in stds if s > 0)


def _furnishing_points(
    df: DataFrame, store: Callable[[DataFrame], DataFrame] = store_table
) -> tuple[DataFrame, list[str], int]:
    """``df`` with scaled furnishing counts, the vocabulary and its non-constant items.

    The counts are written by ``store``, since scaling and clustering take many passes over them.
    """
    vocab = furnishing_vocabulary(df)
    pts = store(with_furnishing_counts(df, vocab).drop("furnishDetails"))
    pts, non_constant = scaled_counts(pts, vocab)
    return pts, vocab, non_constant


def _kmeans(k: int, seed: int) -> KMeans:
    return KMeans(k=k, seed=seed, maxIter=300, tol=0.0, featuresCol="features", predictionCol="_cluster")


def wcss(assigned: DataFrame, dims: int) -> float:
    """Sum of squared distances of points to the mean of their own cluster."""
    arr = assigned.withColumn("_x", F.col("_z"))
    means = arr.groupBy("_cluster").agg(*[F.avg(F.col("_x")[i]).alias(f"c{i}") for i in range(dims)])
    j = arr.join(F.broadcast(means), "_cluster")
    sq = sum((F.col("_x")[i] - F.col(f"c{i}")) ** 2 for i in range(dims)) if dims else F.lit(0.0)
    return float(j.agg(F.sum(sq)).first()[0] or 0.0)


def kmeans_elbow(spark: SparkSession, data_dir: str, ks: Sequence[int] = range(1, 11), seed: int = 42) -> DataFrame:
    """Within-cluster sum of squares of k-means on scaled furnishing counts, per k."""
    from pyspark.ml.functions import vector_to_array

    # The first centres are drawn by row order, which this checkpoint keeps.
    pts, vocab, non_constant = _furnishing_points(listings(spark, data_dir).select("furnishDetails"), cut_lineage)
    pts = pts.select("features").withColumn("_z", vector_to_array("features")).persist()
    n = pts.count()
    rows = []
    for k in ks:
        if k == 1:
            rows.append((1, float(n * non_constant)))
            continue
        model = _kmeans(k, seed).fit(pts)
        rows.append((int(k), wcss(model.transform(pts), len(vocab))))
    pts.unpersist()
    return spark.createDataFrame(rows, "k int, wcss double")


def with_furnishing_type(df: DataFrame, k: int = 3, seed: int = 42) -> DataFrame:
    """Add ``furnishing_type`` 0…k−1: k-means clusters of scaled furnishing counts,
    numbered by ascending mean total item count of their members."""
    pts, vocab, _ = _furnishing_points(df)
    pts = pts.withColumn("_total", F.aggregate("_fc", F.lit(0), lambda a, x: a + x))
    model = _kmeans(k, seed).fit(pts.select("features"))
    assigned = model.transform(pts)
    order = assigned.groupBy("_cluster").agg(F.avg("_total").alias("_m")).collect()
    ranked = sorted(order, key=lambda r: (r["_m"], r["_cluster"]))
    mapping = {int(r["_cluster"]): i for i, r in enumerate(ranked)}
    m = F.create_map(*[x for c, i in mapping.items() for x in (F.lit(c), F.lit(i))])
    return assigned.withColumn("furnishing_type", F.try_element_at(m, F.col("_cluster")).cast("int")).drop(
        "_fc", "_total", "features", "_cluster"
    )


def furnishing_clusters(spark: SparkSession, data_dir: str, k: int = 3, seed: int = 42) -> DataFrame:
    """Furnishing level 0 (least) … 2 (most) per listing."""
    return with_furnishing_type(listings(spark, data_dir, [*KEY, "furnishDetails"]), k, seed).select(*KEY, "furnishing_type")


# ---------------------------------------------------------------- amenities


def project_facilities(projects: DataFrame) -> DataFrame:
    """Cleaned project name → smallest TopFacilities text among projects of that name."""
    return (
        projects.filter(F.col("PropertyName") != "PropertyName")
        .select(clean_name("PropertyName").alias("_pname"), "TopFacilities")
        .groupBy("_pname")
        .agg(F.min("TopFacilities").alias("_facilities"))
    )


def fill_features(df: DataFrame, projects: DataFrame) -> DataFrame:
    """Fill null ``features`` from the matching project's top facilities; adds ``filled``.

    Only listings that need a fill take part in the join, and hot societies are
    joined against a broadcast slice of the lookup.
    """
    lookup = project_facilities(projects)
    need = F.col("features").isNull() & F.col("society").isNotNull()
    to_fill = df.filter(need)
    rest = df.filter(~need | need.isNull()).withColumn("filled", F.lit(False))
    joined = skew_aware_lookup(to_fill, lookup, "society", "_pname", how="left")
    filled = joined.withColumn("filled", F.col("_facilities").isNotNull()).withColumn(
        "features", F.coalesce(F.col("features"), F.col("_facilities"))
    ).drop("_pname", "_facilities")
    return rest.unionByName(filled)


def fill_features_from_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings' amenity lists, filled from the project catalogue where missing."""
    df = listings(spark, data_dir).select(*KEY, "society", "features")
    return fill_features(df, read_table(spark, data_dir, "projects")).select(*KEY, "society", "features", "filled")


def amenity_items(c: str = "features") -> Column:
    """Distinct amenity items of a list literal (empty for null or unparseable text)."""
    return F.array_distinct(parse_list_or_empty(c))


def amenity_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listing and distinct amenity it offers."""
    df = fill_features(listings(spark, data_dir).select(*KEY, "society", "features"), read_table(spark, data_dir, "projects"))
    return df.select(*KEY, F.explode(amenity_items()).alias("amenity"))


def with_luxury_score(df: DataFrame, weights: DataFrame, c: str = "features") -> DataFrame:
    """Add ``luxury_score``: summed weights of the distinct amenities (unknown items add 0).

    The weight table is small and fixed; after a size check it is applied as a map
    literal inside the projection, so scoring needs no shuffle. Larger weight
    tables take the explode-and-join path.
    """
    items = amenity_items(c)
    if is_small(weights, MAX_WEIGHTS_AS_LITERAL):
        pairs = weights.filter(F.col("amenity").isNotNull()).select("amenity", "weight").collect()
        if not pairs:
            return df.withColumn("luxury_score", F.lit(0))
        m = F.create_map(*[x for r in pairs for x in (F.lit(r["amenity"]), F.lit(int(r["weight"] or 0)))])
        score = F.aggregate(items, F.lit(0), lambda acc, x: acc + F.coalesce(F.try_element_at(m, x), F.lit(0)))
        return df.withColumn("luxury_score", score.cast("int"))
    exploded = df.select(*KEY, F.explode(items).alias("amenity"))
    scored = (
        exploded.join(weights.select("amenity", "weight"), "amenity", "left")
        .groupBy(*KEY)
        .agg(F.coalesce(F.sum("weight"), F.lit(0)).cast("int").alias("luxury_score"))
    )
    return df.join(scored, KEY, "left").withColumn("luxury_score", F.coalesce("luxury_score", F.lit(0)))


def _scored_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    df = fill_features(listings(spark, data_dir), read_table(spark, data_dir, "projects"))
    return with_luxury_score(df, read_table(spark, data_dir, "amenity_weights"))


def luxury_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Luxury score per listing."""
    return _scored_listings(spark, data_dir).select(*KEY, "luxury_score")


def luxury_band(c: str = "luxury_score") -> Column:
    x = F.col(c)
    return F.when((x >= 0) & (x < 50), "Low").when((x >= 50) & (x < 150), "Medium").when((x >= 150) & (x <= 175), "High")


def floor_band(c: str = "floorNum") -> Column:
    x = F.col(c)
    return (
        F.when((x >= -1) & (x <= 2) & (x == F.floor(x)), "Low Floor")
        .when((x >= 3) & (x <= 10) & (x == F.floor(x)), "Mid Floor")
        .when((x >= 11) & (x <= 51) & (x == F.floor(x)), "High Floor")
    )


def luxury_and_floor_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Luxury and floor categories per listing."""
    df = _scored_listings(spark, data_dir)
    return df.select(
        *KEY,
        "luxury_score",
        luxury_band().alias("luxury_category"),
        "floorNum",
        floor_band().alias("floor_category"),
    )


# ---------------------------------------------------------------- all features

ENGINEERED_COLUMNS = [
    "property_id",
    "property_type",
    "society",
    "sector",
    "price",
    "price_per_sqft",
    "area",
    "bedRoom",
    "bathroom",
    "balcony",
    "floorNum",
    "facing",
    "agePossession",
    "super_built_up_area",
    "built_up_area",
    "carpet_area",
    "study_room",
    "servant_room",
    "store_room",
    "pooja_room",
    "others",
    "furnishing_type",
    "luxury_score",
    "scraped_at",
]


def engineer(df: DataFrame, projects: DataFrame, weights: DataFrame) -> DataFrame:
    """All engineered features of a listings frame; the raw text columns are dropped."""
    out = with_areas(df).withColumns(room_flags()).withColumn("agePossession", age_class())
    derived = [c for c in ENGINEERED_COLUMNS if c not in ("furnishing_type", "luxury_score")]
    # Stored, because the fill reads the listings in two parts and the furnishings are read once more.
    out = store_table(out.select(*derived, "features", "furnishDetails"))
    out = with_luxury_score(fill_features(out, projects), weights).select(*derived, "luxury_score", "furnishDetails")
    return store_table(with_furnishing_type(out).select(*ENGINEERED_COLUMNS))


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The engineered listings table."""
    return engineer(
        listings(spark, data_dir),
        read_table(spark, data_dir, "projects"),
        read_table(spark, data_dir, "amenity_weights"),
    )


RANKED_FEATURES = [
    "price_per_sqft",
    "area",
    "bedRoom",
    "bathroom",
    "floorNum",
    "super_built_up_area",
    "built_up_area",
    "carpet_area",
    "study_room",
    "servant_room",
    "store_room",
    "pooja_room",
    "others",
    "luxury_score",
]


def price_correlation_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric features by their correlation with price, highest first."""
    return target_correlation(engineer_features(spark, data_dir), "price", RANKED_FEATURES)
