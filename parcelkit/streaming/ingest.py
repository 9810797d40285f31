"""Streaming jobs over arriving scraped-ad files.

Both jobs read the ad tables as file streams with declared schemas and process
each micro-batch in ``foreachBatch``. Every batch writes its output under its
own batch id with overwrite, and the stream checkpoint records which files were
consumed, so a restart neither loses nor doubles rows: a replayed batch simply
rewrites its own folder.

``ingest_listing_stream`` upserts by ad: each batch merges its rows into the listings
table that the batch before it left and writes the result as the next version. The
latest scrape of an ad wins, so late or repeated rows change nothing, and a reader needs
no more than the newest version. ``scrape_volume_by_day`` logs
per-batch (day, source, ad) counts and totals them, so late rows count in the
day they were scraped whenever they arrive.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelkit.plans.listings import LISTING_COLUMNS, _typed, combine_listings, latest_ads, quarantine, reject_reason
from parcelkit.session import checkpoint_dir
from parcelkit.sources.schemas import FLAT_ADS, HOUSE_ADS
from parcelkit.sources.versions import latest_version

SOURCES = {"flat": ("flat_ads", FLAT_ADS), "house": ("house_ads", HOUSE_ADS)}


def ad_stream(spark: SparkSession, data_dir: str, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """One ad table as a stream of Parquet files arriving in ``data_dir``.

    ``<table>.parquet`` and ``<table>-<anything>.parquet`` may each be a file or a folder
    of part files, as Spark writes it.
    """
    name, schema = SOURCES[source]
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(os.path.join(data_dir, f"{name}*.parquet"))


def _state_dir(spark: SparkSession, job: str, state_dir: str | None) -> str:
    return state_dir or os.path.join(checkpoint_dir(spark), "streams", f"{job}-{uuid.uuid4().hex}")


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    ).start()
    query.awaitTermination()


# ---------------------------------------------------------------- listings upsert


def listings_folder(state: str, source: str) -> str:
    """Where the versions of the listings table of one source lie."""
    return os.path.join(state, "listings", source)


def _ingest_handler(state: str, source: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        reason = reject_reason(F.col("property_id"), F.col("price"), F.col("bedRoom"))
        tagged = batch.withColumn("_reason", reason)
        kept = tagged.filter(F.col("_reason").isNull()).drop("_reason")
        rows = _typed(kept, source).select(*LISTING_COLUMNS)
        version = os.path.join(listings_folder(state, source), f"version-{batch_id:020d}")
        earlier = latest_version(batch.sparkSession, listings_folder(state, source), before=version)
        if earlier:
            rows = batch.sparkSession.read.parquet(earlier).unionByName(rows)
        latest_ads(rows, ["property_id"]).write.mode("overwrite").parquet(version)
        quarantine(batch, source).write.mode("overwrite").parquet(
            os.path.join(state, "quarantine", f"source={source}", f"batch={batch_id}")
        )

    return handle


def ingest(spark: SparkSession, data_dir: str, state_dir: str | None = None, max_files_per_trigger: int | None = None) -> str:
    """Merge all newly arrived ad files into the listings table; returns the state folder."""
    state = _state_dir(spark, "ingest_listing_stream", state_dir)
    for source in SOURCES:
        _run(
            ad_stream(spark, data_dir, source, max_files_per_trigger),
            _ingest_handler(state, source),
            os.path.join(state, "checkpoints", source),
        )
    return state


def current_listings(spark: SparkSession, state: str) -> DataFrame:
    """The listings table as the last finished batches left it; empty before the first one."""
    versions = [latest_version(spark, listings_folder(state, source)) for source in SOURCES]
    found = [spark.read.parquet(path) for path in versions if path]
    if found:
        return combine_listings(*found)
    return combine_listings(*[_typed(spark.createDataFrame([], schema), source) for source, (_, schema) in SOURCES.items()])


def quarantined(spark: SparkSession, state: str) -> DataFrame:
    """Junk rows seen by the stream, with their reasons."""
    return spark.read.parquet(os.path.join(state, "quarantine")).drop("batch")


def ingest_listing_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream both ad tables into the listings table and return its current state."""
    state = ingest(spark, data_dir, state_dir)
    return current_listings(spark, state)


# ---------------------------------------------------------------- daily volume


def _volume_handler(state: str, source: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        per_ad = (
            batch.filter(F.col("scraped_at").isNotNull())
            .groupBy(F.to_date("scraped_at").alias("day"), "property_id")
            .agg(F.count(F.lit(1)).alias("rows"))
        )
        per_ad.write.mode("overwrite").parquet(os.path.join(state, "volume", f"source={source}", f"batch={batch_id}"))

    return handle


def scrape_volume_by_day(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Daily raw-row and distinct-ad counts per source, from the ad streams."""
    state = _state_dir(spark, "scrape_volume_by_day", state_dir)
    for source in SOURCES:
        _run(ad_stream(spark, data_dir, source), _volume_handler(state, source), os.path.join(state, "checkpoints", source))
    logged = spark.read.parquet(os.path.join(state, "volume"))
    return logged.groupBy("day", "source").agg(
        F.sum("rows").cast("bigint").alias("rows"), F.count_distinct("property_id").alias("distinct_ads")
    )
