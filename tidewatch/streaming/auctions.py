"""Streaming ingest of the auction event stream and streaming hot items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewatch.operators import auctions as au
from tidewatch.sinks import topics as sinks
from tidewatch.streaming.runner import start_batches

CATALOGUE = ["event_id", "event_type", "event_time", "entity_id", "valid"]


def _ingest_writer(work: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        b = au.classify(batch).persist()
        sinks.write_batch(b.select(*CATALOGUE), f"{work}/catalogue", batch_id)
        valid = b.where(F.col("valid"))
        sinks.write_batch(au.persons(valid), f"{work}/persons", batch_id)
        sinks.write_batch(au.auctions(valid), f"{work}/auctions", batch_id)
        sinks.write_batch(au.bids(valid), f"{work}/bids", batch_id)
        sinks.write_batch(b.where(~F.col("valid")).drop("valid", "entity_id"),
                          f"{work}/quarantine", batch_id)
        b.unpersist()
    return write


def start_ingest(events: DataFrame, work: str, available_now: bool = True) -> StreamingQuery:
    """Split the event stream into person, auction and bid tables and a
    quarantine of invalid events. Repeated event ids are dropped by streaming
    deduplication, whose state is checkpointed, so they stay dropped across
    restarts; late events are kept whatever their event time."""
    return start_batches(events.dropDuplicates(["event_id"]), _ingest_writer(work),
                         f"{work}/checkpoints/ingest", available_now=available_now)


def read_catalogue(spark: SparkSession, work: str) -> DataFrame:
    return spark.read.parquet(f"{work}/catalogue").select(*CATALOGUE)


def start_hot_items(events: DataFrame, work: str, delay: str = "10 minutes",
                    size: str = "1 hour", slide: str = "10 minutes",
                    available_now: bool = True) -> StreamingQuery:
    """Streaming query 5: bid counts per window and auction are kept in state
    until the event-time watermark (greatest bid time minus ``delay``) passes
    the window's end; a closed window's counts all arrive in one micro-batch,
    where its most-bid auctions (ties kept) are written."""
    bids = au.bids(events.dropDuplicates(["event_id"])).withWatermark("date_time", delay)
    counts = (bids.groupBy(F.window("date_time", size, slide).alias("w"), "auction")
              .agg(F.count(F.lit(1)).alias("bids")))

    def write(batch: DataFrame, batch_id: int) -> None:
        c = batch.select(F.col("w.start").alias("window_start"), "auction", "bids")
        top = c.groupBy("window_start").agg(F.max("bids").alias("bids"))
        sinks.write_batch(c.join(top, ["window_start", "bids"])
                          .select("window_start", "auction", "bids"), f"{work}/hot_items", batch_id)
    return start_batches(counts, write, f"{work}/checkpoints/hot_items")
