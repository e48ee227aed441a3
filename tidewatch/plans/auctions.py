"""The auction benchmark's queries over the auction event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewatch.operators import auctions as au
from tidewatch.sources import tables as tb


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return au.distinct_events(tb.read_table(spark, folder, "auction_events"))


def _distinct(events: DataFrame, *kinds) -> list[DataFrame]:
    """Events of each kind without repeats. Repeated events are exact copies, so the
    kind is chosen first: its filter reaches the scan and other events aren't shuffled."""
    return [au.distinct_events(kind(events)) for kind in kinds]


def auction_event_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct event with its type, time, entity id and validity (batch
    form of the catalogue the streaming ingest writes)."""
    return au.classify(_events(spark, folder)).select(
        "event_id", "event_type", "event_time", "entity_id", "valid")


def local_item_suggestion(spark: SparkSession, folder: str) -> DataFrame:
    """Query 3: category-10 auctions sold by people in Oregon, Idaho or California."""
    e = tb.read_table(spark, folder, "auction_events")
    return au.local_item_suggestion(*_distinct(e, au.persons, au.auctions))


def category_average_price(spark: SparkSession, folder: str) -> DataFrame:
    """Query 4: mean winning price of closed auctions per category."""
    e = tb.read_table(spark, folder, "auction_events")
    return au.category_average_price(*_distinct(e, au.auctions, au.bids))


def hot_items(spark: SparkSession, folder: str) -> DataFrame:
    """Query 5: most-bid auctions per one-hour window sliding every ten minutes."""
    e = tb.read_table(spark, folder, "auction_events")
    return au.hot_items(*_distinct(e, au.bids))


def new_user_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Query 8: people who open an auction within twelve hours of registering."""
    e = tb.read_table(spark, folder, "auction_events")
    return au.new_user_activity(*_distinct(e, au.persons, au.auctions))
