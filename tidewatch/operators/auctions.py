"""Auction-site benchmark queries over an event stream of persons, auctions and bids.

Events carry exactly one filled struct matching ``event_type``. Repeated
events (same ``event_id``) are copies and count once. The queries are the
benchmark's local-item suggestion (3), average price per category (4), hot
items (5) and new-user activity (8).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EVENT_TYPES = ("person", "auction", "bid")
#: Query 3 looks for auctions of this category sold by people in these states.
LOCAL_CATEGORY = 10
LOCAL_STATES = ("OR", "ID", "CA")


def distinct_events(events: DataFrame) -> DataFrame:
    return events.dropDuplicates(["event_id"])


def classify(events: DataFrame) -> DataFrame:
    """Per event: ``valid`` (known type with its struct filled) and the id of
    the entity it describes (person id, auction id, or the bid's auction)."""
    et = F.col("event_type")
    valid = F.coalesce(((et == "person") & F.col("person").isNotNull())
                       | ((et == "auction") & F.col("auction").isNotNull())
                       | ((et == "bid") & F.col("bid").isNotNull()), F.lit(False))
    entity = (F.when(et == "person", F.col("person.id"))
              .when(et == "auction", F.col("auction.id"))
              .when(et == "bid", F.col("bid.auction")))
    return events.withColumn("valid", valid).withColumn(
        "entity_id", F.when(valid, entity).cast("long"))


def persons(events: DataFrame) -> DataFrame:
    return events.where((F.col("event_type") == "person") & F.col("person").isNotNull()).select(
        "event_id", "event_time", "person.*")


def auctions(events: DataFrame) -> DataFrame:
    return events.where((F.col("event_type") == "auction") & F.col("auction").isNotNull()).select(
        "event_id", "event_time", "auction.*")


def bids(events: DataFrame) -> DataFrame:
    return events.where((F.col("event_type") == "bid") & F.col("bid").isNotNull()).select(
        "event_id", "event_time", "bid.*")


def local_item_suggestion(person: DataFrame, auction: DataFrame,
                          states: Sequence[str] = LOCAL_STATES,
                          category: int = LOCAL_CATEGORY) -> DataFrame:
    """Auctions of ``category`` whose seller lives in one of ``states``.

    The record of a person's or an auction's id is its earliest event, whatever
    later ones say; state is compared as stored.
    """
    people = (person.groupBy("id").agg(F.min(F.struct("event_id", "name", "city", "state")).alias("_p"))
              .select(F.col("id").alias("seller"), "_p.name", "_p.city", "_p.state")
              .where(F.col("state").isin(*states)))
    a = (auction.groupBy("id").agg(F.min(F.struct("event_id", "category", "seller")).alias("_a"))
         .where(F.col("_a.category") == category)
         .select(F.col("id").alias("auction_id"), F.col("_a.seller").alias("seller")))
    return a.join(people, "seller").select("auction_id", "seller", "name", "city", "state")


def category_average_price(auction: DataFrame, bid: DataFrame) -> DataFrame:
    """Mean winning price of closed auctions per category: a bid counts when it
    falls in the auction's open interval and meets the reserve; the winner is
    the highest counting bid."""
    a = auction.select(F.col("event_id").alias("_aid"), F.col("id").alias("_auction"),
                       F.col("date_time").alias("_open"), F.col("expires").alias("_close"),
                       F.col("reserve").alias("_reserve"), "category")
    b = bid.select(F.col("auction").alias("_auction"), F.col("date_time").alias("_bt"),
                   F.col("price").alias("_price"))
    wins = (a.join(b, "_auction")
            .where((F.col("_bt") >= F.col("_open")) & (F.col("_bt") < F.col("_close"))
                   & (F.col("_price") >= F.col("_reserve")))
            .groupBy("_aid", "category").agg(F.max("_price").alias("_win")))
    return wins.groupBy("category").agg(F.count(F.lit(1)).alias("auctions"),
                                        F.avg("_win").alias("average_price"))


def hot_items(bid: DataFrame, size: str = "1 hour", slide: str = "10 minutes") -> DataFrame:
    """Per sliding window of bid time, the auctions with the most bids (ties kept).

    Counting is a partial aggregation per (window, auction); the per-window
    maximum is a second, much smaller aggregation joined back.
    """
    counts = (bid.groupBy(F.window("date_time", size, slide).alias("_w"), "auction")
              .agg(F.count(F.lit(1)).alias("bids"))
              .select(F.col("_w.start").alias("window_start"), "auction", "bids"))
    top = counts.groupBy("window_start").agg(F.max("bids").alias("bids"))
    return counts.join(top, ["window_start", "bids"]).select("window_start", "auction", "bids")


def new_user_activity(person: DataFrame, auction: DataFrame, within: str = "12 hours") -> DataFrame:
    """People who open an auction within ``within`` of registering: auctions
    opened in that interval and the first one's time, named after the
    earliest registration of the id."""
    p = person.select(F.col("id").alias("person_id"), F.col("date_time").alias("_reg"))
    a = auction.select(F.col("seller").alias("person_id"), F.col("id").alias("_auction"),
                       F.col("date_time").alias("_opened"))
    pairs = (p.join(a, "person_id")
             .where((F.col("_opened") >= F.col("_reg"))
                    & (F.col("_opened") < F.col("_reg") + F.expr(f"INTERVAL {within}"))))
    agg = pairs.groupBy("person_id").agg(F.countDistinct("_auction").alias("auctions"),
                                         F.min("_opened").alias("first_auction_time"))
    names = (person.groupBy(F.col("id").alias("person_id"))
             .agg(F.min(F.struct("date_time", "event_id", "name")).alias("_n"))
             .select("person_id", F.col("_n.name").alias("name")))
    return agg.join(names, "person_id").select("person_id", "name", "auctions", "first_auction_time")
