"""Follows the auction event stream and announces each auction's winning bid once the auction has closed.

Auctions and their bids wait in Spark's state store, in any order of arrival. A timer fires when event
time has passed an auction's end; the winner is emitted then, and what no open auction can use leaves the state.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from tidewatch.streaming.runner import rocksdb_state, sent_whole


#: Columns of the state, times in microseconds.
AUCTION = ["event_id", "category", "opens", "closes", "reserve"]
BID = ["bid_event_id", "bidder", "price", "placed"]
RESULT = ["event_id", "auction_id", "category", "expires", "bids", "bid_event_id", "bidder", "price"]


@sent_whole
class _Auctioneer(StatefulProcessor):
    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle = handle
        self._auctions = handle.getListState("auctions", ", ".join(f"{c} long" for c in AUCTION))
        self._bids = handle.getListState("bids", ", ".join(f"{c} long" for c in BID))

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        auctions, bids = [], []
        for row in rows:
            if row.closes is not None:
                auctions.append(tuple(row[c] for c in AUCTION))
            else:
                bids.append(tuple(row[c] for c in BID))
        if auctions:
            self._auctions.appendList(auctions)
        if bids:
            self._bids.appendList(bids)
        # One timer for the bids is enough to free them if their auction is unknown.
        ends = {auction[3] for auction in auctions} | ({max(bid[3] for bid in bids)} if bids else set())
        for end in ends:
            self._handle.registerTimer(end // 1000 + 1)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        now = timerValues.getCurrentWatermarkInMs() * 1000
        auctions = list(dict.fromkeys(self._auctions.get())) if self._auctions.exists() else []
        waiting = [auction for auction in auctions if auction[3] > now]
        if len(waiting) < len(auctions) or not auctions:
            bids = set(self._bids.get()) if self._bids.exists() else set()
            for event_id, category, opens, closes, reserve in auctions:
                counting = [b for b in bids if opens <= b[3] < closes and b[2] >= reserve] if closes <= now else []
                if counting:
                    winner = min(counting, key=lambda b: (-b[2], b[3], b[0]))
                    yield Row(event_id=event_id, auction_id=key[0], category=category, closes=closes, bids=len(counting),
                              bid_event_id=winner[0], bidder=winner[1], price=winner[2])
            since = min((auction[2] for auction in waiting), default=now)
            self._keep(self._auctions, waiting)
            self._keep(self._bids, [b for b in bids if b[3] >= since])

    @staticmethod
    def _keep(state, values: list[tuple]) -> None:
        if values:
            state.put(values)
        else:
            state.clear()

    def close(self) -> None:
        pass


def _entries(events: DataFrame) -> DataFrame:
    """Auctions and bids as rows of one kind. Those that a null keeps from counting are left out."""
    a, b = F.col("auction"), F.col("bid")
    is_auction = (F.col("event_type") == "auction") & a["expires"].isNotNull() & a["date_time"].isNotNull() & a["reserve"].isNotNull()
    is_bid = (F.col("event_type") == "bid") & b["date_time"].isNotNull() & b["price"].isNotNull()
    return events.where(is_auction | is_bid).select(
        F.when(is_auction, a["id"]).otherwise(b["auction"]).alias("auction_id"), "event_time",
        *[F.when(is_auction, c).cast("long").alias(name) for name, c in zip(
            AUCTION, (F.col("event_id"), a["category"], F.unix_micros(a["date_time"]), F.unix_micros(a["expires"]), a["reserve"]))],
        *[F.when(is_bid, c).alias(name) for name, c in zip(
            BID, (F.col("event_id"), b["bidder"], b["price"], F.unix_micros(b["date_time"])))]).where("auction_id is not null")


def start_winning_bids(events: DataFrame, work: str, delay: str = "10 minutes", available_now: bool = True) -> StreamingQuery:
    """Announce winners in ``work/winners``. Events may be ``delay`` behind the newest one; repeated events count once."""
    schema = "event_id long, auction_id long, category long, closes long, bids long, bid_event_id long, bidder long, price long"
    winners = (_entries(events.withWatermark("event_time", delay)).groupBy("auction_id")
               .transformWithState(_Auctioneer(), schema, "append", "eventTime"))
    w = (winners.writeStream.format("parquet").option("path", f"{work}/winners").outputMode("append")
         .option("checkpointLocation", f"{work}/checkpoints/winners"))
    with rocksdb_state(winners.sparkSession):
        return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 second")).start()


def waiting_winners(spark: SparkSession, work: str, until) -> DataFrame:
    """Winners of auctions that closed by the time ``until`` but still wait for late events, read from the state store."""
    def held(name: str) -> DataFrame:
        state = spark.read.format("statestore").option("stateVarName", name).load(f"{work}/checkpoints/winners")
        return state.select("key.auction_id", "list_element.*").distinct()

    closed = held("auctions").where(F.col("closes") <= F.unix_micros(F.lit(until)))
    counting = (F.col("placed") >= F.col("opens")) & (F.col("placed") < F.col("closes")) & (F.col("price") >= F.col("reserve"))
    best = F.max(F.struct("price", (-F.col("placed")).alias("early"), (-F.col("bid_event_id")).alias("first"), "bidder")).alias("best")
    return (closed.join(held("bids"), "auction_id").where(counting)
            .groupBy("event_id", "auction_id", "category", "closes").agg(F.count(F.lit(1)).alias("bids"), best)
            .select("event_id", "auction_id", "category", "closes", "bids", (-F.col("best.first")).alias("bid_event_id"), "best.bidder", "best.price"))


def read_winning_bids(spark: SparkSession, work: str, until=None) -> DataFrame:
    """Winners announced so far, and with ``until`` those of auctions that closed by then."""
    winners = spark.read.parquet(f"{work}/winners")
    if until is not None:
        winners = winners.unionByName(waiting_winners(spark, work, until))
    return (winners.withColumn("category", F.col("category").cast("int")).withColumn("expires", F.timestamp_micros("closes")).select(*RESULT))
