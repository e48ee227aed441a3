"""Winners are announced once, after their auction's end, and the state is freed."""

import datetime as dt

from compare import assert_same

from tidewatch.plans import reference_sql
from tidewatch.sources.topics import folder_stream
from tidewatch.streaming.runner import run_to_end
from tidewatch.streaming.winning_bids import read_winning_bids, start_winning_bids

AUCTION = "struct<id long, item_name string, reserve long, date_time timestamp, expires timestamp, seller long, category int>"
EVENTS = f"event_id long, event_time timestamp, event_type string, auction {AUCTION}, bid struct<auction long, bidder long, price long, channel string, date_time timestamp>"


def _time(minute):
    return dt.datetime(2024, 5, 1) + dt.timedelta(minutes=minute)


def _auction(event, minute, item, until, reserve=10):
    return (event, _time(minute), "auction", (item, "boat", reserve, _time(minute), _time(until) if until else None, 1, 3), None)


def _bid(event, minute, item, price, bidder=7):
    return (event, _time(minute), "bid", None, (item, bidder, price, "web", _time(minute)))


def test_winners_over_stops_and_late_events(spark, tmp_path):
    # Made-up events: a bid that arrives before its auction, ties, a low bid, one after the end, two auctions with one id, and bids for no auction.
    parts = [
        [_bid(1, 2, 1, 50), _auction(2, 1, 1, 30), _bid(3, 5, 1, 50), _bid(4, 6, 1, 9), _bid(5, 7, 99, 500), _bid(3, 5, 1, 50), _auction(6, 8, 2, None), _bid(7, 8, None, 5)],
        [_bid(10, 29, 1, 50, 8), _bid(11, 30, 1, 900), _auction(12, 31, 1, 60), _bid(13, 32, 1, None), _auction(14, 33, 3, 45, None)],
        [_bid(20, 59, 1, 11), _auction(21, 100, 4, 300), _bid(22, 101, 4, 20)],
        [_bid(30, 125, 4, 25), _auction(31, 130, 5, 139), _bid(32, 131, 5, 70), _bid(33, 140, 98, 1)]]
    announced = []
    for events in parts:
        spark.createDataFrame(events, EVENTS).coalesce(1).write.mode("append").parquet(f"{tmp_path}/auction_events.parquet")
        stream = folder_stream(spark, f"{tmp_path}/auction_events.parquet", spark.read.parquet(f"{tmp_path}/auction_events.parquet").schema)
        run_to_end(start_winning_bids(stream, f"{tmp_path}/work"))
        announced.append(sorted(r.event_id for r in read_winning_bids(spark, f"{tmp_path}/work").collect()))
    assert announced == [[], [], [2, 12], [2, 12]]
    held = spark.read.format("statestore").option("stateVarName", "bids").load(f"{tmp_path}/work/checkpoints/winners")
    assert {r.list_element.bid_event_id for r in held.collect()} == {22, 30, 32, 33}
    assert_same(read_winning_bids(spark, f"{tmp_path}/work", _time(140)), str(tmp_path), reference_sql("winning_bids"))
