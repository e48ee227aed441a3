"""Rules at the edges: strict decoding, exact percentiles, complete audits, safe replays and folder tables."""

from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tidewatch.functions.codec import decode_input, parse_output
from tidewatch.operators.auctions import local_item_suggestion
from tidewatch.operators.percentiles import exact_percentiles
from tidewatch.operators.throughput import truncated_mean
from tidewatch.plans.telemetry import kill_target_check
from tidewatch.sinks.topics import exactly_once_sink, read_committed
from tidewatch.sources.topics import table_stream


@pytest.mark.parametrize("value, reason", [(b"1700 7", None), (b"1700 7\n", "bad_data"), (b"1700\n 7", "bad_input_ts")])
def test_tokens_end_where_their_digits_end(spark, value, reason):
    row = spark.createDataFrame([(bytearray(value),)], "value binary").select(decode_input(F.col("value")).alias("r")).first()
    assert row.r.reason == reason


@pytest.mark.parametrize("value, good", [
    ('{"inputTS":1,"data":2,"key":3}', True), (' {"inputTS":"1", "data":2, "key":3, "more":{"a":[1]}} ', True),
    ("{'inputTS':1,'data':2,'key':3}", False), ('{"inputTS":1,"data":2,"key":3} x', False),
    ('{"inputTS":1,"data":2,"key":3}] junk', False), ('{"inputTS":1,"data":2,"key":3}, 5', False), ('{"inputTS":1,"data":2,"key":3},"end":1', False),
    ('{"inputTS":1,"data":2,"key":3},{"inputTS":1,"data":2,"key":3}', False), ("[]", False), ("", False), ("7", False)])
def test_output_values_are_one_json_object(spark, value, good):
    row = spark.createDataFrame([(bytearray(value.encode()),)], "value binary").select(parse_output(F.col("value")).alias("r")).first()
    assert (row.r is not None) == good


def test_whole_percentiles_are_not_truncated_below(spark):
    # position 99 % of 100 steps is 99, whose value is 61; doubles give 60.99...
    values = [(1, 0)] * 50 + [(1, 60)] * 49 + [(1, 61)] + [(1, 70)]
    row = exact_percentiles(spark.createDataFrame(values, "g int, v long"), ["g"], "v", {"p99": 0.99, "p50": 0.5}).first()
    assert (row.rows, row.p99, row.p50) == (101, 61, 60)
    row = exact_percentiles(spark.createDataFrame([(1, -3), (1, 0)], "g int, v long"), ["g"], "v", {"p50": 0.5}).first()
    assert row.p50 == -1


def test_replay_leaves_a_committed_batch_as_it_is(spark, tmp_path):
    write = exactly_once_sink(f"{tmp_path}/rows", f"{tmp_path}/commits")
    write(spark.range(5), 0)
    before = sorted(map(tuple, read_committed(spark, f"{tmp_path}/rows", f"{tmp_path}/commits").collect()))
    broken = spark.range(5).withColumn("id", F.when(F.col("id") < 3, F.col("id")).otherwise(F.raise_error(F.lit("lost")).cast("long")))
    write(broken, 0)
    assert sorted(map(tuple, read_committed(spark, f"{tmp_path}/rows", f"{tmp_path}/commits").collect())) == before


@pytest.mark.parametrize("files", [1, 5])
def test_streams_read_tables_of_one_or_many_files(spark, tmp_path, files):
    table = tmp_path / "events.parquet"
    if files == 1:
        spark.range(100).toPandas().to_parquet(table)
    else:
        spark.range(100).repartition(files).write.parquet(str(table))
    query = (table_stream(spark, str(tmp_path), "events", max_files_per_trigger=2).writeStream.format("parquet")
             .option("path", f"{tmp_path}/out").option("checkpointLocation", f"{tmp_path}/progress").trigger(availableNow=True).start())
    query.awaitTermination()
    assert sorted(r.id for r in spark.read.parquet(f"{tmp_path}/out").collect()) == list(range(100))


def test_an_auction_is_its_first_event_whatever_its_category(spark):
    # made-up events: auction 1 was first listed in another category
    people = spark.createDataFrame([(1, 7, "Ann", "Bend", "OR")], "event_id long, id long, name string, city string, state string")
    auctions = spark.createDataFrame([(2, 1, 7, 5), (3, 1, 7, 10), (4, 2, 7, 10), (5, None, 7, 10)], "event_id long, id long, seller long, category int")
    assert {r.auction_id for r in local_item_suggestion(people, auctions).collect()} == {2, None}


def test_kills_are_timed_from_the_listing_even_if_it_has_no_tasks(spark, tmp_path):
    polls = [(1, 0, 500, '{"jid":"j","state":"RUNNING","vertices":[]}'), (2, 0, 100, None), (2, 1, 900, None)]
    spark.createDataFrame(polls, "run_id long, seq int, ts long, body string").write.parquet(f"{tmp_path}/job_polls.parquet")
    kills = [(1, "w1", 0, 0, 2500), (2, "w2", 0, 0, 2500)]
    spark.createDataFrame(kills, "run_id long, host string, depth int, subtask int, kill_ts long").write.parquet(f"{tmp_path}/kills.parquet")
    assert {r.run_id: (r.matches, r.kill_offset_ms) for r in kill_target_check(spark, str(tmp_path)).collect()} == {1: (False, 2000), 2: (False, None)}


def test_truncated_means_do_not_depend_on_the_order_of_rows(spark):
    # the mean is 23, but doubles may add up to a little less, depending on their order
    values = [(0.1 + k % 7 / 3, k) for k in range(210)]
    values.append((23.0 * 211 - sum(v for v, _ in values), 210))
    rows = spark.createDataFrame(values, "v double, k long")
    exact = sum(map(Fraction, (v for v, _ in values))) / len(values)
    assert abs(exact - round(exact)) < Fraction(1, 10**10)
    for order in ("k", "-k", "v", "hash(k)"):
        found = rows.orderBy(F.expr(order)).coalesce(1).agg(truncated_mean(F.col("v"))).first()[0]
        assert found == round(exact)
    assert spark.createDataFrame([(2.5,), (None,), (1.4,)], "v double").agg(truncated_mean(F.col("v"))).first()[0] == 1
