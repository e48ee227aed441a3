"""Streaming forms agree with the batch forms however the stream is cut."""

import tempfile
import time

from pyspark.sql import functions as F

from tidewatch.functions.codec import encode_input
from tidewatch.plans.pipelines import keyed_window_records
from tidewatch.sinks import topics as sinks
from tidewatch.sources.topics import folder_stream
from tidewatch.streaming import map_job, topic_jobs
from tidewatch.streaming import topic_windows as tw
from tidewatch.streaming.runner import run_to_end

RUNS_SCHEMA = ("run_id long, operator string, depth int, parallelism int, transactional boolean, "
               "access_state double, state_size_bytes long, target_throughput int, config string, "
               "checkpoint_interval_ms int, shuffle boolean, keys_per_partition long, key_space long, "
               "window_size_ms long, window_slide_ms long")


def _params(spark, depth=2):
    rows = [(1, "window", depth, 2, False, 0.3, 1000, 10, "c", 1000, True, 5, 10, 1000, 500),
            (2, "window", 1, 1, False, 0.3, 1000, 10, "c", 1000, True, 10, 10, 1000, 1000)]
    return spark.createDataFrame(rows, RUNS_SCHEMA)


def _messages(spark):
    # made up for the test: two runs with out-of-order, late and exactly repeated records
    times = {1: [100, 2500, 2600, 200, 2100, 2550, 9000, 8000, 9100],
             2: [10, 20, 5, 1500, 1400, 990, 3000]}
    rows = []
    for run, ts in times.items():
        for seq, t in enumerate(ts):
            rows.append((run, t, seq * 3 + run, (seq * 7) % 10, seq % 2, seq))
    rows.append(rows[3])
    rows.append(rows[12])
    return spark.createDataFrame(rows, "run_id long, input_ts long, data long, key long, lane int, seq long")


def _deliver(df, folder, cuts, order):
    """Write ``df`` as one file per slice of arrival position, oldest first."""
    for lo, hi in cuts:
        (df.where((F.col(order) >= lo) & (F.col(order) < hi)).coalesce(1)
         .write.mode("append").parquet(folder))


def test_window_stream_equals_batch(spark):
    work = tempfile.mkdtemp(prefix="tw-window-")
    msgs = _messages(spark)
    params = _params(spark)
    inbox = f"{work}/inbox"
    _deliver(msgs, inbox, [(0, 2), (2, 5), (5, 6), (6, 100)], "seq")
    run_to_end(tw.start_message_windows(folder_stream(spark, inbox, msgs.schema, 1), params, work))
    tw.close_topic(spark, params, work)
    got = sorted(map(tuple, tw.read_topic_windows(spark, work).collect()))
    expected = sorted(map(tuple, keyed_window_records(msgs.dropDuplicates(["run_id", "seq"])
                                                      .join(params, "run_id")).collect()))
    assert got == expected


def test_window_stream_resumes_from_checkpoint(spark):
    work = tempfile.mkdtemp(prefix="tw-window-restart-")
    msgs = _messages(spark)
    params = _params(spark)
    inbox = f"{work}/inbox"
    _deliver(msgs, inbox, [(0, 3)], "seq")
    run_to_end(tw.start_message_windows(folder_stream(spark, inbox, msgs.schema, 1), params, work))
    _deliver(msgs, inbox, [(3, 6), (6, 100)], "seq")
    run_to_end(tw.start_message_windows(folder_stream(spark, inbox, msgs.schema, 1), params, work))
    tw.close_topic(spark, params, work)
    got = sorted(map(tuple, tw.read_topic_windows(spark, work).collect()))
    expected = sorted(map(tuple, keyed_window_records(msgs.dropDuplicates(["run_id", "seq"])
                                                      .join(params, "run_id")).collect()))
    assert got == expected


def _output_topic(spark):
    # made-up output topic rows: copies of data 1 and 2, one malformed value
    rows = [(1, 0, 0, 1000, b'{"inputTS":900,"data":1,"key":3}', None),
            (1, 1, 0, 1005, b'{"inputTS":901,"data":2,"key":4}', None),
            (1, 0, 1, 1010, b'{"inputTS":"902","data":3,"key":5}', None),
            (1, 1, 1, 2000, b'{"inputTS":900,"data":1,"key":3}', None),
            (1, 0, 2, 2000, b'{"inputTS":901,"data":2,"key":4}', None),
            (1, 1, 2, 2100, b'{"inputTS":9', None),
            (2, 0, 0, 5000, b'{"inputTS":4000,"data":1,"key":1}', None)]
    return spark.createDataFrame(
        [(r, "load-out", p, o, t, v, b) for r, p, o, t, v, b in rows],
        "run_id long, topic string, partition int, offset long, ms long, value binary, batch_id long"
    ).withColumn("timestamp", F.timestamp_millis("ms")).drop("ms")


def test_dedup_stream_keeps_first_copy(spark):
    work = tempfile.mkdtemp(prefix="tw-dedup-")
    topic = _output_topic(spark)
    inbox = f"{work}/inbox"
    _deliver(topic, inbox, [(0, 1), (1, 2), (2, 3)], "offset")
    run_to_end(topic_jobs.start_dedup(folder_stream(spark, inbox, topic.schema, 1), work, horizon_ms=500))
    got = {(r.run_id, r.data): (r.partition, r.offset, r.copies) for r in topic_jobs.read_dedup(spark, work).collect()}
    assert got == {(1, 1): (0, 0, 2), (1, 2): (1, 0, 2), (1, 3): (0, 1, 1), (2, 1): (0, 0, 1)}


def test_committed_reader_emits_committed_rows_once(spark):
    work = tempfile.mkdtemp(prefix="tw-committed-")
    topic = _output_topic(spark).withColumn("batch_id", F.when(F.col("offset") < 2, F.col("offset")))
    commits = spark.createDataFrame([(1, 0, 1500), (1, 0, 1500), (2, 0, 6000)],
                                    "run_id long, batch_id long, commit_ts long")
    _deliver(topic, f"{work}/topic", [(0, 1), (1, 10)], "offset")
    commits.coalesce(1).write.parquet(f"{work}/commits")
    q = topic_jobs.start_committed_reader(folder_stream(spark, f"{work}/topic", topic.schema),
                                          folder_stream(spark, f"{work}/commits", commits.schema), work)
    run_to_end(q)
    got = sorted((r.run_id, r.partition, r.offset, r.commit_ts) for r in spark.read.parquet(f"{work}/rows").collect())
    assert got == [(1, 0, 0, 1500), (1, 1, 0, 1500), (2, 0, 0, 6000)]


def test_exactly_once_sink_replaces_a_replayed_batch(spark):
    work = tempfile.mkdtemp(prefix="tw-sink-")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    write = sinks.exactly_once_sink(f"{work}/out", f"{work}/commits")
    write(df, 0)
    write(df, 0)
    write(df.where("id = 2"), 1)
    got = sorted((r.batch_id, r.id) for r in sinks.read_committed(spark, f"{work}/out", f"{work}/commits").collect())
    assert got == [(0, 1), (0, 2), (1, 2)]


def test_at_least_once_sink_reports_replays(spark):
    work = tempfile.mkdtemp(prefix="tw-alo-")
    df = spark.createDataFrame([(1, 0, 0)], "run_id long, partition int, offset long")
    write = sinks.at_least_once_sink(f"{work}/out")
    write(df, 0)
    write(df, 0)
    dup = sinks.sink_duplicates(spark.read.parquet(f"{work}/out"), ["run_id", "partition", "offset"])
    assert [r.copies for r in dup.collect()] == [2]


def test_forward_stream_keeps_lanes_and_slots(spark):
    from tidewatch.plans.pipelines import forward_map_records
    work = tempfile.mkdtemp(prefix="tw-forward-")
    params = _params(spark).where("run_id = 1").withColumn("operator", F.lit("map")) \
        .withColumn("shuffle", F.lit(False))
    log = spark.range(30).select(F.lit(1).cast("long").alias("run_id"), F.lit("load-in").alias("topic"),
                                 (F.col("id") % 3).cast("int").alias("partition"),
                                 (F.col("id") / 3).cast("long").alias("offset"), F.col("id").alias("data"))
    log = log.withColumn("value", encode_input(F.lit(500) + F.col("data"), F.col("data"))).drop("data")
    inbox = f"{work}/inbox"
    _deliver(log, inbox, [(0, 4), (4, 100)], "offset")
    for q in (map_job.start_record_query(folder_stream(spark, inbox, log.schema, 1), params, work,
                                         forward=True),
              map_job.start_state_query(folder_stream(spark, inbox, log.schema, 1), params, work,
                                        forward=True)):
        run_to_end(q)
    got = map_job.read_output(spark, work).select(*map_job.MAP_COLUMNS)
    records = log.select("run_id", "partition", "offset",
                         (F.lit(500) + F.col("offset") * 3 + F.col("partition")).alias("input_ts"),
                         (F.col("offset") * 3 + F.col("partition")).alias("data"))
    expected = forward_map_records(records, params)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    slots = map_job.read_slots(spark, work)
    assert slots.where("stage = 1").agg(F.sum("rows")).first()[0] == 30
    assert slots.select("stage").distinct().count() == 2


def test_global_window_stream_equals_batch(spark):
    from tidewatch.plans.pipelines import global_window_records
    work = tempfile.mkdtemp(prefix="tw-global-")
    msgs = _messages(spark)
    params = _params(spark).withColumn("shuffle", F.lit(False))
    inbox = f"{work}/inbox"
    _deliver(msgs, inbox, [(0, 3), (3, 5), (5, 100)], "seq")
    run_to_end(tw.start_message_windows(folder_stream(spark, inbox, msgs.schema, 1), params, work))
    tw.close_topic(spark, params, work)
    got = sorted(map(tuple, tw.read_topic_windows(spark, work).drop("group_key").collect()))
    expected = sorted(map(tuple, global_window_records(msgs.join(params, "run_id")).collect()))
    assert got == expected


def test_bounded_committed_reader_and_ticks(spark):
    work = tempfile.mkdtemp(prefix="tw-bounded-")
    topic = _output_topic(spark).withColumn("batch_id", F.when(F.col("offset") < 2, F.col("offset")))
    commits = spark.createDataFrame([(1, 0, 1500), (1, 0, 1500), (2, 0, 6000)],
                                    "run_id long, batch_id long, commit_ts long")
    topic.coalesce(1).write.parquet(f"{work}/topic")
    commits.coalesce(1).write.parquet(f"{work}/commits")
    q = topic_jobs.start_committed_reader(folder_stream(spark, f"{work}/topic", topic.schema),
                                          folder_stream(spark, f"{work}/commits", commits.schema), work,
                                          max_commit_delay_ms=60_000)
    run_to_end(q)
    got = sorted((r.run_id, r.partition, r.offset, r.commit_ts) for r in spark.read.parquet(f"{work}/rows").collect())
    assert got == [(1, 0, 0, 1500), (1, 1, 0, 1500), (2, 0, 0, 6000)]
    run_to_end(topic_jobs.start_latency_ticks(folder_stream(spark, f"{work}/topic", topic.schema), work,
                                              late_delay="1 hour"))
    ticks = {(r.run_id, r.tick_start): r.rows for r in topic_jobs.read_latency_ticks(spark, work).collect()}
    assert ticks == {(1, 1000): 3, (1, 2000): 2, (2, 5000): 1}


def test_state_store_can_be_inspected(spark):
    work = tempfile.mkdtemp(prefix="tw-store-")
    params = _params(spark).where("run_id = 1").withColumn("operator", F.lit("map"))
    log = spark.range(20).select(F.lit(1).cast("long").alias("run_id"), F.lit("load-in").alias("topic"),
                                 (F.col("id") % 2).cast("int").alias("partition"),
                                 (F.col("id") / 2).cast("long").alias("offset"),
                                 encode_input(F.lit(7) + F.col("id"), F.col("id")).alias("value"))
    _deliver(log, f"{work}/inbox", [(0, 5), (5, 100)], "offset")
    run_to_end(map_job.start_state_query(folder_stream(spark, f"{work}/inbox", log.schema, 1), params, work))
    store = map_job.read_state_store(spark, work)
    assert {"run_id", "stage", "key1"} <= set(store.columns)
    assert store.where("stage = 1").count() == map_job.read_state(spark, work, params).where("stage = 1").count()


def test_hot_items_stream_matches_batch_for_closed_windows(spark, data_root):
    from tidewatch.operators import auctions as au
    from tidewatch.streaming.auctions import start_hot_items
    work = tempfile.mkdtemp(prefix="tw-hot-")
    events = spark.read.parquet(f"{data_root}/sf0.001/auction_events.parquet")
    inbox = f"{work}/inbox"
    _deliver(events.withColumn("_i", F.col("event_id")), inbox,
             [(0, 300), (300, 600), (600, 10 ** 9)], "_i")
    stream = folder_stream(spark, inbox, spark.read.parquet(inbox).schema, 1).drop("_i")
    run_to_end(start_hot_items(stream, work, delay="1 hour"))
    got = spark.read.parquet(f"{work}/hot_items").drop("batch_id")
    assert got.count() > 0
    batch = au.hot_items(au.bids(au.distinct_events(events)))
    closed = got.select("window_start").distinct()
    expected = batch.join(closed, "window_start")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.select(*got.columns).collect()))


def test_window_stream_evicts_idle_runs(spark):
    work = tempfile.mkdtemp(prefix="tw-idle-")
    msgs = _messages(spark)
    params = _params(spark)
    inbox = f"{work}/inbox"
    # run 2 only appears in the first delivery; run 1 keeps arriving
    first = msgs.where("run_id = 2 or seq < 2")
    rest = msgs.where("run_id = 1 and seq >= 2")
    first.coalesce(1).write.parquet(inbox)
    _deliver(rest, inbox, [(2, 4), (4, 6), (6, 100)], "seq")
    query = tw.start_message_windows(folder_stream(spark, inbox, msgs.schema, 1), params, work, idle_ms=1, available_now=False)
    deadline = time.time() + 60
    while time.time() < deadline and len(query.recentProgress) < 8:
        time.sleep(0.5)
    query.stop()
    assert query.exception() is None
    assert sinks.read_committed(spark, f"{work}/output", f"{work}/commits").where("run_id = 2").count() > 0
    assert tw.open_windows(spark, work).where("run_id = 2").count() == 0
    tw.close_topic(spark, params, work)
    got = sorted(map(tuple, tw.read_topic_windows(spark, work).collect()))
    expected = sorted(map(tuple, keyed_window_records(msgs.dropDuplicates(["run_id", "seq"])
                                                      .join(params, "run_id")).collect()))
    assert got == expected


def test_previous_batch_lookup(spark):
    work = tempfile.mkdtemp(prefix="tw-prev-")
    df = spark.createDataFrame([(1,)], "x long")
    assert sinks.read_previous_batch(spark, f"{work}/s", 0) is None
    sinks.write_batch(df, f"{work}/s", 3)
    sinks.write_batch(df.selectExpr("x + 1 AS x"), f"{work}/s", 5)
    assert sinks.read_previous_batch(spark, f"{work}/s", 6).first().x == 2
    assert sinks.read_previous_batch(spark, f"{work}/s", 5).first().x == 1
    assert sinks.read_previous_batch(spark, f"{work}/s", 3) is None
