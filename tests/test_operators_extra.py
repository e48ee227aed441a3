"""Time notions, routing, per-row keyed state and late-row metrics."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidewatch.functions.hashing import md5_fraction
from tidewatch.operators import state as st
from tidewatch.operators import windows as win
from tidewatch.plans.pipelines import late_row_metrics, late_row_records


def test_time_notions(spark):
    df = spark.createDataFrame([(1500, dt.datetime(2026, 1, 1, 0, 0, 2))], "input_ts long, timestamp timestamp")
    event = win.with_event_time(df, "event").select(F.unix_millis("event_time")).first()[0]
    ingestion = win.with_event_time(df, "ingestion").select(F.unix_millis("event_time")).first()[0]
    clock = win.with_event_time(df, "processing", clock=F.timestamp_millis(F.lit(42))) \
        .select(F.unix_millis("event_time")).first()[0]
    assert (event, clock) == (1500, 42)
    assert ingestion == int(dt.datetime(2026, 1, 1, 0, 0, 2, tzinfo=dt.timezone.utc).timestamp() * 1000)
    with pytest.raises(ValueError):
        win.with_event_time(df, "wall")


def test_window_validation():
    with pytest.raises(ValueError):
        win.validate_window(100, 1000)
    win.validate_window(1000, 100)


def test_route_keeps_rows(spark):
    df = spark.range(100).withColumn("key", F.col("id") % 7)
    assert st.route(df, True, 4).rdd.getNumPartitions() == 4
    assert sorted(r.id for r in st.route(df, True, 4).collect()) == list(range(100))
    assert st.route(df, False, 4) is df


def test_keyed_state_versions_per_row(spark):
    rows = [(1, k, s, s * 10 + k, 0.5) for s in range(40) for k in (1, 2)]
    df = spark.createDataFrame(rows, "run_id long, key long, seq long, data long, access_state double")
    got = {(r.key, r.seq): r.state_version for r in st.keyed_state_map(df, block=8).collect()}
    draws = {r.data: r.d for r in df.select("data", md5_fraction(F.lit(123123), F.lit(1), F.col("data")).alias("d")).collect()}
    for k in (1, 2):
        version = 1
        for s in range(40):
            version += draws[s * 10 + k] < 0.5
            assert got[(k, s)] == version


def test_late_row_metrics(spark):
    # made up for the test: arrivals 100, 2500, 200 with 1 s tumbling windows
    rows = [(1, 100, 0, 0), (1, 2500, 1, 1), (1, 200, 2, 2)]
    df = spark.createDataFrame(rows, "run_id long, input_ts long, seq long, data long") \
        .withColumn("window_size_ms", F.lit(1000).cast("long")).withColumn("window_slide_ms", F.lit(1000).cast("long"))
    drops = late_row_records(df)
    assert [(r.seq, r.window_start) for r in drops.collect()] == [(2, 0)]
    m = late_row_metrics(drops).first()
    assert (m.dropped_pairs, m.dropped_rows) == (1, 1)


def test_late_row_observation(spark, data_root):
    from pyspark.sql import Observation
    from tidewatch.plans.pipelines import late_row_drops
    obs = Observation("late")
    rows = late_row_drops(spark, f"{data_root}/odd", obs).count()
    assert obs.get["dropped_pairs"] == rows
