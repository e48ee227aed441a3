"""Worked cases of the job's rules on small hand-built rows."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from tidewatch.functions.codec import decode_input
from tidewatch.operators import latency as lt
from tidewatch.operators import telemetry as tm
from tidewatch.operators import throughput as tp
from tidewatch.operators import windows as win
from tidewatch.operators.percentiles import exact_percentiles
from tidewatch.plans.pipelines import keyed_window_records


def test_decode_cases(spark):
    values = [b"1700 7", b"1700 7 extra", b"1700", b"x 7", b"1700  7", b"", b"\xff 7", b"-5 3",
              b"1700 -3", b"1 99999999999999999999"]
    df = spark.createDataFrame([(v,) for v in values], "value binary")
    got = [tuple(r) for r in df.select(decode_input(F.col("value")).alias("r")).select("r.*").collect()]
    assert got == [(1700, 7, None), (1700, 7, None), (None, None, "too_few_tokens"),
                   (None, None, "bad_input_ts"), (None, None, "bad_data"), (None, None, "empty"),
                   (None, None, "not_ascii"), (-5, 3, None), (None, None, "bad_data"),
                   (None, None, "bad_data")]


def _plain_fold(ts_list, key, k):
    """Reference left fold: a merge keeps the later-or-newer record and rekeys it."""
    surv_ts, surv_pos, out = ts_list[0], 1, key
    for pos, ts in enumerate(ts_list[1:], start=2):
        if ts >= surv_ts:
            surv_ts, surv_pos, out = ts, pos, key
        out = (103183 * out + 116803) % k
    return surv_pos, out


def test_window_assignment(spark):
    df = spark.createDataFrame([(1050,)], "input_ts long")
    starts = sorted(r[0] for r in win.explode_windows(df, "input_ts", 1000, 100).select("window_start").collect())
    assert starts == list(range(100, 1001, 100))


def test_late_rows_are_left_out(spark):
    # arrivals 100, 2500, 2600, 200, 2100, 9000 in 1 s tumbling windows
    times = [100, 2500, 2600, 200, 2100, 9000]
    rows = [(1, t, i, i, 3, 1, 1000, 1000, 1000) for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, "run_id long, input_ts long, seq long, data long, key long, "
                                     "depth int, key_space long, window_size_ms long, window_slide_ms long")
    out = {r.window_start: (r.input_ts, r.n) for r in keyed_window_records(df).collect()}
    assert out[0] == (100, 1)
    assert out[2000] == (2600, 3)
    assert out[9000] == (9000, 1)


def test_results_ignore_partitioning(spark, data_root):
    from tidewatch.sources import tables as tb
    folder = f"{data_root}/odd"
    params = tb.run_params(spark, folder).select("run_id", "depth", "key_space", "window_size_ms",
                                                 "window_slide_ms")
    m = tb.messages(spark, folder).join(params, "run_id")
    a = keyed_window_records(m.repartition(1)).collect()
    b = keyed_window_records(m.repartition(7, "key")).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_latency_table_alignment(spark):
    rows = [(0, 0, 1000, 1040), (0, 1, 900, 1100), (0, 2, 1200, 1210), (1, 0, 950, 1000), (1, 1, 1100, 1130)]
    df = spark.createDataFrame([(1, p, o, o, i, a, 0, a - i) for p, o, i, a in rows],
                               "run_id long, partition int, offset long, data long, input_ts long, "
                               "output_ts long, visible_ts long, latency long")
    parts = spark.createDataFrame([(1, 2)], "run_id long, p long")
    t = lt.latency_table(df, parts).orderBy("position").select(
        "input_0", "output_0", "visible_0", "latency_0", "input_1", "output_1", "visible_1", "latency_1")
    assert [tuple(r) for r in t.collect()] == [(900, 1100, 0, 200, 950, 1000, 0, 50),
                                              (1000, 1040, 0, 40, 1100, 1130, 0, 30)]


def test_latency_summary(spark):
    df = spark.createDataFrame([(1, 5, v) for v in (10, 20, 30, 100)],
                               "run_id long, output_ts long, latency long")
    r = lt.latency_summary(df, ["run_id"], None).first()
    assert (r.rows, r.latency_mean, r.latency_median, r.latency_p99) == (4, 40, 25, 97)


def test_percentiles_single_value(spark):
    df = spark.createDataFrame([(1, 7)], "g long, v long")
    r = exact_percentiles(df, ["g"], "v", {"p50": 0.5, "p99": 0.99}).first()
    assert (r.rows, r.p50, r.p99) == (1, 7, 7)


def test_throughput_worked_case(spark):
    polls = [(0, 0, 100), (0, 1, 200), (500, 0, 150), (500, 1, 225), (1000, 0, 150), (1000, 1, 225),
             (1300, 0, 152), (1300, 1, 227)]
    df = spark.createDataFrame([(1, "t", ts, p, h) for ts, p, h in polls],
                               "run_id long, topic string, ts long, partition int, high long")
    table = tp.throughput_table(tp.partition_rates(df))
    got = {r.ts: (r.total, r.rate_0, r.rate_1) for r in table.collect()}
    assert got == {500: (150, 100, 50), 1000: (0, 0, 0), 1300: (13, 6, 6)}
    series = df.select("run_id", "topic").distinct()
    assert tp.mean_active_throughput(table, series).first().mean_rate == 81


def test_steady_state_trim(spark):
    df = spark.createDataFrame([(1, i, i) for i in range(1, 26)], "run_id long, ts long, total long")
    r = lt.steady_state(df, ["run_id"], ["ts"], "total").first()
    assert (r.rows_used, r.steady_mean) == (8, 12)
    short = spark.createDataFrame([(1, i, i) for i in range(1, 18)], "run_id long, ts long, total long")
    r = lt.steady_state(short, ["run_id"], ["ts"], "total").first()
    assert (r.rows_used, r.steady_mean) == (0, None)


def test_offset_commit_line(spark):
    # a made-up consumer-offset commit line and a tombstone
    line = ("[bench-grp-ab12,benchmark-input,3]::[OffsetMetadata[4200,NO_METADATA],"
            "CommitTime 1600000000500,ExpirationTime 1600086400500]")
    df = spark.createDataFrame([(1, 1, "offsets", line), (1, 2, "offsets", "[bench-grp-ab12,x,3]::NULL")],
                               "run_id long, seq long, source string, line string")
    got = [(r.partition, r.offset, r.commit_ts) for r in tm.offset_commits(df).collect()]
    assert got == [(3, 4200, 1600000000500)]


def test_standby_workers(spark):
    used = spark.createDataFrame([(1, h) for h in "abx"], "run_id long, host string")
    listed = spark.createDataFrame([(1, h) for h in "abd"], "run_id long, host string")
    got = sorted((r.host, r.listed) for r in tm.standby_workers(used, listed).collect())
    assert got == [("d", True), ("x", False)]


@pytest.mark.parametrize("states,verdict", [
    (["RUNNING"] * 10, "healthy"),
    (["RUNNING", "FAILING"], "other_state"),
    (["RUNNING", None], "stopped"),
    ([None, "RUNNING"], "never_seen"),
])
def test_job_health(spark, states, verdict):
    rows = [(1, i + 1, i, None if s is None else '{"state":"%s"}' % s) for i, s in enumerate(states)]
    df = spark.createDataFrame(rows, "run_id long, seq int, ts long, body string")
    assert tm.job_health(df).first().verdict == verdict


def test_active_outputs(spark):
    rows = [(1, "h", i + 1, i, c) for i, c in enumerate([0, 5, 5, 9])]
    df = spark.createDataFrame(rows, "run_id long, host string, seq int, ts long, out_lines long")
    assert tm.active_outputs(df).first().first_seq == 4


def test_strict_decode_fails_on_malformed(spark):
    from pyspark.errors import PySparkException
    from py4j.protocol import Py4JJavaError
    from tidewatch.functions.codec import decode_input_rows, strict_records
    good = spark.createDataFrame([(b"1 2",)], "value binary")
    assert strict_records(decode_input_rows(good)).count() == 1
    bad = spark.createDataFrame([(b"1 2",), (b"oops",)], "value binary")
    with pytest.raises((PySparkException, Py4JJavaError)):
        strict_records(decode_input_rows(bad)).collect()


def test_pipeline_dispatch(spark, data_root):
    from tidewatch.operators.pipeline import pipeline
    from tidewatch.plans import pipelines as pl
    from tidewatch.sources import tables as tb
    folder = f"{data_root}/sf0.001"
    params = tb.run_params(spark, folder)
    recs = pl.decoded_input_records(spark, folder)
    got = pipeline(recs, params.where("operator = 'map'"), "map", shuffle=True)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, pl.keyed_map_job(spark, folder).collect()))
    with pytest.raises(ValueError):
        pipeline(recs, params, "reduce", shuffle=True)
