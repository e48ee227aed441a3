"""The window job over an input topic: equal to plain SQL however the topic is cut, and across a stop and resume."""

import datetime as dt
import random

import pytest
from compare import assert_same

from tidewatch.plans import reference_sql, streams
from tidewatch.sources import tables as tb
from tidewatch.sources.topics import folder_stream
from tidewatch.streaming import topic_windows as tw
from tidewatch.streaming.runner import run_to_end

LOG = "run_id long, topic string, partition int, offset long, timestamp timestamp, key binary, value binary"
RUNS = ("run_id long, operator string, depth int, parallelism int, transactional boolean, time_notion string, access_state double, "
        "state_size_bytes long, target_throughput int, config string, checkpoint_interval_ms int, shuffle boolean, keys_per_partition int, "
        "window_size_ms int, window_slide_ms int")


def run(run_id, depth, parallelism, notion, shuffle, size=None, slide=None):
    return (run_id, "window", depth, parallelism, False, notion, 0.1, 1000, -1, "", 1000, shuffle, 5, size, slide)


def topic(run_id, partitions, records, start):
    """Made-up records: some late, some malformed, one key in most of them."""
    pick = random.Random(run_id)
    offsets, now = [0] * partitions, start
    for k in range(records):
        now += pick.choice([0, 1, 7, 40])
        lane = pick.choice([0, 0, pick.randrange(partitions)])
        created = now - pick.choice([0, 0, 0, 3, 900, 2500])
        value = f"{created} {pick.choice([3, k])}" if pick.random() > 0.03 else "spoilt"
        yield (run_id, "in", lane, offsets[lane], dt.datetime.fromtimestamp(now / 1000, dt.timezone.utc), None, value.encode())
        offsets[lane] += 1


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("topic"))
    runs = [run(1, 1, 3, "event", True), run(2, 3, 1, "processing", None, 500, 500), run(3, 2, 2, "ingestion", False, 700, 300), run(4, 2, 2, "event", False)]
    rows = [r for i, start in ((1, 9_000_000), (2, 5_000_000), (3, 7_000_000), (4, 20_000)) for r in topic(i, runs[i - 1][3], 600, start)]
    spark.createDataFrame(runs, RUNS).coalesce(1).write.parquet(f"{path}/runs.parquet")
    spark.createDataFrame(rows, LOG).coalesce(1).write.parquet(f"{path}/input_log.parquet")
    return path


def test_reads_the_whole_topic(spark, folder):
    assert_same(streams.topic_window_job(spark, folder), folder, reference_sql("topic_window_job"))


def test_resumes_with_the_same_windows_and_level_state(spark, folder, tmp_path):
    log, params = tb.read_table(spark, folder, "input_log"), tb.run_params(spark, folder)
    windows = tw.topic_window_params(params, log)
    work, held = str(tmp_path), []
    for part in range(5):
        log.where(f"offset div 100 = {part}" if part < 4 else "offset >= 400").coalesce(1).write.mode("append").parquet(f"{work}/inbox")
        run_to_end(tw.start_topic_windows(folder_stream(spark, f"{work}/inbox", log.schema), windows, work))
        held.append(tw.open_windows(spark, work).where("run_id = 2").count())
    assert max(held) < 20
    tw.close_topic(spark, windows, work)
    found = tw.read_topic_windows(spark, work)
    assert found.count() == found.dropDuplicates(["run_id", "window_start", "group_key"]).count()
    assert_same(found, folder, reference_sql("topic_window_job"))


def test_an_empty_topic_has_no_windows(spark, folder, tmp_path):
    for name in ("runs", "input_log"):
        tb.read_table(spark, folder, name).where("run_id < 0").coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
    assert streams.topic_window_job(spark, str(tmp_path)).collect() == []
