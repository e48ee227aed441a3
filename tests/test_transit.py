"""Transit latency: the stream agrees with the batch, unmatched records included."""

import datetime as dt

from tidewatch.operators import latency as lt
from tidewatch.sources.topics import folder_stream
from tidewatch.streaming.runner import run_to_end
from tidewatch.streaming.transit import read_transit_latency, start_transit_latency


def _time(ms):
    return dt.datetime.fromtimestamp(1_700_000_000 + ms / 1000, dt.timezone.utc)


def test_stream_equals_batch_and_keeps_unmatched_records(spark, tmp_path):
    # Made-up topics: record 2 enters twice, 3 is delivered twice, 4 never entered, and 6 is delivered an hour later without a source.
    entered = [(1, 0, k, _time(t), f"{t - 5} {data}".encode()) for k, (t, data) in enumerate([(10, 1), (20, 2), (15, 2), (30, 3), (40, 5)])]
    left = [(1, 0, k, _time(t), f'{{"inputTS":{t - 9},"data":{data},"key":1}}'.encode())
            for k, (t, data) in enumerate([(12, 1), (25, 2), (33, 3), (90, 3), (50, 4), (35, 5), (3_600_000, 6)])]
    schema = "run_id long, partition int, offset long, timestamp timestamp, value binary"
    inputs, outputs = spark.createDataFrame(entered, schema), spark.createDataFrame(left, schema)
    for keep in ("offset < 3", "offset >= 3"):
        for name, topic in (("in", inputs), ("out", outputs)):
            topic.where(keep).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}")
        run_to_end(start_transit_latency(folder_stream(spark, f"{tmp_path}/out", outputs.schema),
                                         folder_stream(spark, f"{tmp_path}/in", inputs.schema), str(tmp_path)))
    records = inputs.selectExpr("run_id", "cast(split(cast(value as string), ' ')[1] as long) as data", "timestamp")
    expected = sorted(map(str, lt.transit_latency(lt.parsed_output(outputs), records).collect()))
    assert sorted(map(str, read_transit_latency(spark, str(tmp_path)).collect())) == expected
    assert sum("source_ts=None" in row for row in expected) == 2
