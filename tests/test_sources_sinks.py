"""Generator, load producer and discard sink."""

from pyspark.sql import functions as F

from tidewatch.functions.codec import decode_input
from tidewatch.sinks.topics import discard_sink
from tidewatch.sources.generator import generate_messages, write_load


def test_generator_shuffle_and_forward_keys(spark):
    shuffled = generate_messages(spark, p=2, n=1000, shuffle=True, rows=4).orderBy("data")
    assert [(r.lane, r.key) for r in shuffled.collect()] == [(0, 803), (1, 1986), (0, 1169), (1, 352)]
    forward = generate_messages(spark, p=2, n=1000, shuffle=False, rows=4).orderBy("data")
    assert [r.key for r in forward.collect()] == [0, 1001, 2, 1003]


def test_write_load_counts_and_decodes(spark):
    load = write_load(spark, rate=1000, seconds=3, producers=2, partitions=4)
    assert load.count() == 3000
    decoded = load.select(decode_input(F.col("value")).alias("r"), "data", "input_ts")
    assert decoded.where("r.reason is not null or r.data != data or r.input_ts != input_ts").count() == 0


def test_discard_sink_counts(spark):
    assert discard_sink(spark.range(1234)) == 1234


def test_report_writers_partition_by_run(spark, data_root):
    import tempfile
    from tidewatch.plans.latency import write_latency_table
    from tidewatch.plans.throughput import throughput_job, write_throughput_tables
    folder = f"{data_root}/odd"
    out = tempfile.mkdtemp(prefix="tw-reports-")
    write_latency_table(spark, folder, f"{out}/latency", f"{out}/quarantine")
    write_throughput_tables(spark, folder, f"{out}/throughput")
    lat = spark.read.parquet(f"{out}/latency")
    bad = spark.read.parquet(f"{out}/quarantine")
    total = spark.read.parquet(f"{folder}/output_log.parquet").count()
    assert lat.count() + bad.count() == total and bad.count() > 0
    assert spark.read.parquet(f"{out}/throughput").count() == throughput_job(spark, folder).count()
    assert any(p.startswith("run_id=") for p in __import__("os").listdir(f"{out}/throughput"))


def test_topic_source_and_sink_round_trip(spark, data_root):
    import tempfile
    from tidewatch.sinks.topics import read_committed, start_topic_sink
    from tidewatch.sources.topics import topic_source
    from tidewatch.streaming.runner import run_to_end
    work = tempfile.mkdtemp(prefix="tw-topic-")
    log = spark.read.parquet(f"{data_root}/sf0.001/input_log.parquet")
    log.repartition(3).write.parquet(f"{work}/in")
    batch = topic_source(spark, f"{work}/in")
    assert batch.count() == log.count()
    stream = topic_source(spark, f"{work}/in", streaming=True, max_per_trigger=1)
    run_to_end(start_topic_sink(stream.select("run_id", "partition", "offset", "value"), f"{work}/out",
                                f"{work}/ckpt", exactly_once=True))
    out = read_committed(spark, f"{work}/out", f"{work}/out/_commits")
    assert out.count() == log.count()
    assert out.select("batch_id").distinct().count() >= 2
