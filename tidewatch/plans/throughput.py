"""Throughput, lag and recovery reports from offset polls, engine metrics and topic logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.codec import integer_part
from tidewatch.operators import latency as lt
from tidewatch.operators import throughput as tp
from tidewatch.operators.generator import lane_rates
from tidewatch.plans.latency import PHASES
from tidewatch.sources import tables as tb

THROUGHPUT_COLUMNS = ["run_id", "topic", "ts", "total", "total_raw",
                      "rate_0", "rate_1", "rate_2", "rate_3"]
SOURCE_RATE_METRIC = "numRecordsOutPerSecond"
LATENCY_METRICS = {"latency_mean": "latency_mean", "latency_median": "latency_median",
                   "latency_p99": "latency_p99"}
#: A producer met its target when it reached this fraction of it.
TARGET_MET_FRACTION = 0.9


def throughput_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per poll: each partition's end-offset growth per second and the total,
    for both topics of every run."""
    rates = tp.partition_rates(tb.offset_polls(spark, folder))
    return tp.throughput_table(rates).select(*THROUGHPUT_COLUMNS)


def write_throughput_tables(spark: SparkSession, folder: str, out: str) -> None:
    """Write the throughput table, one folder per run."""
    from tidewatch.sinks.tables import write_report
    write_report(throughput_job(spark, folder), out)


def mean_active_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Truncated mean of the strictly positive total rates per run and topic."""
    series = tb.offset_polls(spark, folder).select("run_id", "topic").distinct()
    return tp.mean_active_throughput(throughput_job(spark, folder), series)


def steady_state_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Truncated mean of the total rates with 8 leading and 9 trailing polls
    dropped by position, per run and topic."""
    return lt.steady_state(throughput_job(spark, folder), ["run_id", "topic"], ["ts"], "total")


def offered_vs_target(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each run's producers reached the configured target rate."""
    runs = (tb.runs(spark, folder).where(F.col("target_throughput") > 0)
            .select("run_id", "target_throughput"))
    steady = (steady_state_mean(spark, folder).where(F.col("topic") == tb.INPUT_TOPIC)
              .select("run_id", F.col("steady_mean").alias("achieved")))
    ratio = F.col("achieved") / F.col("target_throughput")
    return runs.join(steady, "run_id").select(
        "run_id", "target_throughput", "achieved", ratio.alias("ratio"),
        (ratio >= TARGET_MET_FRACTION).alias("met"))


def sustainable_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Per configuration: mean and best of its attempts' output throughput and
    the target rates at 0.9 and 0.5 of the best."""
    active = (mean_active_throughput(spark, folder).where(F.col("topic") == tb.OUTPUT_TOPIC)
              .where(F.col("mean_rate").isNotNull()).select("run_id", "mean_rate"))
    d = tb.runs(spark, folder).select("run_id", "config").join(active, "run_id")
    agg = d.groupBy("config").agg(F.count(F.lit(1)).alias("attempts"),
                                  F.avg("mean_rate").alias("mean_throughput"),
                                  F.max("mean_rate").alias("best_throughput"))
    return agg.select("config", "attempts", "mean_throughput", "best_throughput",
                      F.floor(F.col("best_throughput") * 0.9).cast("long").alias("target_90"),
                      F.floor(F.col("best_throughput") * 0.5).cast("long").alias("target_50"))


def topic_tick_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Records appended per partition and one-second tick from the raw topic
    logs, idle ticks included as zero."""
    cols = ["run_id", "topic", "partition", "offset", "timestamp"]
    logs = (tb.read_table(spark, folder, "input_log").select(*cols)
            .unionByName(tb.read_table(spark, folder, "output_log").select(*cols)))
    return tp.tick_throughput(logs)


def topic_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Records produced but not yet emitted, at every output-topic poll."""
    return tp.topic_lag(tb.offset_polls(spark, folder), tb.INPUT_TOPIC, tb.OUTPUT_TOPIC)


def output_totals(spark: SparkSession, folder: str) -> DataFrame:
    return (throughput_job(spark, folder).where(F.col("topic") == tb.OUTPUT_TOPIC)
            .select("run_id", "ts", "total_raw"))


def recovery_time_job(spark: SparkSession, folder: str) -> DataFrame:
    """Time from each run's first kill until output throughput regains 90% of
    its pre-kill mean after dipping."""
    kills = tb.first_kills(spark, folder).select("run_id", "kill_ts")
    with_output = (tb.offset_polls(spark, folder).where(F.col("topic") == tb.OUTPUT_TOPIC)
                   .select("run_id").distinct())
    return tp.recovery_time(output_totals(spark, folder), kills.join(with_output, "run_id"))


def recovery_by_parameter(spark: SparkSession, folder: str) -> DataFrame:
    """Recovery-time statistics per combination of the studied run parameters."""
    keys = ["operator", "parallelism", "depth", "checkpoint_interval_ms", "state_size_bytes"]
    d = recovery_time_job(spark, folder).join(
        tb.runs(spark, folder).select("run_id", *keys), "run_id")
    agg = d.groupBy(*keys).agg(F.count(F.lit(1)).alias("runs"),
                               F.count("recovery_ms").alias("recovered"),
                               F.avg("recovery_ms").alias("mean_recovery_ms"),
                               F.max("recovery_ms").alias("max_recovery_ms"))
    return agg.select(*keys, "runs", "recovered",
                      (F.col("runs") - F.col("recovered")).alias("never_recovered"),
                      "mean_recovery_ms", "max_recovery_ms")


def source_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Offered load as the engine reports it: source subtasks' records-out
    rates cut to integers and summed per poll."""
    m = (tb.read_table(spark, folder, "metric_polls").where(F.col("metric") == SOURCE_RATE_METRIC)
         .withColumn("_v", integer_part(F.col("value"))))
    per_subtask = m.groupBy("run_id", "ts", "subtask").agg(F.max("_v").alias("_v"))
    return per_subtask.groupBy("run_id", "ts").agg(
        F.count("_v").alias("subtasks"), F.sum("_v").alias("source_rate"))


def metric_latency_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The engine's sink latency metrics per poll, cut to their integer part."""
    m = (tb.read_table(spark, folder, "metric_polls")
         .where(F.col("metric").isin(*LATENCY_METRICS))
         .withColumn("_v", integer_part(F.col("value"))))
    return m.groupBy("run_id", "ts", "subtask").agg(
        *[F.max(F.when(F.col("metric") == metric, F.col("_v"))).alias(col)
          for metric, col in LATENCY_METRICS.items()])


def throughput_around_kill(spark: SparkSession, folder: str) -> DataFrame:
    """Throughput before, during and after each run's first kill, per topic:
    polls, mean and lowest total rate in the 30 s phases around the kill."""
    kills = tb.first_kills(spark, folder).select("run_id", "kill_ts")
    t = throughput_job(spark, folder).join(kills, "run_id")
    rel = F.col("ts") - F.col("kill_ts")
    phase = None
    for name, lo, hi in PHASES:
        cond = (rel >= lo) & (rel < hi)
        phase = F.when(cond, F.lit(name)) if phase is None else phase.when(cond, F.lit(name))
    d = t.withColumn("phase", phase).where(F.col("phase").isNotNull())
    return d.groupBy("run_id", "topic", "phase").agg(
        F.count(F.lit(1)).alias("polls"), F.avg("total_raw").alias("mean_rate"),
        F.min("total_raw").alias("min_rate"))


def source_generator_check(spark: SparkSession, folder: str) -> DataFrame:
    """Record rate of every lane of the synthetic source over its trial, against the configured rate."""
    return lane_rates(tb.read_table(spark, folder, "generator_trials"), tb.read_table(spark, folder, "generator_log"))
