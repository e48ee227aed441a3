"""Latency and delivery-timing reports over the output topic of every run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.functions.codec import epoch_millis, floor_div
from tidewatch.operators import latency as lt
from tidewatch.operators.percentiles import exact_percentiles
from tidewatch.operators.scan import with_prior_max
from tidewatch.plans.pipelines import decoded_input_records
from tidewatch.sources import tables as tb

#: Window around the first kill used by the kill-relative latency view (ms).
PHASES = (("before", -30_000, 0), ("during", 0, 30_000), ("after", 30_000, 60_000))
#: The downtime search range around the first kill (ms before, ms after).
DOWNTIME_RANGE = (10_000, 60_000)


def _output_log(spark: SparkSession, folder: str) -> DataFrame:
    return tb.read_table(spark, folder, "output_log")


def parsed_output(spark: SparkSession, folder: str) -> DataFrame:
    return lt.parsed_output(_output_log(spark, folder))


def append_latency_job(spark: SparkSession, folder: str) -> DataFrame:
    """Latency of every parsed output record: append time minus creation time."""
    return lt.append_latency(parsed_output(spark, folder))


def write_latency_table(spark: SparkSession, folder: str, out: str, quarantine: str) -> None:
    """Write the latency table and set unparseable output values aside."""
    from tidewatch.sinks.tables import write_report
    parsed, bad = lt.split_output(_output_log(spark, folder))
    write_report(lt.append_latency(parsed), out)
    write_report(bad.withColumn("value_text", F.col("value").cast("string")).drop("value"), quarantine)


def visible_latency_job(spark: SparkSession, folder: str) -> DataFrame:
    """Latency until a committed transactional record becomes visible."""
    commits = tb.read_table(spark, folder, "batch_commits")
    return lt.visible_latency(parsed_output(spark, folder), commits)


def _partition_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, the number of output partitions that received any row."""
    return (_output_log(spark, folder).groupBy("run_id")
            .agg(F.countDistinct("partition").alias("p")))


def sampled_latency_table(spark: SparkSession, folder: str) -> DataFrame:
    """The latency tool's table for at-least-once output: one sample per tick
    and partition, partitions aligned by position."""
    samples = lt.sample_by_tick(append_latency_job(spark, folder))
    return lt.latency_table(samples, _partition_counts(spark, folder)).select(
        *lt.latency_table_columns())


def stride_skip(params: DataFrame) -> DataFrame:
    """Records skipped between two reads, as the harness derives it from the
    offered load (map runs) or the window geometry (window runs)."""
    map_skip = F.when(F.col("target_throughput").isNull() | (F.col("target_throughput") < 0),
                      F.lit(201)).otherwise(F.floor(F.col("target_throughput") / 5) + 1)
    window_skip = F.floor(F.floor(F.col("window_size_ms") / F.col("window_slide_ms")) * 1000 / 5) + 1
    return params.select("run_id", F.when(F.col("operator") == "window", window_skip)
                         .otherwise(map_skip).cast("long").alias("_skip"))


def stride_latency_table(spark: SparkSession, folder: str) -> DataFrame:
    """The latency tool's table for transactional output: every (skip+1)-th
    visible record per partition, aligned across partitions."""
    params = tb.run_params(spark, folder).where(F.col("transactional"))
    vis = visible_latency_job(spark, folder).join(stride_skip(params), "run_id")
    samples = lt.sample_by_stride(vis, "_skip")
    return lt.latency_table(samples, _partition_counts(spark, folder)).select(
        *lt.latency_table_columns())


def steady_state_latency(spark: SparkSession, folder: str) -> DataFrame:
    """The harness's steady-state latency: partition 0's sampled latency with
    warm-up and cool-down samples trimmed by position."""
    table = sampled_latency_table(spark, folder)
    return lt.steady_state(table, ["run_id"], ["position"], "latency_0",
                           out="steady_latency")


def latency_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, median and p99 latency per run and one-second bucket."""
    return lt.latency_summary(append_latency_job(spark, folder), ["run_id"], 1000)


def approx_latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate latency percentiles per run and ten-second bucket."""
    return lt.approx_latency_percentiles(append_latency_job(spark, folder))


def approx_delivered_ids(spark: SparkSession, folder: str, rsd: float = 0.007) -> DataFrame:
    """Approximate distinct records delivered per run against the exact row
    count: a cheap loss/duplication signal (HyperLogLog++, ~0.6% standard error)."""
    agg = parsed_output(spark, folder).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("output_rows"),
        F.approx_count_distinct("data", rsd).alias("approx_distinct"))
    return agg.select("run_id", "output_rows", "approx_distinct",
                      (F.col("output_rows") - F.col("approx_distinct")).alias("approx_extra"))


def latency_around_kill(spark: SparkSession, folder: str) -> DataFrame:
    """Latency before, during and after each run's first kill."""
    kills = tb.first_kills(spark, folder).select("run_id", "kill_ts")
    lat = append_latency_job(spark, folder).join(kills, "run_id")
    t = F.col("output_ts") - F.col("kill_ts")
    phase = None
    for name, lo, hi in PHASES:
        cond = (t >= lo) & (t < hi)
        phase = F.when(cond, F.lit(name)) if phase is None else phase.when(cond, F.lit(name))
    d = lat.withColumn("phase", phase).where(F.col("phase").isNotNull())
    return exact_percentiles(d, ["run_id", "phase"], "latency", {"p50": 0.5, "p99": 0.99})


def batch_commit_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Per committed batch: rows written and the delay from last write to commit."""
    commits = lt.commit_times(tb.read_table(spark, folder, "batch_commits"))
    rows = (_output_log(spark, folder).where(F.col("batch_id").isNotNull())
            .groupBy("run_id", "batch_id").agg(
                F.count(F.lit(1)).alias("rows"),
                F.max(epoch_millis(F.col("timestamp"))).alias("last_append_ts")))
    return (commits.join(rows, ["run_id", "batch_id"], "left")
            .select("run_id", "batch_id", "commit_ts", "commits",
                    F.coalesce(F.col("rows"), F.lit(0)).alias("rows"), "last_append_ts",
                    (F.col("commit_ts") - F.col("last_append_ts")).alias("delay_ms")))


def output_reordering(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and output partition, records behind an earlier record in
    creation time and the largest step back."""
    d = with_prior_max(parsed_output(spark, folder), ["run_id", "partition"], "offset",
                       "input_ts", "_prior")
    behind = F.col("input_ts") < F.col("_prior")
    return d.groupBy("run_id", "partition").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(behind, 1)).alias("behind"),
        F.coalesce(F.max(F.when(behind, F.col("_prior") - F.col("input_ts"))), F.lit(0))
        .cast("long").alias("max_step_back"))


def duplicates_after_kill(spark: SparkSession, folder: str) -> DataFrame:
    """Output records written again after a failure, per second after the
    run's first kill. Copies of one record are few, so ranking them per
    (run, data) is cheap."""
    kills = tb.first_kills(spark, folder).select("run_id", "kill_ts")
    first = Window.partitionBy("run_id", "data").orderBy("output_ts", "partition", "offset")
    d = (parsed_output(spark, folder).join(kills, "run_id").withColumn("_copy", F.row_number().over(first))
         .where(F.col("_copy") > 1)
         .withColumn("second", floor_div(F.col("output_ts") - F.col("kill_ts"), 1000)))
    return d.groupBy("run_id", "second").agg(F.count(F.lit(1)).alias("duplicates"),
                                             F.countDistinct("data").alias("distinct_data"))


def output_downtime(spark: SparkSession, folder: str) -> DataFrame:
    """The longest silence of each run's output topic around its first kill.

    Only distinct append milliseconds inside the bounded search range are
    ordered, so the per-run window holds at most that many values.
    """
    before, after = DOWNTIME_RANGE
    kills = tb.first_kills(spark, folder).select("run_id", "kill_ts")
    t = (_output_log(spark, folder).select("run_id", epoch_millis(F.col("timestamp")).alias("t"))
         .join(kills, "run_id")
         .where(F.col("t").between(F.col("kill_ts") - before, F.col("kill_ts") + after)))
    counted = t.groupBy("run_id").agg(F.count(F.lit(1)).alias("rows_in_range"))
    bounds = kills.select("run_id", "kill_ts", F.explode(F.array(
        F.col("kill_ts") - before, F.col("kill_ts") + after)).alias("t"))
    points = t.unionByName(bounds).distinct()
    w = Window.partitionBy("run_id").orderBy("t")
    gaps = (points.withColumn("_prev", F.lag("t").over(w)).where(F.col("_prev").isNotNull())
            .groupBy("run_id", "kill_ts").agg(F.max(F.struct(
                (F.col("t") - F.col("_prev")).alias("gap"), (-F.col("_prev")).alias("neg_start")))
                .alias("_g")))
    return (gaps.join(counted, "run_id", "left")
            .select("run_id", "kill_ts", (-F.col("_g.neg_start")).alias("gap_start"),
                    F.col("_g.gap").alias("gap_ms"),
                    F.coalesce(F.col("rows_in_range"), F.lit(0)).alias("rows_in_range")))


def topic_transit_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Latency of every output record split into the time before the input topic and the time in the job."""
    outputs = lt.parsed_output(tb.read_table(spark, folder, "output_log"))
    return lt.transit_latency(outputs, decoded_input_records(spark, folder, "timestamp"))
