"""Reports over cluster telemetry and logs: network counters, offset commits,
task placement, standby workers, failures and job health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.operators import telemetry as tm
from tidewatch.sources import tables as tb

#: Seconds after the first kill over which state-transfer bytes are summed.
TRANSFER_WINDOW_MS = 30_000


def _log_lines(spark: SparkSession, folder: str) -> DataFrame:
    return tb.read_table(spark, folder, "log_lines")


def network_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative bytes received and sent on the main interface per snapshot."""
    return tm.network_counters(_log_lines(spark, folder))


def counter_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per-second network rates per run and host; counter resets give null."""
    return tm.counter_rates(network_counters(spark, folder), ["run_id", "host"], ["ts", "seq"],
                            {"rx": "rx_per_s", "tx": "tx_per_s"}).select(
        "run_id", "host", "seq", "ts", "rx_per_s", "tx_per_s")


def committed_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Input-offset commits of each run's last benchmark consumer group."""
    commits = tm.last_group_commits(tm.offset_commits(_log_lines(spark, folder)))
    return commits.select("run_id", "seq", "group_id", "partition", "offset", "commit_ts")


def input_commit_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Rate at which input offsets are committed, per run and partition."""
    c = committed_offsets(spark, folder).withColumnRenamed("commit_ts", "ts")
    r = tm.counter_rates(c, ["run_id", "partition"], ["ts", "seq"], {"offset": "records_per_s"})
    return r.select("run_id", "partition", "seq", F.col("ts").alias("commit_ts"), "offset",
                    "records_per_s")


def standby_transfer_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes each watched worker received and sent in the 30 s after the first kill."""
    kills = tb.first_kills(spark, folder).select("run_id", "kill_ts")
    killed = tb.read_table(spark, folder, "kills").select("run_id", "host").distinct() \
        .withColumn("killed", F.lit(True))
    snaps = (network_counters(spark, folder).join(kills, "run_id")
             .where(F.col("ts").between(F.col("kill_ts"), F.col("kill_ts") + TRANSFER_WINDOW_MS)))
    w = Window.partitionBy("run_id", "host").orderBy("ts", "seq")
    for c in ("rx", "tx"):
        snaps = snaps.withColumn(f"_dec_{c}", F.col(c) < F.lag(c).over(w))
    agg = snaps.groupBy("run_id", "host").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.min(F.struct("ts", "seq", "rx", "tx")).alias("_first"),
        F.max(F.struct("ts", "seq", "rx", "tx")).alias("_last"),
        *[F.count(c).alias(f"_n_{c}") for c in ("rx", "tx")],
        *[F.max(F.col(f"_dec_{c}").cast("int")).alias(f"_any_dec_{c}") for c in ("rx", "tx")])
    cols = []
    for c in ("rx", "tx"):
        ok = ((F.col(f"_n_{c}") == F.col("snapshots")) & (F.col(f"_n_{c}") >= 2)
              & (F.coalesce(F.col(f"_any_dec_{c}"), F.lit(0)) == 0))
        cols.append(F.when(ok, F.col(f"_last.{c}") - F.col(f"_first.{c}")).alias(f"{c}_bytes"))
    return (agg.join(killed, ["run_id", "host"], "left")
            .select("run_id", "host", F.coalesce(F.col("killed"), F.lit(False)).alias("killed"),
                    "snapshots", *cols))


def _job_polls(spark: SparkSession, folder: str) -> DataFrame:
    return tb.read_table(spark, folder, "job_polls").dropDuplicates(["run_id", "seq"])


def task_placement(spark: SparkSession, folder: str) -> DataFrame:
    """One row per task of the job listing taken before the kill."""
    return tm.task_placement(_job_polls(spark, folder)).drop("listing_ts")


def kill_target_check(spark: SparkSession, folder: str) -> DataFrame:
    """Did each killed host run the task at the logged depth and subtask?"""
    polls = _job_polls(spark, folder)
    placed = tm.task_placement(polls)
    listing = tm.first_listing(polls).select("run_id", "listing_ts")
    kills = tb.read_table(spark, folder, "kills")
    d = (kills.join(placed.select("run_id", "depth", "subtask", F.col("host").alias("placed_host")),
                    ["run_id", "depth", "subtask"], "left")
         .join(listing, "run_id", "left"))
    return d.select("run_id", "host", "depth", "subtask", "kill_ts", "placed_host",
                    F.coalesce(F.col("placed_host") == F.col("host"), F.lit(False)).alias("matches"),
                    (F.col("kill_ts") - F.col("listing_ts")).alias("kill_offset_ms"))


def standby_workers(spark: SparkSession, folder: str) -> DataFrame:
    """Workers in exactly one of: hosts used by the job, hosts of the cluster."""
    used = task_placement(spark, folder)
    listed = tb.read_table(spark, folder, "worker_polls")
    return tm.standby_workers(used, listed)


def failed_tasks(spark: SparkSession, folder: str) -> DataFrame:
    """Job-manager messages of tasks that switched from running to failed."""
    return tm.failed_tasks(_log_lines(spark, folder))


def job_health(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict per run from the ten job-state polls after the kill."""
    return tm.job_health(_job_polls(spark, folder))


def active_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """Workers whose output grew, with the first poll at which it did."""
    polls = tb.read_table(spark, folder, "worker_polls").dropDuplicates(["run_id", "host", "seq"])
    return tm.active_outputs(polls)


def failure_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """When each run's failure became visible: log line, job poll, recovery."""
    from tidewatch.plans.throughput import recovery_time_job
    kills = tb.first_kills(spark, folder).select("run_id", "kill_ts", "killed_hosts")
    logs = (failed_tasks(spark, folder).join(kills.select("run_id", "kill_ts"), "run_id")
            .where(F.col("ts") >= F.col("kill_ts"))
            .groupBy("run_id").agg(F.min("ts").alias("first_failed_log_ts")))
    polls = _job_polls(spark, folder)
    not_running = (polls.where(F.col("seq") >= 1)
                   .where(~F.coalesce(tm.job_state(F.col("body")) == "RUNNING", F.lit(False)))
                   .groupBy("run_id").agg(F.min("ts").alias("first_not_running_ts")))
    rec = recovery_time_job(spark, folder).select("run_id", "recovery_ms")
    return (kills.join(logs, "run_id", "left").join(not_running, "run_id", "left")
            .join(rec, "run_id", "left")
            .select("run_id", "kill_ts", "killed_hosts", "first_failed_log_ts",
                    "first_not_running_ts", "recovery_ms"))
