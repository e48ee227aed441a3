"""Cluster and log telemetry: network counters, consumer-offset commits, job
listings, worker output counts and job-manager log lines.

All inputs are raw text or JSON captured per run; parsing is done with
built-in string and JSON functions so it stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Layout of a consumer-offset commit line.
OFFSET_COMMIT_PATTERN = (r"^\[[^\[\],:]*,[^\[\],:]*,-?[0-9]+\]::\[OffsetMetadata\[-?[0-9]+,"
                         r"NO_METADATA\],CommitTime -?[0-9]+,ExpirationTime -?[0-9]+\]$")
#: Prefix of the benchmark's consumer groups.
BENCH_GROUP_PREFIX = "bench-grp"
#: Job-manager log text of a task that failed while running.
FAILED_TRANSITION = "RUNNING to FAILED."

JOB_SCHEMA = ("jid string, state string, vertices array<struct<id string, name string, "
              "taskmanagers array<struct<host string>>>>")


def _fields(line):
    """Split on runs of white space, ignoring leading white space."""
    return F.split(F.regexp_replace(line, r"^\s+", ""), r"\s+")


def _unsigned(tok):
    return F.when(tok.rlike(r"^[0-9]+\z"), tok.try_cast("long"))


def network_counters(lines: DataFrame, interface: str = "eth0") -> DataFrame:
    """Cumulative bytes received (field 2) and sent (field 10) on ``interface``
    per snapshot line; other lines give no row."""
    f = _fields(F.col("line"))
    return (lines.where(F.col("source") == "network")
            .withColumn("_f", f).where(F.get(F.col("_f"), 0) == F.lit(f"{interface}:"))
            .select("run_id", "host", "seq", "ts",
                    _unsigned(F.get(F.col("_f"), 1)).alias("rx"),
                    _unsigned(F.get(F.col("_f"), 9)).alias("tx")))


def counter_rates(counters: DataFrame, by: list[str], order: list[str],
                  columns: dict[str, str]) -> DataFrame:
    """Per-second rates of cumulative counters between consecutive snapshots of
    each series; a reset (the counter fell), a missing value or a clock that
    did not advance gives null. ``columns`` maps counter -> rate column.
    Snapshots without a time sort last."""
    w = Window.partitionBy(*by).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    d = counters.withColumn("_pts", F.lag("ts").over(w)).withColumn("_n", F.row_number().over(w))
    for c in columns:
        d = d.withColumn(f"_p_{c}", F.lag(c).over(w))
    elapsed = (F.col("ts") - F.col("_pts")) / F.lit(1000)
    ok_clock = F.col("ts").isNotNull() & F.col("_pts").isNotNull() & (F.col("ts") > F.col("_pts"))
    outs = []
    for c, name in columns.items():
        ok = ok_clock & F.col(c).isNotNull() & F.col(f"_p_{c}").isNotNull() & (F.col(c) >= F.col(f"_p_{c}"))
        outs.append(F.when(ok, (F.col(c) - F.col(f"_p_{c}")) / elapsed).alias(name))
    return d.where(F.col("_n") > 1).select(*counters.columns, *outs)


def offset_commits(lines: DataFrame) -> DataFrame:
    """Parsed consumer-offset commit lines: group, topic, partition, offset and
    commit time. Tombstones and other lines are skipped."""
    f = _fields(F.translate(F.col("line"), "[,]:", "    "))
    return (lines.where((F.col("source") == "offsets") & F.col("line").rlike(OFFSET_COMMIT_PATTERN))
            .withColumn("_f", f)
            .select("run_id", "seq", F.get("_f", 0).alias("group_id"),
                    F.get("_f", 1).alias("topic"),
                    F.get("_f", 2).try_cast("int").alias("partition"),
                    F.get("_f", 4).try_cast("long").alias("offset"),
                    F.get("_f", 7).try_cast("long").alias("commit_ts")))


def last_group_commits(commits: DataFrame, prefix: str = BENCH_GROUP_PREFIX) -> DataFrame:
    """Commits of each run's last benchmark consumer group (the group of the
    latest commit line whose group starts with ``prefix``)."""
    chosen = (commits.where(F.col("group_id").startswith(prefix)).groupBy("run_id")
              .agg(F.max_by("group_id", "seq").alias("group_id")))
    return commits.join(chosen, ["run_id", "group_id"])


def job_state(body):
    return F.from_json(body, JOB_SCHEMA)["state"]


def first_listing(job_polls: DataFrame) -> DataFrame:
    """Each run's first non-empty job listing: ``listing_ts`` and ``body``."""
    first = (job_polls.where(F.col("body").isNotNull()).groupBy("run_id")
             .agg(F.min(F.struct("seq", "ts", "body")).alias("_p")))
    return first.select("run_id", F.col("_p.ts").alias("listing_ts"), "_p.body")


def task_placement(job_polls: DataFrame) -> DataFrame:
    """One row per task of the first non-empty job listing of each run:
    depth (vertex position), subtask, vertex, host without port, and the
    flat position ``depth * p + subtask``."""
    job = first_listing(job_polls).select("run_id", "listing_ts",
                                          F.from_json("body", JOB_SCHEMA).alias("_j"))
    v = job.select("run_id", "listing_ts",
                   F.size(F.get(F.col("_j.vertices"), 0)["taskmanagers"]).alias("_p"),
                   F.posexplode("_j.vertices").alias("depth", "_v"))
    t = v.select("run_id", "listing_ts", "_p", "depth", F.col("_v.id").alias("vertex_id"),
                 F.col("_v.name").alias("vertex_name"),
                 F.posexplode("_v.taskmanagers").alias("subtask", "_tm"))
    return t.select("run_id", F.col("depth").cast("int"), F.col("subtask").cast("int"),
                    "vertex_id", "vertex_name",
                    F.substring_index(F.col("_tm.host"), ":", 1).alias("host"),
                    (F.col("depth") * F.col("_p") + F.col("subtask")).cast("int").alias("position"),
                    "listing_ts")


def failed_tasks(lines: DataFrame) -> DataFrame:
    """Messages of job-manager lines reporting a running task that failed."""
    pos = F.instr(F.col("line"), "- ")
    msg = F.expr("substring(line, instr(line, '- '))")
    d = (lines.where((F.col("source") == "jobmanager") & F.col("line").endswith(FAILED_TRANSITION))
         .where(pos > 0).withColumn("message", msg))
    task = F.substring_index(F.expr("substring(message, 3)"), " (", 1)
    return d.select("run_id", "seq", "ts", "message", task.alias("task"))


def job_health(polls: DataFrame, polls_checked: int = 10) -> DataFrame:
    """A verdict per run from its first ``polls_checked`` state polls after the kill."""
    d = (polls.where(F.col("seq").between(1, polls_checked))
         .withColumn("state", job_state(F.col("body"))))
    bad = ~F.coalesce(F.col("state") == "RUNNING", F.lit(False))
    agg = d.groupBy("run_id").agg(F.min("seq").alias("_first"),
                                  F.min(F.when(bad, F.struct("seq", "state"))).alias("_bad"))
    verdict = (F.when(F.col("_bad").isNull(), F.lit("healthy"))
               .when(F.col("_bad.state").isNotNull(), F.lit("other_state"))
               .when(F.col("_first") < F.col("_bad.seq"), F.lit("stopped"))
               .otherwise(F.lit("never_seen")))
    return agg.select("run_id", verdict.alias("verdict"),
                      F.col("_bad.seq").cast("int").alias("decided_seq"),
                      F.col("_bad.state").alias("state"))


def active_outputs(counts: DataFrame) -> DataFrame:
    """Per run and worker, the first poll at which a non-zero output-line count grew."""
    w = Window.partitionBy("run_id", "host").orderBy("seq")
    d = counts.withColumn("_prev", F.lag("out_lines").over(w))
    grew = (F.col("_prev").isNotNull() & (F.col("_prev") != 0) & (F.col("out_lines") > F.col("_prev")))
    return (d.where(grew).groupBy("run_id", "host").agg(F.min(F.struct("seq", "ts")).alias("_f"))
            .select("run_id", "host", F.col("_f.seq").cast("int").alias("first_seq"),
                    F.col("_f.ts").alias("ts")))


def standby_workers(used: DataFrame, listed: DataFrame) -> DataFrame:
    """Hosts in exactly one of the two per-run lists; ``listed`` tells which.

    Not a set difference: a used host that vanished from the cluster list
    qualifies too.
    """
    u = used.select("run_id", "host").distinct().withColumn("_u", F.lit(True))
    lst = listed.select("run_id", "host").distinct().withColumn("_l", F.lit(True))
    both = u.join(lst, ["run_id", "host"], "full_outer")
    return (both.where(F.col("_u").isNull() | F.col("_l").isNull())
            .select("run_id", "host", F.col("_l").isNotNull().alias("listed")))
