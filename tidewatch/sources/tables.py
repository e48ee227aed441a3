"""Read the benchmark's tables and apply the documented clean-up rules.

A table folder holds one Parquet file per table. The loaders below only read
and select; they never collect. Exact repeated rows (captures written twice)
are removed on the documented identity columns so that every job counts a
record once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Parameters of a run used when the recorded value is missing (old layout).
DEFAULT_KEYS_PER_PARTITION = 1000
DEFAULT_WINDOW_SIZE_MS = 1000
DEFAULT_WINDOW_SLIDE_MS = 100

INPUT_TOPIC = "load-in"
OUTPUT_TOPIC = "load-out"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def messages(spark: SparkSession, folder: str) -> DataFrame:
    """Source replay of every run, one row per (run_id, seq)."""
    return raw_messages(spark, folder).dropDuplicates(["run_id", "seq"])


def raw_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Source replay as captured: rows equal in (run_id, seq) are exact copies.
    Jobs that scan messages in arrival order remove the copies inside the
    scan's own partitioning (see ``with_prior_max(dedupe=True)``)."""
    return read_table(spark, folder, "messages")


def offset_polls(spark: SparkSession, folder: str) -> DataFrame:
    """End-offset polls with repeated polls removed."""
    return read_table(spark, folder, "offset_polls").dropDuplicates(
        ["run_id", "topic", "partition", "ts"])


def runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "runs")


def run_params(spark: SparkSession, folder: str) -> DataFrame:
    """One row per run with the pipeline parameters, defaults filled in.

    ``key_space`` is K = parallelism x keys per partition. ``shuffle`` is true
    unless the run recorded forward mode. Window size and slide fall back to
    the job's defaults.
    """
    r = runs(spark, folder)
    n = F.coalesce(F.col("keys_per_partition"), F.lit(DEFAULT_KEYS_PER_PARTITION)).cast("long")
    return r.select(
        "run_id", "operator", "depth", "parallelism", "transactional", "time_notion",
        "access_state", "state_size_bytes", "target_throughput", "config",
        "checkpoint_interval_ms",
        F.coalesce(F.col("shuffle"), F.lit(True)).alias("shuffle"),
        n.alias("keys_per_partition"),
        (F.col("parallelism").cast("long") * n).alias("key_space"),
        F.coalesce(F.col("window_size_ms"), F.lit(DEFAULT_WINDOW_SIZE_MS)).cast("long").alias("window_size_ms"),
        F.coalesce(F.col("window_slide_ms"), F.lit(DEFAULT_WINDOW_SLIDE_MS)).cast("long").alias("window_slide_ms"),
    )


def first_kills(spark: SparkSession, folder: str) -> DataFrame:
    """Per run with a kill: the earliest kill time and the number of killed hosts."""
    return read_table(spark, folder, "kills").groupBy("run_id").agg(
        F.min("kill_ts").alias("kill_ts"),
        F.countDistinct("host").alias("killed_hosts"),
        F.count(F.lit(1)).alias("kills"))
