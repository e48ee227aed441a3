"""Sinks of the stream job.

* :func:`exactly_once_sink` — a micro-batch is written to its own
  ``batch_id=N`` folder, replacing an earlier attempt that was not committed,
  and only then is its commit time recorded. A committed batch is never written again. A reader that keeps only batches
  with a commit record sees every row once, also across restarts.
* :func:`at_least_once_sink` — appends every attempt; a replayed batch shows
  up twice, as with a non-transactional topic producer.
* :func:`discard_sink` — evaluates every row and keeps only the count.

The ``kafka`` format can be used instead where a broker is available
(``df.writeStream.format("kafka")``); Spark's Kafka sink is at-least-once.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BatchWriter = Callable[[DataFrame, int], None]


def batch_path(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch, replacing an earlier attempt of the same batch."""
    df.write.mode("overwrite").parquet(batch_path(path, batch_id))


def read_previous_batch(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """The rows written for the latest batch before ``batch_id`` (normally
    ``batch_id - 1``), or None when there is none. Used by jobs that carry a
    small state table from one micro-batch to the next."""
    from pyspark.errors import AnalysisException
    if batch_id <= 0:
        return None
    try:
        return spark.read.parquet(batch_path(path, batch_id - 1))
    except AnalysisException:
        pass
    try:
        earlier = spark.read.parquet(path).where(F.col("batch_id") < batch_id)
    except AnalysisException:
        return None
    last = earlier.agg(F.max("batch_id")).first()[0]
    if last is None:
        return None
    return spark.read.parquet(batch_path(path, last))


def is_committed(spark: SparkSession, commits_path: str, batch_id: int) -> bool:
    """Whether the batch has a commit record."""
    from pyspark.errors import AnalysisException
    try:
        return not spark.read.schema("commit_ts long").parquet(batch_path(commits_path, batch_id)).isEmpty()
    except AnalysisException:
        return False


def exactly_once_sink(path: str, commits_path: str,
                      transform: Callable[[DataFrame], DataFrame] | None = None) -> BatchWriter:
    """``foreachBatch`` writer: data first, then the batch's commit record.

    Replaying a committed batch does nothing, so its rows and commit time stay.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        if is_committed(df.sparkSession, commits_path, batch_id):
            return
        out = transform(df) if transform else df
        write_batch(out, path, batch_id)
        commit = df.sparkSession.createDataFrame(
            [(int(batch_id), int(time.time() * 1000))], "batch_id long, commit_ts long")
        write_batch(commit.drop("batch_id"), commits_path, batch_id)
    return write


def at_least_once_sink(path: str,
                       transform: Callable[[DataFrame], DataFrame] | None = None) -> BatchWriter:
    """``foreachBatch`` writer that appends every attempt of a batch."""
    def write(df: DataFrame, batch_id: int) -> None:
        out = transform(df) if transform else df
        out.withColumn("batch_id", F.lit(int(batch_id)).cast("long")) \
            .write.mode("append").parquet(path)
    return write


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All batches written by :func:`write_batch`, with their ``batch_id``."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_committed(spark: SparkSession, path: str, commits_path: str) -> DataFrame:
    """Rows of committed batches only, each with its batch's commit time."""
    commits = spark.read.parquet(commits_path).groupBy("batch_id").agg(
        F.min("commit_ts").alias("commit_ts"))
    return spark.read.parquet(path).join(commits, "batch_id")


def sink_duplicates(rows: DataFrame, identity: list[str]) -> DataFrame:
    """Identities written more than once by an at-least-once sink, with counts."""
    return (rows.groupBy(*identity).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def discard_sink(df: DataFrame) -> int:
    """Evaluate every row of a batch DataFrame, keep nothing, return the row count."""
    from pyspark.sql import Observation
    obs = Observation("discarded")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.format("noop").mode("overwrite").save()
    return int(obs.get["rows"])


def start_topic_sink(df: DataFrame, location: str, checkpoint: str, fmt: str = "parquet",
                     topic: str | None = None, exactly_once: bool = False,
                     available_now: bool = True):
    """Write a stream of topic rows (``value`` plus key/partition columns).

    ``fmt="kafka"`` produces to ``topic`` at ``location`` (bootstrap servers;
    at-least-once). Otherwise rows go to files under ``location`` through
    :func:`at_least_once_sink`, or :func:`exactly_once_sink` with commit
    records in ``location/_commits`` when ``exactly_once``.
    """
    if fmt == "kafka":
        w = (df.writeStream.format("kafka").option("kafka.bootstrap.servers", location)
             .option("topic", topic).option("checkpointLocation", checkpoint))
    else:
        writer = (exactly_once_sink(location, f"{location}/_commits") if exactly_once
                  else at_least_once_sink(location))
        w = df.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 second")
    return w.start()
