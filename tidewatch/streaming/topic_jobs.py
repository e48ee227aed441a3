"""Streaming readers of the output topic.

* :func:`start_dedup` — emit each record of an at-least-once topic once, the
  first copy to arrive, with its number of copies;
* :func:`start_committed_reader` — a committed-only reader of a transactional
  topic: a stream-stream join that holds rows of open batches in Spark's join
  state until their batch's commit record arrives;
* :func:`start_latency_ticks` — rows and latency per one-second tick of
  append time, maintained by a streaming aggregation in update mode.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from tidewatch.functions.codec import align_down
from tidewatch.operators import latency as lt
from tidewatch.sinks import topics as sinks
from tidewatch.streaming.runner import rocksdb_state, sent_whole, start_batches

#: Copies of a record are expected within this many milliseconds of the first.
DEFAULT_COPY_HORIZON_MS = 10 * 60 * 1000

_FIRST = ["timestamp", "partition", "offset", "input_ts", "key"]


#: Tasks that share the records of a run.
BUCKETS = 32

_COPY = ["data", *_FIRST, "copies"]
_COPY_TYPE = ", ".join(f"{c} long" for c in _COPY)


@sent_whole
class _Copies(StatefulProcessor):
    """Holds each record's first copy and the number of copies until its run has moved on by ``horizon_ms``."""

    def __init__(self, horizon_ms: int) -> None:
        self._horizon = horizon_ms * 1000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._held = handle.getListState("copies", _COPY_TYPE)
        self._clock = handle.getValueState("clock", "time long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        held = pd.DataFrame(list(self._held.get()) if self._held.exists() else [], columns=_COPY, dtype="int64")
        copies = pd.concat([held, *(r[_COPY] for r in rows)], ignore_index=True).sort_values(["timestamp", "partition", "offset"])
        by_record = copies.groupby("data", sort=False)
        firsts = by_record.head(1).assign(copies=by_record["copies"].sum().to_numpy())
        now = max(int(copies["timestamp"].max()), self._clock.get()[0] if self._clock.exists() else 0)
        self._clock.update((now,))
        done = firsts["timestamp"] < now - self._horizon
        yield firsts[done].assign(run_id=key[0])
        if done.all():
            self._held.clear()
        else:
            self._held.put([tuple(map(int, row)) for row in firsts[~done].itertuples(index=False)])

    def close(self) -> None:
        pass


def start_dedup(topic: DataFrame, work: str, horizon_ms: int = DEFAULT_COPY_HORIZON_MS,
                available_now: bool = True) -> StreamingQuery:
    """Start first-copy deduplication of an output-topic stream; records go to ``work/records``.

    A record stays in the state store until its run's append time has moved ``horizon_ms`` past the
    first copy — an event-time watermark per run — and is then written once and dropped, which bounds the state.
    """
    records = lt.parsed_output(topic).select(
        "run_id", F.pmod(F.xxhash64("data"), F.lit(BUCKETS)).alias("bucket"), "data", F.unix_micros("timestamp").alias("timestamp"),
        F.col("partition").cast("long").alias("partition"), "offset", "input_ts", "key", F.lit(1).cast("long").alias("copies"))
    firsts = records.groupBy("run_id", "bucket").transformWithStateInPandas(_Copies(horizon_ms), f"{_COPY_TYPE}, run_id long", "append", "none")
    w = (firsts.writeStream.format("parquet").option("path", f"{work}/records").outputMode("append")
         .option("checkpointLocation", f"{work}/checkpoints/dedup"))
    with rocksdb_state(firsts.sparkSession):
        return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 second")).start()


def read_dedup(spark: SparkSession, work: str) -> DataFrame:
    """One row per run and record so far: its first copy and the number of copies.

    Records that still wait for copies are read from the state store. A copy that came after the horizon
    was written as a record of its own and is merged here, so the result never depends on batch cuts.
    """
    waiting = (spark.read.format("statestore").option("stateVarName", "copies").load(f"{work}/checkpoints/dedup")
               .select("key.run_id", "list_element.*"))
    records = spark.read.parquet(f"{work}/records").unionByName(waiting)
    d = records.groupBy("run_id", "data").agg(F.min(F.struct(*_FIRST)).alias("f"), F.sum("copies").alias("copies"))
    return d.select("run_id", "data", F.col("f.partition").cast("int").alias("partition"), "f.offset", "f.input_ts", "f.key",
                    F.unix_millis(F.timestamp_micros("f.timestamp")).alias("output_ts"), "copies")


def start_committed_reader(topic: DataFrame, commits: DataFrame, work: str,
                           available_now: bool = True,
                           max_commit_delay_ms: int | None = None) -> StreamingQuery:
    """Stream committed rows of a transactional topic to ``work/rows``.

    Rows without a batch id are ignored; a repeated commit record is dropped
    by streaming deduplication so it emits nothing more. The Parquet file
    sink with its own commit log writes each row once across restarts.

    Without ``max_commit_delay_ms`` the join keeps every row in state (exact
    for any replay). With it, both sides carry event-time watermarks and a
    row only waits that long for its commit, so Spark evicts join state and
    a long-running reader keeps bounded state.
    """
    rows = topic.where(F.col("batch_id").isNotNull())
    c = commits.select("run_id", "batch_id", "commit_ts")
    if max_commit_delay_ms:
        delay = f"{int(max_commit_delay_ms)} milliseconds"
        rows = rows.withWatermark("timestamp", delay)
        c = (c.withColumn("commit_time", F.timestamp_millis(F.col("commit_ts")))
             .withWatermark("commit_time", delay)
             .dropDuplicatesWithinWatermark(["run_id", "batch_id"]))
        cond = ((rows["run_id"] == c["run_id"]) & (rows["batch_id"] == c["batch_id"])
                & (c["commit_time"] >= rows["timestamp"] - F.expr(f"INTERVAL {delay}"))
                & (c["commit_time"] <= rows["timestamp"] + F.expr(f"INTERVAL {delay}")))
        rows = rows.join(c, cond).select(rows["*"], c["commit_ts"])
    else:
        rows = rows.join(c.dropDuplicates(["run_id", "batch_id"]), ["run_id", "batch_id"])
    out = rows.select("run_id", "partition", "offset", "batch_id", "commit_ts",
                      F.make_valid_utf8(F.col("value").cast("string")).alias("value_text"))
    w = (out.writeStream.format("parquet").option("path", f"{work}/rows")
         .option("checkpointLocation", f"{work}/checkpoints/committed").outputMode("append"))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 second")
    return w.start()


def start_latency_ticks(topic: DataFrame, work: str, tick_ms: int = 1000,
                        available_now: bool = True, late_delay: str | None = None) -> StreamingQuery:
    """Start the per-tick latency aggregation; every update goes to ``work/ticks``.

    By default every late row still counts (tick state is kept). With
    ``late_delay`` (e.g. ``"10 minutes"``) ticks older than the event-time
    watermark are finalised and evicted, bounding the state of a
    long-running query; rows later than that are dropped.
    """
    lat = lt.append_latency(lt.parsed_output(topic))
    if late_delay:
        lat = lat.withColumn("_tick_time", F.timestamp_millis(align_down(F.col("output_ts"), tick_ms))) \
            .withWatermark("_tick_time", late_delay)
    keys = ["run_id", "tick_start"] + (["_tick_time"] if late_delay else [])
    agg = (lat.withColumn("tick_start", align_down(F.col("output_ts"), tick_ms))
           .groupBy(*keys)
           .agg(F.count(F.lit(1)).alias("rows"), F.sum("latency").alias("latency_sum"),
                F.max("latency").alias("max_latency")))

    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(batch, f"{work}/ticks", batch_id)
    return start_batches(agg, write, f"{work}/checkpoints/ticks", output_mode="update",
                         available_now=available_now)


def read_latency_ticks(spark: SparkSession, work: str) -> DataFrame:
    """The latest value of every tick."""
    t = spark.read.parquet(f"{work}/ticks")
    last = t.groupBy("run_id", "tick_start").agg(
        F.max_by(F.struct("rows", "latency_sum", "max_latency"), "batch_id").alias("s"))
    return last.select("run_id", "tick_start", F.col("s.rows").alias("rows"),
                       (F.col("s.latency_sum") / F.col("s.rows")).alias("mean_latency"),
                       F.col("s.max_latency").alias("max_latency"))
