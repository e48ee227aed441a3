"""The window job as one stream, from the input topic or from captured source records to the output topic.

Two stateful steps keep what the job must remember in Spark's state store:

1. Each partition remembers its last record and the greatest event time so far. A record misses the windows
   that an earlier record of its partition has passed, and one that was already read is a copy and is dropped.
   Records that share a group and a range of windows (a pane) are reduced to one row here, before they move on.
2. Each group of keys holds the panes whose windows are still open, and how far each partition has
   come. A window is emitted once, when every partition has passed its end; then
   its panes leave the state.

So the state holds open panes only, however long the stream is. Runs are independent: Spark's own
watermark is one for all runs and would drop the records of a run that is replayed after a later one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from tidewatch.functions.codec import decode_input_rows, encode_output
from tidewatch.functions.keys import apply_coefficients, rekey, rekey_coefficients
from tidewatch.sinks import topics as sinks
from tidewatch.streaming.runner import rocksdb_state, sent_whole, start_batches

#: Tasks that share the groups of a run.
BUCKETS = 8

_GEOMETRY = ["window_size_ms", "window_slide_ms", "partitions"]
#: The latest record of a pane or window: greatest of these, in this order.
_LATEST = ["input_ts", "appended", "partition", "offset"]
_PANE = ["first", "last", "group_key", "n", *_LATEST, "data", "key"]
_PANE_TYPE = ", ".join(f"{c} long" for c in _PANE)
_WINDOW = ["window", "group_key", "n", *_LATEST, "data", "key"]
#: Stands for the one group of a forward run inside the state.
_ALL = -1


def _reduced(rows: pd.DataFrame, by: list[str]) -> pd.DataFrame:
    """The latest record of each group with the number of records."""
    if rows.empty:
        return rows
    ordered = rows.sort_values(_LATEST, kind="stable")
    grouped = ordered.groupby(by, sort=False)
    return grouped.tail(1).drop(columns="n").merge(grouped["n"].sum().reset_index(), on=by)


@sent_whole
class _PartitionClock(StatefulProcessor):
    """Leaves records out of windows that their partition has passed, and reduces the rest to panes."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._clock = handle.getValueState("clock", "time long, offset long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        records = pd.concat(rows, ignore_index=True).drop_duplicates("offset").sort_values("offset")
        size, slide, partitions = (int(records[c].iloc[0]) for c in _GEOMETRY)
        before, offset = self._clock.get() if self._clock.exists() else (records["time"].iloc[0] - size - slide, -1)
        records = records[records["offset"] > offset]
        if records.empty:
            return
        time = records["time"].to_numpy()
        passed = np.maximum.accumulate(np.concatenate(([before], time)))
        self._clock.update((int(passed[-1]), int(records["offset"].iloc[-1])))
        records["first"] = np.maximum((time - size) // slide, (passed[:-1] - size) // slide) + 1
        records["last"] = time // slide
        panes = _reduced(records[records["first"] <= records["last"]].assign(n=1), ["first", "last", "group_key"])
        marks = pd.DataFrame({"bucket": range(BUCKETS), "partition": key[1], "mark": int(passed[-1]), "n": 0})
        out = pd.concat([panes.assign(bucket=panes["group_key"] % BUCKETS), marks])
        out = out.assign(run_id=key[0], window_size_ms=size, window_slide_ms=slide, partitions=partitions)
        yield out.reindex(columns=["run_id", "bucket", "mark", *_GEOMETRY, *_PANE]).astype("Int64")

    def close(self) -> None:
        pass


@sent_whole
class _OpenWindows(StatefulProcessor):
    """Holds panes until all partitions have passed their windows, or their run is idle for ``idle_ms``."""

    def __init__(self, idle_ms: int | None = None) -> None:
        self._idle_ms = idle_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle = handle
        self._panes = handle.getListState("panes", _PANE_TYPE)
        self._marks = handle.getMapState("marks", "partition long", "time long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        new = pd.concat(rows, ignore_index=True)
        if self._idle_ms:
            for timer in list(self._handle.listTimers()):
                self._handle.deleteTimer(timer)
            self._handle.registerTimer(timerValues.getCurrentProcessingTimeInMs() + self._idle_ms)
        size, slide, partitions = (int(new[c].iloc[0]) for c in _GEOMETRY)
        for partition, mark in new.loc[new["n"] == 0, ["partition", "mark"]].astype("int64").itertuples(index=False):
            self._marks.updateValue((partition,), (mark,))
        marks = [value[0] for value in self._marks.values()]
        panes = pd.concat([self._held(), new.loc[new["n"] > 0, _PANE].astype("int64")], ignore_index=True)
        if len(marks) >= partitions:
            closed = (min(marks) - size) // slide
            yield expand_panes(panes, closed).assign(run_id=key[0])
            panes = panes[panes["last"] > closed].assign(first=lambda p: p["first"].clip(lower=closed + 1))
        panes = _reduced(panes, ["first", "last", "group_key"])[_PANE]
        if panes.empty:
            self._panes.clear()
        else:
            self._panes.put([tuple(map(int, pane)) for pane in panes.itertuples(index=False)])

    def _held(self) -> pd.DataFrame:
        return pd.DataFrame(list(self._panes.get()) if self._panes.exists() else [], columns=_PANE, dtype="int64")

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        panes = self._held()
        self._panes.clear()
        if not panes.empty:
            yield expand_panes(panes, panes["last"].max()).assign(run_id=key[0])

    def close(self) -> None:
        pass


def expand_panes(panes: pd.DataFrame, until: int) -> pd.DataFrame:
    """The windows up to index ``until``: panes are repeated for each of their windows and reduced."""
    last = np.minimum(panes["last"], until)
    spread = (last - panes["first"] + 1).clip(lower=0).to_numpy()
    rows = panes.loc[panes.index.repeat(spread)]
    starts = np.repeat(np.cumsum(spread) - spread, spread)
    rows = rows.assign(window=rows["first"].to_numpy() + np.arange(len(rows)) - starts)
    return _reduced(rows.drop(columns=["first", "last"]), ["window", "group_key"]).reindex(columns=_WINDOW)


def topic_window_params(params: DataFrame, topic: DataFrame) -> DataFrame:
    """What the job needs to know of each run: geometry, key map, and the number of partitions that its topic has."""
    parts = topic.groupBy("run_id").agg(F.countDistinct("partition").alias("partitions"))
    stages = F.when(F.col("shuffle"), F.col("depth")).otherwise(1)
    return params.join(parts, "run_id").select(
        "run_id", "shuffle", "key_space", "window_size_ms", "window_slide_ms", "partitions",
        (F.col("time_notion") == "event").alias("event_time"), rekey_coefficients(stages, F.col("key_space")).alias("coefficients"))


def _records(topic: DataFrame, params: DataFrame) -> DataFrame:
    """Well-formed records with their key, group and time, all of them whole numbers."""
    decoded = decode_input_rows(topic.select("run_id", "partition", "offset", "timestamp", "value"))
    key = apply_coefficients(F.col("rec.data"), F.col("coefficients"), F.col("key_space"))
    time = F.when(F.col("event_time"), F.col("rec.input_ts")).otherwise(F.unix_millis("timestamp"))
    return (decoded.where("rec.reason is null").join(params, "run_id").withColumn("key", key)
            .select("run_id", F.col("partition").cast("long").alias("partition"), "offset", time.alias("time"), "rec.input_ts", F.unix_micros("timestamp").alias("appended"),
                    "rec.data", "key", F.when(F.col("shuffle"), F.col("key")).otherwise(_ALL).alias("group_key"), *_GEOMETRY))


def _as_output(windows: DataFrame, params: DataFrame) -> DataFrame:
    """Emitted windows with their output-topic value. The survivor of several records is rekeyed once."""
    run = params.select("run_id", "shuffle", "key_space", "window_slide_ms")
    key = F.when(F.col("n") == 1, F.col("key")).otherwise(rekey(F.col("key"), F.col("key_space")))
    return (windows.join(run, "run_id").withColumn("key", key)
            .select("run_id", (F.col("window") * F.col("window_slide_ms")).alias("window_start"), F.when(F.col("shuffle"), F.col("group_key")).alias("group_key"),
                    "input_ts", "data", "key", "n", encode_output(F.col("input_ts"), F.col("data"), F.col("key")).alias("value")))


def _start(records: DataFrame, params: DataFrame, work: str, idle_ms: int | None, available_now: bool) -> StreamingQuery:
    if idle_ms and available_now:
        raise ValueError("idle runs are told by the clock, so the job must keep running (available_now=False)")
    longs = ", ".join(f"{c} long" for c in ["run_id", "bucket", "mark", *_GEOMETRY, *_PANE])
    windows = (records.groupBy("run_id", "partition")
               .transformWithStateInPandas(_PartitionClock(), longs, "append", "processingTime" if idle_ms else "none")
               .groupBy("run_id", "bucket")
               .transformWithStateInPandas(_OpenWindows(idle_ms), ", ".join(f"{c} long" for c in [*_WINDOW, "run_id"]), "append",
                                           "processingTime" if idle_ms else "none"))
    with rocksdb_state(records.sparkSession):
        return start_batches(_as_output(windows, params), sinks.exactly_once_sink(f"{work}/output", f"{work}/commits"),
                             f"{work}/checkpoints/windows", available_now=available_now)


def start_topic_windows(topic: DataFrame, params: DataFrame, work: str, idle_ms: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the windows of an input topic; emitted windows go to the output topic under ``work``.

    ``params`` comes from :func:`topic_window_params`; records of other runs are skipped. A partition's
    records must arrive in the order of their offsets, as they do from a topic. A run that gets no records for
    ``idle_ms`` is taken as finished: its open windows are emitted and leave the state. That needs ``available_now=False``.
    """
    return _start(_records(topic, params), params, work, idle_ms, available_now)


def start_message_windows(messages: DataFrame, params: DataFrame, work: str, idle_ms: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the windows of captured source records (``messages``), which are one series for each run, in the order of ``seq``.

    ``params`` comes from :func:`tidewatch.sources.tables.run_params`. In shuffle mode records are grouped by their
    key after depth - 1 maps; in forward mode a run is one group.
    """
    maps = params.withColumn("coefficients", rekey_coefficients(F.col("depth") - 1, F.col("key_space")))
    key = F.when(F.col("shuffle") & (F.col("depth") > 1), apply_coefficients(F.col("key"), F.col("coefficients"), F.col("key_space"))).otherwise(F.col("key"))
    zero = F.lit(0).cast("long")
    records = (messages.join(maps, "run_id").withColumn("key", key)
               .select("run_id", zero.alias("partition"), F.col("seq").alias("offset"), F.col("input_ts").alias("time"), "input_ts", zero.alias("appended"),
                       "data", "key", F.when(F.col("shuffle"), F.col("key")).otherwise(_ALL).alias("group_key"),
                       "window_size_ms", "window_slide_ms", F.lit(1).cast("long").alias("partitions")))
    return _start(records, params, work, idle_ms, available_now)


def _state(spark: SparkSession, work: str, name: str, batch: int | None) -> DataFrame:
    reader = spark.read.format("statestore").option("stateVarName", name)
    return (reader if batch is None else reader.option("batchId", batch)).load(f"{work}/checkpoints/windows")


def open_windows(spark: SparkSession, work: str, batch: int | None = None) -> DataFrame:
    """The windows that are still open after a micro-batch (the last one by default), read from the state store."""
    panes = _state(spark, work, "panes", batch).select("key.run_id", "list_element.*")
    latest = F.max(F.struct(*_LATEST, "data", "key")).alias("latest")
    return (panes.withColumn("window", F.explode(F.sequence("first", "last")))
            .groupBy("run_id", "window", "group_key").agg(F.sum("n").alias("n"), latest)
            .select("run_id", "window", "group_key", "n", "latest.*"))


def close_topic(spark: SparkSession, params: DataFrame, work: str) -> None:
    """End of a topic that gets no more records: write the windows still open to the output topic."""
    _as_output(open_windows(spark, work), params).write.mode("overwrite").parquet(f"{work}/output_at_end")


def read_topic_windows(spark: SparkSession, work: str) -> DataFrame:
    """Every window of the output topic, as a committed-only reader sees them."""
    columns = ["run_id", "window_start", "group_key", "input_ts", "data", "key", "n"]
    committed = sinks.read_committed(spark, f"{work}/output", f"{work}/commits").select(*columns)
    return committed.unionByName(spark.read.parquet(f"{work}/output_at_end").select(*columns))


def state_summary(spark: SparkSession, work: str) -> DataFrame:
    """State that the job held after each micro-batch that the state store remembers, by run: open windows, the
    records that they sum up, and the run's event time so far."""
    batches = [row.batch_id for row in spark.read.parquet(f"{work}/commits").select("batch_id").distinct().collect()]
    summaries = []
    for batch in sorted(batches):
        times = _state(spark, work, "marks", batch).groupBy("key.run_id").agg(F.max("user_map_value.time").alias("max_ts"))
        held = open_windows(spark, work, batch).groupBy("run_id").agg(F.count(F.lit(1)).alias("open_windows"), F.sum("n").alias("rows_held"))
        summaries.append(times.join(held, "run_id", "left").select(
            "run_id", F.lit(batch).cast("long").alias("batch_id"), "max_ts", F.coalesce("open_windows", F.lit(0)).alias("open_windows"),
            F.coalesce("rows_held", F.lit(0)).alias("rows_held")))
    return reduce(DataFrame.unionByName, summaries)
