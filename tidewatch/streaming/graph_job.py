"""The whole in-graph job: synthetic source, one stateful stage and a sink that keeps nothing.

Records are routed by key, or stay in their lane in forward mode. The stage counts what it passed on in Spark's state store,
which is all that is left of a trial.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from tidewatch.operators.state import refreshes, state_bytes
from tidewatch.streaming.runner import rocksdb_state, sent_whole

#: Bytes of state of the stage, and how likely a record replaces its key's state.
STATE_BYTES = 1_000_000
REFRESH_PROBABILITY = 0.0001
#: Tasks that share the keys of a trial.
BUCKETS = 32


@sent_whole
class _Stage(StatefulProcessor):
    """Passes records on and counts them and the replaced states, by key or lane."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._states = handle.getMapState("states", "place long", "records long, refreshes long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        held = {place[0]: tuple(counts) for place, counts in self._states.iterator()}
        for records in rows:
            counts = records.groupby("place")["refresh"].agg(["size", "sum"])
            for place, size, replaced in counts.itertuples():
                before = held.get(place, (0, 0))
                held[place] = (before[0] + int(size), before[1] + int(replaced))
                self._states.updateValue((int(place),), held[place])
            yield records[["trial_id", "data"]]

    def close(self) -> None:
        pass


def start_graph_job(source: DataFrame, trials: DataFrame, work: str, available_now: bool = True) -> StreamingQuery:
    """Run the records of ``source`` (as in ``generator_log``) through the stage into a discarding sink.

    Repeated records (same trial and ``data``) count once, and records of unknown trials are skipped.
    """
    modes = trials.select("trial_id", "shuffle")
    records = (source.join(modes, "trial_id").dropDuplicates(["trial_id", "data"])
               .withColumn("place", F.when(F.col("shuffle"), F.col("key")).otherwise(F.col("lane")))
               .select("trial_id", F.pmod(F.xxhash64("place"), F.lit(BUCKETS)).alias("bucket"), "place", "data",
                       refreshes(F.col("data"), F.lit(REFRESH_PROBABILITY)).cast("long").alias("refresh")))
    passed = records.groupBy("trial_id", "bucket").transformWithStateInPandas(_Stage(), "trial_id long, data long", "append", "none")
    w = passed.writeStream.format("noop").outputMode("append").option("checkpointLocation", f"{work}/checkpoints/graph")
    with rocksdb_state(passed.sparkSession):
        return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 second")).start()


def read_graph_job(spark: SparkSession, trials: DataFrame, work: str) -> DataFrame:
    """What reached the sink of each trial and the state left behind. In forward mode each lane holds all its states from the start."""
    held = spark.read.format("statestore").option("stateVarName", "states").load(f"{work}/checkpoints/graph")
    counts = held.groupBy("key.trial_id").agg(F.sum("user_map_value.records").alias("records"), F.sum("user_map_value.refreshes").alias("refreshes"),
                                              F.count(F.lit(1)).alias("keys"))
    n = F.col("keys_per_partition").cast("long")
    slots = F.when((n > 0) & (F.col("parallelism") > 0), n * F.col("parallelism")).otherwise(0)
    states = F.when(F.col("shuffle"), F.coalesce("keys", F.lit(0))).otherwise(slots)
    return trials.join(counts, "trial_id", "left").select(
        "trial_id", F.coalesce("records", F.lit(0)).alias("records"), states.alias("states"), F.coalesce("refreshes", F.lit(0)).alias("refreshes"),
        (states * state_bytes(F.lit(STATE_BYTES), n)).alias("state_bytes"))
