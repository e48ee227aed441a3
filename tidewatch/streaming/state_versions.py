"""The state that each record meets at every stage of its run, computed over a stream.

A stage keeps one state for each key (or for each slot of a lane, in forward mode) and replaces it now and
then while it handles a record. Which records do so follows from a hash of the record, so a replay
makes the same choices, and the version that a record meets is one more than the replacements up to it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from tidewatch.functions.hashing import DEFAULT_SEED
from tidewatch.functions.keys import apply_coefficients, rekey_coefficients
from tidewatch.operators.state import refreshes
from tidewatch.streaming.runner import rocksdb_state, sent_whole

#: Tasks that share the states of a run's stage.
BUCKETS = 32

COLUMNS = ["run_id", "seq", "stage", "stage_key", "state_version"]


@sent_whole
class _Versions(StatefulProcessor):
    """Remembers how often each state of a bucket was replaced, and the last record that it saw."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._replaced = handle.getMapState("replaced", "state long", "times long")
        self._seen = handle.getValueState("seen", "seq long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        seen = self._seen.get()[0] if self._seen.exists() else -1
        records = pd.concat(rows, ignore_index=True).drop_duplicates("seq").sort_values("seq")
        records = records[records["seq"] > seen]
        if records.empty:
            return
        self._seen.update((int(records["seq"].iloc[-1]),))
        before = {state[0]: times[0] for state, times in self._replaced.iterator()}
        so_far = records.groupby("state")["refreshes"].cumsum() + records["state"].map(before).fillna(0).astype("int64")
        for state, times in so_far[records["refreshes"] > 0].groupby(records["state"]).max().items():
            self._replaced.updateValue((int(state),), (int(times),))
        yield records.assign(run_id=key[0], stage=key[1], state_version=so_far + 1)[COLUMNS]

    def close(self) -> None:
        pass


def start_state_versions(messages: DataFrame, params: DataFrame, work: str, available_now: bool = True,
                         seed: int = DEFAULT_SEED) -> StreamingQuery:
    """Pass a stream of ``messages`` through all stages of their runs.

    ``params`` comes from :func:`tidewatch.sources.tables.run_params`. The last stage of a window job holds windows and no such state.
    Records of a run must arrive in the order of ``seq``; one that was already passed is a copy and is dropped. States that were
    never replaced take no room in the state store.
    """
    stages = params.withColumn("stages", F.when(F.col("operator") == "window", F.col("depth") - 1).otherwise(F.col("depth")))
    per_stage = (stages.where("stages > 0").withColumn("stage", F.explode(F.sequence(F.lit(1), F.col("stages"))))
                 .select("run_id", "stage", "shuffle", "key_space", "keys_per_partition", "access_state",
                         rekey_coefficients(F.col("stage") - 1, F.col("key_space")).alias("coefficients")))
    slot = F.col("lane").cast("long") * F.col("keys_per_partition") + F.pmod("key", "keys_per_partition")
    key = F.when(F.col("shuffle") & (F.col("stage") > 1), apply_coefficients(F.col("key"), F.col("coefficients"), F.col("key_space"))).otherwise(F.col("key"))
    records = (messages.join(per_stage, "run_id").withColumn("stage_key", key)
               .withColumn("state", F.when(F.col("shuffle"), F.col("stage_key")).otherwise(slot))
               .select("run_id", "stage", F.pmod(F.xxhash64("state"), F.lit(BUCKETS)).alias("bucket"), "seq", "stage_key", "state",
                       refreshes(F.col("data"), F.col("access_state"), seed, F.col("stage")).cast("long").alias("refreshes")))
    versions = records.groupBy("run_id", "stage", "bucket").transformWithStateInPandas(
        _Versions(), "run_id long, seq long, stage int, stage_key long, state_version long", "append", "none")
    w = (versions.writeStream.format("parquet").option("path", f"{work}/versions").outputMode("append")
         .option("checkpointLocation", f"{work}/checkpoints/versions"))
    with rocksdb_state(versions.sparkSession):
        return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 second")).start()


def read_state_versions(spark: SparkSession, work: str) -> DataFrame:
    return spark.read.parquet(f"{work}/versions").select(*COLUMNS)
