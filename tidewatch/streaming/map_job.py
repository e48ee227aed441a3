"""The map job as a Structured Streaming query.

Records flow through two queries over the same input topic, each with its own
checkpoint (offsets and state survive a stop or a lost executor):

* the **record query** decodes each value, sets malformed values aside with
  their reason, keys the record as the d stateful stages leave it and writes
  it — as JSON with ``inputTS``, ``data`` and ``key`` — through an
  exactly-once or at-least-once sink. State never changes an output record,
  so this query is stateless and scales with the input;
* the **state query** keeps every stage's keyed state — rows seen and state
  version — in Spark's state store (RocksDB), updated per micro-batch. A key
  is tracked by its stage-1 key: the rekey map is a permutation, so two
  records share a key at a later stage exactly when they share it at stage 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewatch.functions.codec import decode_input_rows, encode_output
from tidewatch.functions.hashing import DEFAULT_SEED, md5_fraction
from tidewatch.functions.keys import rekey, rekey_times
from tidewatch.plans.pipelines import MAP_COLUMNS, forward_map_records, keyed_map_records
from tidewatch.sinks import topics as sinks
from tidewatch.streaming.runner import start_batches


def decoded(inputs: DataFrame) -> DataFrame:
    """Input topic rows with ``rec`` = decoded record or malformed reason."""
    return decode_input_rows(inputs.select("run_id", "partition", "offset", "value"))


def _record_writer(params: DataFrame, out_path: str, quarantine_path: str,
                   commits_path: str | None, forward: bool = False):
    records = forward_map_records if forward else keyed_map_records

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        good = (batch.where(F.col("rec.reason").isNull())
                .select("run_id", "partition", "offset", "rec.input_ts", "rec.data"))
        out = records(good, params).withColumn(
            "value", encode_output(F.col("input_ts"), F.col("data"), F.col("key")))
        bad = (batch.where(F.col("rec.reason").isNotNull())
               .select("run_id", "partition", "offset", F.col("rec.reason").alias("reason"),
                       F.col("value").cast("string").alias("value_text")))
        sinks.write_batch(bad, quarantine_path, batch_id)
        if commits_path:
            sinks.exactly_once_sink(out_path, commits_path)(out, batch_id)
        else:
            sinks.at_least_once_sink(out_path)(out, batch_id)
        batch.unpersist()
    return write


def start_record_query(inputs: DataFrame, params: DataFrame, work: str,
                       exactly_once: bool = True, available_now: bool = True,
                       forward: bool = False) -> StreamingQuery:
    """Start the record query. ``params`` holds one row per run to process
    (see :func:`tidewatch.sources.tables.run_params`); other runs are skipped.
    Output goes to ``work/output`` (commit times to ``work/commits``) and
    malformed values to ``work/quarantine``. ``forward`` keeps records in their
    lane with lane-local keys instead of rekeying them."""
    writer = _record_writer(params, f"{work}/output", f"{work}/quarantine",
                            f"{work}/commits" if exactly_once else None, forward)
    return start_batches(decoded(inputs), writer, f"{work}/checkpoints/records",
                         available_now=available_now)


def stage_state_updates(inputs: DataFrame, params: DataFrame,
                        seed: int = DEFAULT_SEED) -> DataFrame:
    """Streaming aggregation of every stage's keyed state, by stage-1 key."""
    p = params.select("run_id", "depth", "key_space", "access_state")
    good = (decoded(inputs).where(F.col("rec.reason").isNull())
            .select("run_id", "rec.data").join(p, "run_id"))
    staged = good.select("run_id", "data", "access_state",
                         rekey(F.col("data"), F.col("key_space")).alias("key1"),
                         F.explode(F.sequence(F.lit(1), F.col("depth"))).alias("stage"))
    refresh = md5_fraction(F.lit(seed), F.col("stage"), F.col("data")) < F.col("access_state")
    return staged.groupBy("run_id", "stage", "key1").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(refresh.cast("long")).alias("refreshes"))


def stage_slot_updates(inputs: DataFrame, params: DataFrame,
                       seed: int = DEFAULT_SEED) -> DataFrame:
    """Forward mode: every stage's slot state per (run, stage, lane, slot),
    where a record touches slot ``key mod N`` of its lane."""
    p = params.select("run_id", "depth", "keys_per_partition", "access_state")
    good = (decoded(inputs).where(F.col("rec.reason").isNull())
            .select("run_id", F.col("partition").alias("lane"), "rec.data").join(p, "run_id"))
    staged = good.select("run_id", "lane", "data", "access_state",
                         F.pmod(F.col("data"), F.col("keys_per_partition")).alias("slot"),
                         F.explode(F.sequence(F.lit(1), F.col("depth"))).alias("stage"))
    refresh = md5_fraction(F.lit(seed), F.col("stage"), F.col("data")) < F.col("access_state")
    return staged.groupBy("run_id", "stage", "lane", "slot").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(refresh.cast("long")).alias("refreshes"))


def start_quarantine_query(inputs: DataFrame, work: str, available_now: bool = True) -> StreamingQuery:
    """Set malformed values aside with their reason, in ``work/quarantine``."""
    bad = decoded(inputs).where(F.col("rec.reason").isNotNull()).select(
        "run_id", "partition", "offset", F.col("rec.reason").alias("reason"), F.col("value").cast("string").alias("value_text"))
    return start_batches(bad, lambda batch, batch_id: sinks.write_batch(batch, f"{work}/quarantine", batch_id),
                         f"{work}/checkpoints/quarantine", available_now=available_now)


def start_state_query(inputs: DataFrame, params: DataFrame, work: str,
                      available_now: bool = True, forward: bool = False) -> StreamingQuery:
    """Start the state query; each batch's updated keys (or slots, in forward
    mode) go to ``work/state``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(batch, f"{work}/state", batch_id)
    updates = stage_slot_updates(inputs, params) if forward else stage_state_updates(inputs, params)
    return start_batches(updates, write,
                         f"{work}/checkpoints/state", output_mode="update",
                         available_now=available_now)


def read_output(spark: SparkSession, work: str, exactly_once: bool = True) -> DataFrame:
    """Records as a committed-only reader sees them (or every written copy)."""
    if exactly_once:
        return sinks.read_committed(spark, f"{work}/output", f"{work}/commits")
    return spark.read.parquet(f"{work}/output")


def read_state(spark: SparkSession, work: str, params: DataFrame) -> DataFrame:
    """The latest state of every (run, stage, key): rows and state version."""
    updates = spark.read.parquet(f"{work}/state")
    latest = updates.groupBy("run_id", "stage", "key1").agg(
        F.max_by(F.struct("rows", "refreshes"), "batch_id").alias("s"))
    p = params.select("run_id", "key_space")
    return (latest.join(p, "run_id").select(
        "run_id", "stage",
        rekey_times(F.col("key1"), F.col("stage") - 1, F.col("key_space")).alias("key"),
        F.col("s.rows").alias("rows"), (F.col("s.refreshes") + 1).alias("state_version")))


def read_slots(spark: SparkSession, work: str) -> DataFrame:
    """Forward mode: the latest state of every (run, stage, lane, slot)."""
    updates = spark.read.parquet(f"{work}/state")
    latest = updates.groupBy("run_id", "stage", "lane", "slot").agg(
        F.max_by(F.struct("rows", "refreshes"), "batch_id").alias("s"))
    return latest.select("run_id", "stage", "lane", "slot", F.col("s.rows").alias("rows"),
                         (F.col("s.refreshes") + 1).alias("state_version"))


def output_records(out: DataFrame) -> DataFrame:
    """One row per input record from a sink read-back, copies removed."""
    return out.select(*MAP_COLUMNS).dropDuplicates(["run_id", "partition", "offset"])


def raw_duplicates(out: DataFrame) -> DataFrame:
    """Input records the raw sink wrote more than once."""
    return sinks.sink_duplicates(out, ["run_id", "partition", "offset"])



def read_state_store(spark: SparkSession, work: str) -> DataFrame:
    """The state query's keyed state as Spark's state store holds it in the
    checkpoint (latest committed batch): one row per (run, stage, key)."""
    raw = spark.read.format("statestore").load(f"{work}/checkpoints/state")
    return raw.select(F.col("key.*"), F.col("value.*"))
