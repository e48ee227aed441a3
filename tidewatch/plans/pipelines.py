"""The stream job's pipelines, run over a bounded replay of a benchmark run.

Each function takes ``(spark, folder)`` and returns what the job would emit
for every run of the matching mode. Run parameters (parallelism, keys per
partition, depth, window size/slide) come from ``runs`` and are joined to the
records by ``run_id``; the runs table is one small row per run, so the
optimizer broadcasts it while its measured size stays under the broadcast
threshold and falls back to a shuffle join beyond it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.codec import decode_input_rows, floor_div
from tidewatch.functions.hashing import DEFAULT_SEED, md5_u32
from tidewatch.functions.keys import (apply_coefficients, local_key, rekey_coefficients,
                                      rekey_times)
from tidewatch.operators import state as st
from tidewatch.operators import windows as win
from tidewatch.operators.scan import tasks_for, with_prior_max
from tidewatch.sources import tables as tb

MAP_COLUMNS = ["run_id", "partition", "offset", "input_ts", "data", "key"]
WINDOW_COLUMNS = ["run_id", "window_start", "group_key", "input_ts", "data", "key", "n"]


def decoded_input_records(spark: SparkSession, folder: str, *more: str) -> DataFrame:
    """Well-formed input records: run_id, partition, offset, input_ts, data and ``more`` columns of the topic."""
    log = tb.read_table(spark, folder, "input_log").select("run_id", "partition", "offset", "value", *more)
    return (decode_input_rows(log).where(F.col("rec.reason").isNull())
            .select("run_id", "partition", "offset", "rec.input_ts", "rec.data", *more))


def malformed_input_report(spark: SparkSession, folder: str) -> DataFrame:
    """Input-topic records the decoder cannot read, with the first failing check,
    so they can be quarantined instead of failing the job."""
    log = tb.read_table(spark, folder, "input_log")
    return (decode_input_rows(log).where(F.col("rec.reason").isNotNull())
            .select("run_id", "partition", "offset", F.col("rec.reason").alias("reason"),
                    F.col("value").cast("string").alias("value_text")))


def write_malformed_quarantine(spark: SparkSession, folder: str, out: str) -> None:
    """Write the malformed input records to a quarantine table."""
    from tidewatch.sinks.tables import write_report
    write_report(malformed_input_report(spark, folder), out)


def _map_runs(spark: SparkSession, folder: str, shuffle: bool,
              transactional: bool | None = None) -> DataFrame:
    p = tb.run_params(spark, folder).where((F.col("operator") == "map")
                                           & (F.col("shuffle") == F.lit(shuffle)))
    if transactional is not None:
        p = p.where(F.col("transactional") == F.lit(transactional))
    return p


def keyed_map_records(records: DataFrame, params: DataFrame) -> DataFrame:
    """Shuffle-mode map: the key is f applied depth + 1 times to ``data`` (once
    at the source, once per stateful stage). The affine coefficients are
    computed once per run, so each record costs one multiply-add."""
    coeffs = params.select("run_id", "key_space",
                           rekey_coefficients(F.col("depth") + 1, F.col("key_space")).alias("_c"))
    return (records.join(coeffs, "run_id")
            .withColumn("key", apply_coefficients(F.col("data"), F.col("_c"), F.col("key_space")))
            .select(*MAP_COLUMNS))


def keyed_map_job(spark: SparkSession, folder: str) -> DataFrame:
    """The shuffle-mode map job over every map run: one output record per
    well-formed input record, keyed as the d stateful stages leave it."""
    return keyed_map_records(decoded_input_records(spark, folder),
                             _map_runs(spark, folder, shuffle=True))


def forward_map_records(records: DataFrame, params: DataFrame) -> DataFrame:
    """Forward-mode map: the lane is the input partition, the key is local to
    it (``data mod N + N*lane``) and forward stages never change it."""
    p = params.select("run_id", "keys_per_partition")
    return (records.join(p, "run_id")
            .withColumn("key", local_key(F.col("data"), F.col("partition"),
                                         F.col("keys_per_partition")))
            .select(*MAP_COLUMNS))


def forward_map_job(spark: SparkSession, folder: str) -> DataFrame:
    """The forward-mode map job: records stay in their source lane (the input
    partition) and keys are local to the lane, ``data mod N + N*lane``."""
    return forward_map_records(decoded_input_records(spark, folder),
                               _map_runs(spark, folder, shuffle=False))


def exactly_once_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the transactional map runs, as the keyed map computes them."""
    return keyed_map_records(decoded_input_records(spark, folder),
                             _map_runs(spark, folder, shuffle=True, transactional=True))


def window_params(params: DataFrame) -> DataFrame:
    """Per-run window geometry plus the coefficients of f applied depth - 1
    times (the maps before the window), computed once per run."""
    return params.select("run_id", "depth", "key_space", "window_size_ms", "window_slide_ms",
                         rekey_coefficients(F.col("depth") - 1, F.col("key_space"))
                         .alias("_group_coeffs"))


def _window_input(spark: SparkSession, folder: str, shuffle: bool) -> DataFrame:
    params = tb.run_params(spark, folder).where(F.col("shuffle") == F.lit(shuffle))
    return tb.raw_messages(spark, folder).join(window_params(params), "run_id")


def keyed_window_records(msgs: DataFrame, tasks: int | None = None) -> DataFrame:
    """Latest record per run, sliding window and key after depth - 1 maps.

    A row is left out of windows that had already ended when it arrived (some
    earlier arrival of its run carried an event time at or past the window's
    end) — the rows an ascending watermark drops. Exact copies (same run and
    ``seq``) count once. ``tasks`` tasks share the rows.
    """
    if "_group_coeffs" not in msgs.columns:
        msgs = msgs.withColumn("_group_coeffs",
                               rekey_coefficients(F.col("depth") - 1, F.col("key_space")))
    d = msgs.withColumn("group_key", F.when(F.col("depth") <= 1, F.col("key"))
                        .otherwise(apply_coefficients(F.col("key"), F.col("_group_coeffs"),
                                                      F.col("key_space"))))
    return _windows(d, ["run_id", "group_key"], "group_key", tasks).select(*WINDOW_COLUMNS)


def _windows(msgs: DataFrame, by: list[str], group_key: str | None, tasks: int | None) -> DataFrame:
    """Latest record per window, reduced to panes within the blocks of the arrival scan first."""
    d = with_prior_max(msgs, ["run_id"], "seq", "input_ts", "_closed_before", dedupe=True, keep_block=True, tasks=tasks)
    group = [*by, "key_space", "window_slide_ms"]
    panes = win.latest_per_pane(d, [*group, "_scan_block"], "input_ts", F.col("window_size_ms"),
                                F.col("window_slide_ms"), "_closed_before")
    return win.latest_per_window(panes, group, "window_slide_ms", group_key, tasks)


def keyed_window_job(spark: SparkSession, folder: str) -> DataFrame:
    """The window job in shuffle mode for every shuffle run."""
    return keyed_window_records(_window_input(spark, folder, shuffle=True), tasks_for(tb.raw_messages(spark, folder)))


def global_window_records(msgs: DataFrame, tasks: int | None = None) -> DataFrame:
    """Latest record per run and sliding window across all keys (forward
    mode: stages leave the key unchanged). Late rows and copies as in
    :func:`keyed_window_records`."""
    return _windows(msgs, ["run_id"], None, tasks).select(
        "run_id", "window_start", "input_ts", "data", "key", "n")


def global_window_job(spark: SparkSession, folder: str) -> DataFrame:
    """The window job in forward mode: latest record across all keys per run
    and sliding window; forward stages leave the key unchanged."""
    return global_window_records(_window_input(spark, folder, shuffle=False), tasks_for(tb.raw_messages(spark, folder)))


def latest_reduce_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and key, the survivor of the reduce folded over the whole run in
    arrival order, rekeyed exactly as often as the fold does."""
    params = tb.run_params(spark, folder).select("run_id", "key_space")
    messages = tb.raw_messages(spark, folder)
    folded = win.fold_latest_exact(messages, ["run_id", "key"], dedupe=True, tasks=tasks_for(messages))
    return (folded.join(params, "run_id")
            .withColumn("out_key", rekey_times(F.col("key"), F.col("rekeys"), F.col("key_space")))
            .select("run_id", "key", "input_ts", "data", "seq", "n", "rekeys", "out_key"))


def watermark_trace(spark: SparkSession, folder: str) -> DataFrame:
    """The ascending event-time watermark of every source lane after each record."""
    messages = tb.raw_messages(spark, folder)
    d = win.with_ascending_watermark(messages, ["run_id", "lane"], dedupe=True, tasks=tasks_for(messages))
    return d.select("run_id", "seq", "lane", "input_ts", "watermark", "previous_watermark",
                    "behind")


def late_row_records(msgs: DataFrame, tasks: int | None = None) -> DataFrame:
    d = with_prior_max(msgs, ["run_id"], "seq", "input_ts", "_closed_before", dedupe=True, tasks=tasks)
    return win.explode_closed_windows(d, "input_ts", F.col("window_size_ms"),
                                      F.col("window_slide_ms"), "_closed_before")


#: Metrics observed on :func:`late_row_drops` results (filled once the result is computed).
LATE_ROW_OBSERVATION = "late_row_drops"


def late_row_drops(spark: SparkSession, folder: str,
                   observation: Observation | None = None) -> DataFrame:
    """Every (record, window) pair lost because the window had closed before
    the record arrived. The number of dropped pairs and records is observed
    as a metric while the result is computed (pass an ``Observation`` to read
    it); :func:`late_row_metrics` gives the same per run."""
    params = tb.run_params(spark, folder).select("run_id", "window_size_ms", "window_slide_ms")
    messages = tb.raw_messages(spark, folder)
    d = late_row_records(messages.join(params, "run_id"), tasks_for(messages))
    out = d.select("run_id", "seq", "window_start", "input_ts", "data")
    return out.observe(observation or Observation(LATE_ROW_OBSERVATION),
                       F.count(F.lit(1)).alias("dropped_pairs"),
                       F.max("window_start").alias("latest_dropped_window"))


def late_row_metrics(drops: DataFrame) -> DataFrame:
    """Dropped (record, window) pairs and distinct dropped records per run."""
    return drops.groupBy("run_id").agg(F.count(F.lit(1)).alias("dropped_pairs"),
                                       F.countDistinct("seq").alias("dropped_rows"))


def key_state_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed state of the first stateful stage after a whole run: rows,
    state version and bytes per key, for every shuffle run."""
    params = tb.run_params(spark, folder).where(F.col("shuffle")).select(
        "run_id", "access_state", "state_size_bytes", "keys_per_partition")
    d = tb.messages(spark, folder).join(params, "run_id")
    summary = st.keyed_state_summary(d, ["run_id", "key"])
    return (summary.join(params, "run_id")
            .select("run_id", "key", "rows", "state_version",
                    st.state_bytes(F.col("state_size_bytes"),
                                   F.col("keys_per_partition")).alias("state_bytes")))


def replay_stable_columns(spark: SparkSession, folder: str,
                          seed: int = DEFAULT_SEED) -> DataFrame:
    """The values a stage draws from replayable services, per record: a seeded
    random integer, the clock (the record's creation time) and a user function
    of the clock (whole seconds)."""
    m = tb.messages(spark, folder)
    return m.select("run_id", "seq",
                    md5_u32(F.lit(seed), F.col("run_id"), F.col("seq")).alias("random_value"),
                    F.col("input_ts").alias("clock_ms"),
                    floor_div(F.col("input_ts"), 1000).alias("udf_value"))


def key_skew_report(spark: SparkSession, folder: str) -> DataFrame:
    """How unevenly each run's records spread over keys and lanes."""
    counts = (tb.messages(spark, folder).groupBy("run_id", "key", "lane").agg(F.count(F.lit(1)).alias("cnt"))
              .repartition("run_id", "key"))
    per_key = counts.groupBy("run_id", "key").agg(F.sum("cnt").alias("cnt"))
    keys = per_key.groupBy("run_id").agg(
        F.sum("cnt").alias("rows"), F.count(F.lit(1)).alias("distinct_keys"),
        F.max(F.struct(F.col("cnt"), (-F.col("key")).alias("neg_key"))).alias("_hot"))
    lanes = (counts.groupBy("run_id", "lane").agg(F.sum("cnt").alias("cnt"))
              .groupBy("run_id").agg(F.max("cnt").alias("max_lane_rows"),
                                     F.min("cnt").alias("min_lane_rows")))
    return keys.join(lanes, "run_id").select(
        "run_id", "rows", "distinct_keys", (-F.col("_hot.neg_key")).alias("hot_key"),
        F.col("_hot.cnt").alias("hot_rows"), (F.col("_hot.cnt") / F.col("rows")).alias("hot_share"),
        "max_lane_rows", "min_lane_rows")


def slot_state_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Forward-mode state after a whole run of the first stateful stage: per
    run, lane and slot (``key mod N``), the rows that touched the slot and its
    state version (every slot starts filled at version 1)."""
    params = tb.run_params(spark, folder).where(~F.col("shuffle")).select(
        "run_id", "access_state", "keys_per_partition", "state_size_bytes")
    d = tb.messages(spark, folder).join(params, "run_id")
    summary = st.slot_state_summary(d)
    return (summary.join(params, "run_id")
            .select("run_id", "lane", "slot", "rows", "state_version",
                    st.state_bytes(F.col("state_size_bytes"),
                                   F.col("keys_per_partition")).alias("state_bytes")))
