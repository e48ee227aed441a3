"""Keyed and slot state of the stateful map stages, and key routing.

A stage creates a key's state on first sight and replaces it with probability
``refresh_prob``. State never changes the output row; we expose it as
``state_version`` = 1 + refreshes so far. Draws come from a hash of
``seed:stage:data`` so that a replayed record makes the same choice.

Batch forms are aggregations/scans; the streaming form is in
:mod:`tidewatch.streaming.map_job`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.hashing import DEFAULT_SEED, md5_fraction
from tidewatch.operators.scan import DEFAULT_BLOCK, with_running_sum


def refreshes(data: Column, refresh_prob: Column, seed: int = DEFAULT_SEED,
              stage: int = 1) -> Column:
    """True when the stage replaces the key's state while handling ``data``."""
    return md5_fraction(F.lit(seed), F.lit(stage), data) < refresh_prob


def state_bytes(state_size_bytes: Column, keys_per_partition: Column) -> Column:
    """Bytes each key holds: the configured state size spread over N keys."""
    return F.when(keys_per_partition > 0,
                  F.floor(state_size_bytes / keys_per_partition).cast("long"))


def route(df: DataFrame, shuffle: bool, partitions: int, key: str = "key") -> DataFrame:
    """Hash-partition by key (shuffle mode) or keep rows where they are (forward)."""
    return df.repartition(partitions, key) if shuffle else df


def keyed_state_map(df: DataFrame, by: Sequence[str] = ("run_id", "key"), order: str = "seq",
                    refresh_prob: str = "access_state", seed: int = DEFAULT_SEED,
                    stage: int = 1, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Per row, the key's ``state_version`` after the row is handled.

    A hot key's rows are scanned in blocks of ``block`` arrivals, so one key
    holding a large share of a run never lands in a single task."""
    d = df.withColumn("_refresh", refreshes(F.col("data"), F.col(refresh_prob), seed, stage)
                      .cast("long"))
    return (with_running_sum(d, by, order, "_refresh", "_refreshed", block=block)
            .withColumn("state_version", F.col("_refreshed") + 1)
            .drop("_refresh", "_refreshed"))


def keyed_state_summary(df: DataFrame, by: Sequence[str] = ("run_id", "key"),
                        refresh_prob: str = "access_state", seed: int = DEFAULT_SEED,
                        stage: int = 1) -> DataFrame:
    """Per key, the state after all rows: rows seen and ``state_version``."""
    refresh = refreshes(F.col("data"), F.col(refresh_prob), seed, stage)
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        (F.sum(refresh.cast("long")) + 1).alias("state_version"))


def slot_state_summary(df: DataFrame, slots: str = "keys_per_partition",
                       refresh_prob: str = "access_state", seed: int = DEFAULT_SEED,
                       stage: int = 1) -> DataFrame:
    """Forward-mode state: per (run, lane, slot = key mod N), rows that touched
    the slot and its version (every slot starts filled at version 1)."""
    refresh = refreshes(F.col("data"), F.col(refresh_prob), seed, stage)
    return (df.withColumn("slot", F.pmod(F.col("key"), F.col(slots)))
              .groupBy("run_id", "lane", "slot").agg(
                  F.count(F.lit(1)).alias("rows"),
                  (F.sum(refresh.cast("long")) + 1).alias("state_version")))
