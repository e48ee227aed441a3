"""Throughput analytics from end-offset polls or raw topic records.

The benchmark's throughput tool polls every partition's end offset a few
times a second; a partition's rate is its offset growth divided by the
*measured* time between polls. Rates are computed per (run, topic, partition)
series — bounded by the run's duration — with ``lag``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.codec import align_down, epoch_millis

#: Partition columns of the throughput table.
TABLE_PARTITIONS = 4


def partition_rates(polls: DataFrame) -> DataFrame:
    """Per poll after a partition's first: ``rate`` = end-offset growth per
    second since the previous poll of that partition. Polls at the same time
    as their predecessor give no rate."""
    w = Window.partitionBy("run_id", "topic", "partition").orderBy("ts")
    d = (polls.withColumn("_pts", F.lag("ts").over(w))
              .withColumn("_ph", F.lag("high").over(w)))
    rate = (F.col("high") - F.col("_ph")) / ((F.col("ts") - F.col("_pts")) / F.lit(1000))
    return (d.where(F.col("_pts").isNotNull() & (F.col("ts") != F.col("_pts")))
             .select("run_id", "topic", "partition", "ts", rate.alias("rate")))


def throughput_table(rates: DataFrame, width: int = TABLE_PARTITIONS) -> DataFrame:
    """Per run, topic and poll time: the untruncated total, the truncated
    total and each partition's truncated rate.

    The total adds the partition rates in partition order, as the throughput
    tool does, so its truncation never depends on how Spark combined partial
    sums (a poll holds at most one rate per partition of the topic).
    """
    ordered = F.array_sort(F.collect_list(F.struct("partition", "rate")))
    aggs = [F.aggregate(ordered, F.lit(0.0), lambda acc, x: acc + x["rate"]).alias("total_raw")]
    aggs += [F.max(F.when(F.col("partition") == q, F.col("rate").cast("long"))).alias(f"rate_{q}")
             for q in range(width)]
    agg = rates.groupBy("run_id", "topic", "ts").agg(*aggs)
    return agg.select("run_id", "topic", "ts", F.col("total_raw").cast("long").alias("total"),
                      "total_raw", *[f"rate_{q}" for q in range(width)])


def truncated_mean(value: Column) -> Column:
    """Aggregate: integer part of the mean of positive numbers, whatever order they are added in.

    Numbers are added as decimals with nine places. A whole mean stays whole although its
    parts were rounded, because one unit of the last place is added to each.
    """
    parts = F.sum(value.cast("decimal(28,9)") + F.lit(Decimal("0.000000001")))
    return F.call_function("div", parts, F.count(value).cast("decimal(20,0)"))


def mean_active_throughput(table: DataFrame, series: DataFrame) -> DataFrame:
    """Truncated mean of the strictly positive total rates per (run, topic) of
    ``series``; null when no rate was positive."""
    pos = (table.where(F.col("total_raw") > 0).groupBy("run_id", "topic")
           .agg(F.count(F.lit(1)).alias("positive_polls"), truncated_mean(F.col("total_raw")).alias("_mean")))
    return (series.join(pos, ["run_id", "topic"], "left")
            .select("run_id", "topic",
                    F.coalesce(F.col("positive_polls"), F.lit(0)).alias("positive_polls"),
                    F.col("_mean").alias("mean_rate")))


def tick_throughput(records: DataFrame, tick_ms: int = 1000) -> DataFrame:
    """Records appended per partition and tick of append time, on a dense tick
    grid (idle ticks are 0 — an outage is the signal), with the end offset
    reached by the end of each tick."""
    d = records.withColumn("tick_start", align_down(epoch_millis(F.col("timestamp")), tick_ms))
    per_tick = d.groupBy("run_id", "topic", "partition", "tick_start").agg(
        F.count(F.lit(1)).alias("_records"), F.max("offset").alias("_max_offset"))
    span = d.groupBy("run_id", "topic").agg(F.min("tick_start").alias("_lo"),
                                            F.max("tick_start").alias("_hi"))
    ticks = span.select("run_id", "topic", F.explode(
        F.sequence(F.col("_lo"), F.col("_hi"), F.lit(tick_ms).cast("long"))).alias("tick_start"))
    parts = per_tick.select("run_id", "topic", "partition").distinct()
    grid = ticks.join(parts, ["run_id", "topic"])
    upto = (Window.partitionBy("run_id", "topic", "partition").orderBy("tick_start")
            .rowsBetween(Window.unboundedPreceding, 0))
    return (grid.join(per_tick, ["run_id", "topic", "partition", "tick_start"], "left")
            .select("run_id", "topic", "partition", "tick_start",
                    F.coalesce(F.col("_records"), F.lit(0)).alias("records"),
                    F.coalesce(F.max("_max_offset").over(upto) + 1, F.lit(0)).alias("end_offset")))


def topic_lag(polls: DataFrame, input_topic: str, output_topic: str) -> DataFrame:
    """Per run and output-topic poll time: summed latest end offsets of both
    topics at or before that time, and their difference.

    Each partition contributes the growth since its previous poll, so a
    running sum over time equals the sum of every partition's latest offset —
    an as-of join without pairing polls.
    """
    w = Window.partitionBy("run_id", "topic", "partition").orderBy("ts")
    deltas = polls.where(F.col("topic").isin(input_topic, output_topic)).withColumn(
        "_delta", F.col("high") - F.coalesce(F.lag("high").over(w), F.lit(0)))
    events = deltas.select(
        "run_id", "ts",
        F.when(F.col("topic") == input_topic, F.col("_delta")).otherwise(0).alias("_in"),
        F.when(F.col("topic") == output_topic, F.col("_delta")).otherwise(0).alias("_out"),
        F.lit(False).alias("_query"))
    queries = (polls.where(F.col("topic") == output_topic).select("run_id", "ts").distinct()
               .select("run_id", "ts", F.lit(0).cast("long").alias("_in"),
                       F.lit(0).cast("long").alias("_out"), F.lit(True).alias("_query")))
    upto = Window.partitionBy("run_id").orderBy("ts").rangeBetween(Window.unboundedPreceding, 0)
    d = (events.unionByName(queries)
         .withColumn("input_end", F.sum("_in").over(upto))
         .withColumn("output_end", F.sum("_out").over(upto)))
    return d.where(F.col("_query")).select(
        "run_id", "ts", F.col("input_end").cast("long").alias("input_end"),
        F.col("output_end").cast("long").alias("output_end"),
        (F.col("input_end") - F.col("output_end")).cast("long").alias("lag"))


def recovery_time(totals: DataFrame, kills: DataFrame, baseline_ms: int = 10_000,
                  horizon_ms: int = 60_000, fraction: float = 0.9) -> DataFrame:
    """Time from the first kill until throughput, having dipped below
    ``fraction`` of its pre-kill mean, first regains it.

    ``totals`` holds (run_id, ts, total_raw); ``kills`` (run_id, kill_ts). The
    result is 0 when throughput never dips and null when it never recovers
    within the horizon (or no baseline exists).
    """
    # one run's polls span its duration only, so a per-run window is small
    w = Window.partitionBy("run_id")
    in_base = (F.col("ts") >= F.col("kill_ts") - baseline_ms) & (F.col("ts") < F.col("kill_ts"))
    horizon = (F.col("ts") > F.col("kill_ts")) & (F.col("ts") <= F.col("kill_ts") + horizon_ms)
    thr = F.col("baseline_rate") * F.lit(fraction)
    t = (totals.join(kills, "run_id")
         .withColumn("baseline_rate", F.avg(F.when(in_base, F.col("total_raw"))).over(w))
         .withColumn("_dip", F.min(F.when(horizon & (F.col("total_raw") < thr), F.col("ts"))).over(w)))
    rec = F.when(horizon & (F.col("ts") > F.col("_dip")) & (F.col("total_raw") >= thr), F.col("ts"))
    per_run = t.groupBy("run_id").agg(F.first("baseline_rate").alias("baseline_rate"),
                                      F.first("_dip").alias("_dip"), F.min(rec).alias("_rec"))
    out = kills.join(per_run, "run_id", "left")
    recovery = (F.when(F.col("baseline_rate").isNull(), F.lit(None))
                .when(F.col("_dip").isNull(), F.lit(0))
                .otherwise(F.col("_rec") - F.col("kill_ts")))
    return out.select("run_id", "kill_ts", "baseline_rate", recovery.cast("long").alias("recovery_ms"))
