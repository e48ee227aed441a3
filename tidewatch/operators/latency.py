"""Latency analytics over the output topic.

End-to-end latency of a record is the broker's append time minus the
record's creation time. For transactional output the relevant time is when a
reader first *sees* the record: the first poll tick after its batch commits.
The sampling operators reproduce the benchmark's latency tool (one sample per
tick, or every (skip+1)-th committed record) so its figures can be recomputed
from a topic log; the summaries work on every record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.codec import align_down, align_up, epoch_millis, parse_output_rows
from tidewatch.operators.percentiles import exact_percentiles
from tidewatch.operators.scan import with_row_index

#: Poll period of the latency tool in milliseconds (about three polls a second).
POLL_TICK_MS = 333
#: A tick's sample must arrive within this many milliseconds of the tick.
MAX_SAMPLE_WAIT_MS = 50
#: Partition columns of the latency tables.
TABLE_PARTITIONS = 4

LATENCY_COLUMNS = ["run_id", "partition", "offset", "data", "input_ts", "output_ts",
                   "visible_ts", "latency"]


def split_output(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(parsed, unparseable) rows of an output-topic DataFrame.

    Parsed rows carry ``input_ts``, ``data``, ``key`` and ``output_ts`` (append
    time in epoch ms); unparseable rows are returned unchanged for quarantine.
    """
    d = parse_output_rows(log, "value", "_rec")
    parsed = (d.where(F.col("_rec").isNotNull())
               .withColumn("input_ts", F.col("_rec.input_ts"))
               .withColumn("data", F.col("_rec.data"))
               .withColumn("key", F.col("_rec.key"))
               .withColumn("output_ts", epoch_millis(F.col("timestamp")))
               .drop("_rec", "value"))
    bad = d.where(F.col("_rec").isNull()).drop("_rec")
    return parsed, bad


def parsed_output(log: DataFrame) -> DataFrame:
    return split_output(log)[0]


def append_latency(parsed: DataFrame) -> DataFrame:
    """Latency of every parsed output row; visible time is reported as 0."""
    return (parsed.withColumn("visible_ts", F.lit(0).cast("long"))
                  .withColumn("latency", F.col("output_ts") - F.col("input_ts"))
                  .select(*LATENCY_COLUMNS))


def commit_times(commits: DataFrame) -> DataFrame:
    """Per run and batch: the earliest recorded commit time and how often it was recorded."""
    return commits.groupBy("run_id", "batch_id").agg(
        F.min("commit_ts").alias("commit_ts"), F.count(F.lit(1)).alias("commits"))


def visible_latency(parsed: DataFrame, commits: DataFrame,
                    tick_ms: int = POLL_TICK_MS) -> DataFrame:
    """Committed rows only: ``visible_ts`` is the first poll tick at or after the
    batch's commit, and latency is measured to it."""
    c = commit_times(commits).select("run_id", "batch_id", "commit_ts")
    return (parsed.where(F.col("batch_id").isNotNull()).join(c, ["run_id", "batch_id"])
            .withColumn("visible_ts", align_up(F.col("commit_ts"), tick_ms))
            .withColumn("latency", F.col("visible_ts") - F.col("input_ts"))
            .select(*LATENCY_COLUMNS))


def sample_by_tick(lat: DataFrame, tick_ms: int = POLL_TICK_MS,
                   max_wait_ms: int = MAX_SAMPLE_WAIT_MS) -> DataFrame:
    """Per run, partition and tick, the first record (smallest offset) appended
    within ``max_wait_ms`` after the tick."""
    if max_wait_ms > tick_ms:
        raise ValueError("a sample may not wait longer than one tick")
    d = (lat.withColumn("_tick", align_down(F.col("output_ts"), tick_ms))
            .where(F.col("output_ts") - F.col("_tick") < max_wait_ms))
    first = d.groupBy("run_id", "partition", "_tick").agg(
        F.min(F.struct("offset", "data", "input_ts", "output_ts", "visible_ts", "latency")).alias("s"))
    return first.select("run_id", "partition", "s.*")


def sample_by_stride(lat: DataFrame, skip: str) -> DataFrame:
    """Every (skip+1)-th row per run and partition in offset order, i.e. the
    rows at 0-based index i with ``i mod (skip + 1) == skip``."""
    d = with_row_index(lat, ["run_id", "partition"], "offset", "_i")
    return d.where(F.pmod(F.col("_i"), F.col(skip) + 1) == F.col(skip)).drop("_i", skip)


def latency_table(samples: DataFrame, partitions: DataFrame,
                  width: int = TABLE_PARTITIONS) -> DataFrame:
    """Align per-partition samples by position, as the latency tool prints them.

    ``partitions`` holds (run_id, p): the run's partition count. Each
    partition's samples are ordered by (input_ts, offset) and numbered from 1;
    positions are kept only up to the shortest of partitions 0..p-1. Sampling
    bounds the rows per partition (ticks or strides), so the numbering window
    stays small.
    """
    pos = Window.partitionBy("run_id", "partition").orderBy("input_ts", "offset")
    s = samples.withColumn("position", F.row_number().over(pos).cast("long"))
    p = partitions.select("run_id", "p")
    counts = (s.groupBy("run_id", "partition").agg(F.count(F.lit(1)).alias("c"))
               .join(p, "run_id").where(F.col("partition") < F.col("p"))
               .groupBy("run_id").agg(F.count(F.lit(1)).alias("covered"), F.min("c").alias("shortest")))
    keep = (counts.join(p, "run_id")
                  .select("run_id", F.when(F.col("covered") == F.col("p"), F.col("shortest"))
                          .otherwise(0).alias("_keep")))
    kept = s.join(keep, "run_id").where(F.col("position") <= F.col("_keep"))
    aggs = []
    for q in range(width):
        hit = F.col("partition") == q
        aggs += [F.max(F.when(hit, F.col(c))).alias(f"{name}_{q}")
                 for c, name in (("input_ts", "input"), ("output_ts", "output"),
                                 ("visible_ts", "visible"), ("latency", "latency"))]
    return kept.groupBy("run_id", "position").agg(*aggs)


def latency_table_columns(width: int = TABLE_PARTITIONS) -> list[str]:
    cols = ["run_id", "position"]
    for q in range(width):
        cols += [f"input_{q}", f"output_{q}", f"visible_{q}", f"latency_{q}"]
    return cols


def latency_summary(lat: DataFrame, by: Sequence[str], bucket_ms: int | None,
                    bucket_col: str = "bucket_start") -> DataFrame:
    """Rows, truncated mean, and interpolated median and p99 (truncated) per
    group and time bucket of ``output_ts``."""
    by = list(by)
    d = lat
    if bucket_ms:
        d = d.withColumn(bucket_col, align_down(F.col("output_ts"), bucket_ms))
        by = by + [bucket_col]
    s = exact_percentiles(d, by, "latency", {"latency_median": 0.5, "latency_p99": 0.99},
                          sum_col="_sum")
    mean = F.expr("_sum div rows")  # integer division truncates toward zero
    return s.select(*by, "rows", mean.alias("latency_mean"), "latency_median", "latency_p99")


def approx_latency_percentiles(lat: DataFrame, bucket_ms: int = 10_000,
                               accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 per run and bucket for inputs too large to sort.
    ``accuracy`` bounds the rank error to about rows/accuracy."""
    d = lat.withColumn("bucket_start", align_down(F.col("output_ts"), bucket_ms))
    agg = d.groupBy("run_id", "bucket_start").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("latency", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return agg.select("run_id", "bucket_start", "rows", F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def steady_state(series: DataFrame, by: Sequence[str], order: Sequence[str], value: str,
                 head: int = 8, tail: int = 9, out: str = "steady_mean") -> DataFrame:
    """Drop the first ``head`` and last ``tail`` rows of each series by position
    and take the truncated mean of the rest (null when nothing remains).

    A series is one run's polls or samples — bounded by the run's duration —
    so the ordering window is small.
    """
    by = list(by)
    w = Window.partitionBy(*by).orderBy(*order)
    d = (series.withColumn("_pos", F.row_number().over(w))
               .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*by))))
    keep = (F.col("_pos") > head) & (F.col("_pos") <= F.col("_n") - tail)
    agg = d.groupBy(*by).agg(F.sum(F.when(keep, 1).otherwise(0)).cast("long").alias("rows_used"),
                             F.sum(F.when(keep, F.col(value))).alias("_sum"))
    mean = F.expr("_sum div rows_used")  # integer division truncates toward zero
    return agg.select(*by, "rows_used",
                      F.when(F.col("rows_used") > 0, mean).cast("long").alias(out))


def split_at_source(rows: DataFrame, source_ts) -> DataFrame:
    """Latency columns of output rows whose record was appended to the input topic at ``source_ts``."""
    return rows.select("run_id", "partition", "offset", "data", "input_ts", source_ts.alias("source_ts"), "output_ts",
                       (source_ts - F.col("input_ts")).alias("producer_ms"), (F.col("output_ts") - source_ts).alias("transit_ms"))


def transit_latency(outputs: DataFrame, inputs: DataFrame) -> DataFrame:
    """Latency of each parsed output row, split where its record entered the input topic.

    Of several input rows with the same id, the first to be appended is the source. Output rows without a
    source are kept with nulls.
    """
    sources = inputs.groupBy("run_id", "data").agg(F.min("timestamp").alias("_appended"))
    return split_at_source(outputs.join(sources, ["run_id", "data"], "left"), epoch_millis(F.col("_appended")))
