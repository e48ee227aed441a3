"""Reports from small stored summaries that merge, so that new records never mean reading old ones again."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.functions.codec import align_down, epoch_millis, floor_div
from tidewatch.operators import latency as lt
from tidewatch.plans.pipelines import decoded_input_records
from tidewatch.session import new_work_dir
from tidewatch.sources import tables as tb

#: Size of a latency sketch: ranks are off by about 0.1 % of the rows.
LATENCY_K = 4096
#: Seconds of the recovery curve, from the first kill.
CURVE = (-30, 89)

#: Base-2 logarithm of the ids that an id sketch keeps. Up to so many it is exact, beyond that counts are off by 0.2 % of all ids.
ID_ENTRIES = 18
#: Length of a tick of the delivery backlog.
TICK_MS = 10_000


def add_attempts(spark: SparkSession, folder: str, store: str) -> None:
    """Summarise the latencies of runs that ``store`` doesn't have yet, per second from their first kill.

    Only records of these runs are read: their smallest and greatest ids are pushed into the scan.
    """
    kills = tb.first_kills(spark, folder).select("run_id", "kill_ts")
    try:
        kills = kills.join(spark.read.parquet(store).select("run_id").distinct(), "run_id", "left_anti")
    except AnalysisException:
        pass  # the first runs make the store
    low, high = kills.agg(F.min("run_id"), F.max("run_id")).first()
    log = tb.read_table(spark, folder, "output_log").where(F.col("run_id").between(low, high))
    second = floor_div(F.col("output_ts") - F.col("kill_ts"), 1000)
    (lt.parsed_output(log).join(kills, "run_id").groupBy("run_id", second.alias("second"))
     .agg(F.count(F.lit(1)).alias("rows"), F.kll_sketch_agg_bigint(F.col("output_ts") - F.col("input_ts"), LATENCY_K).alias("latencies"))
     .write.mode("append").parquet(store))


def read_recovery_curve(spark: SparkSession, folder: str, store: str) -> DataFrame:
    """Output rate and latency around the first kill, over the stored attempts of each configuration."""
    runs = tb.runs(spark, folder).select("run_id", "config")
    stored = spark.read.parquet(store).join(runs, "run_id")
    attempts = stored.groupBy("config").agg(F.countDistinct("run_id").alias("attempts"))
    merged = (stored.where(F.col("second").between(*CURVE)).groupBy("config", "second")
              .agg(F.sum("rows").alias("rows"), F.kll_merge_agg_bigint("latencies", LATENCY_K).alias("latencies")))
    seconds = attempts.withColumn("second", F.explode(F.sequence(*(F.lit(s).cast("long") for s in CURVE))))
    rows = F.coalesce("rows", F.lit(0))
    return seconds.join(merged, ["config", "second"], "left").select(
        "config", "second", "attempts", rows.alias("rows"), (rows / F.col("attempts")).alias("mean_rate"),
        *[F.kll_sketch_get_quantile_bigint("latencies", F.lit(q)).alias(name) for name, q in (("p50", 0.5), ("p99", 0.99))])


def recovery_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Each configuration's output rate and latency in every second around the first kill."""
    store = f"{new_work_dir(spark, 'recovery-curve')}/latencies"
    add_attempts(spark, folder, store)
    return read_recovery_curve(spark, folder, store)


def id_summaries(records: DataFrame, topic: str, time) -> DataFrame:
    """Rows and a sketch of the ids that a topic got in each tick; ``mark`` is the tick's end."""
    return (records.groupBy("run_id", (align_down(time, TICK_MS) + TICK_MS).alias("mark"))
            .agg(F.count(F.lit(1)).alias("rows"), F.theta_sketch_agg("data", ID_ENTRIES).alias("ids"))
            .select("run_id", F.lit(topic).alias("topic"), "mark", "rows", "ids"))


def backlog(summaries: DataFrame) -> DataFrame:
    """At each mark, how many ids entered but haven't come out, and the other way round, by merging the summaries before it."""
    def of(topic: str, column: str):
        return F.when(F.col("topic") == topic, F.col(column))

    so_far = Window.partitionBy("run_id").orderBy("mark").rowsBetween(Window.unboundedPreceding, 0)
    ticks = summaries.groupBy("run_id", "mark").agg(
        *[F.coalesce(F.sum(of(t, "rows")), F.lit(0)).alias(f"{t}_rows") for t in ("input", "output")],
        *[F.theta_union_agg(of(t, "ids"), ID_ENTRIES).alias(f"{t}_ids") for t in ("input", "output")])
    merged = ticks.select("run_id", "mark", *[F.sum(f"{t}_rows").over(so_far).alias(f"{t}_rows") for t in ("input", "output")],
                          *[F.theta_union_agg(f"{t}_ids", ID_ENTRIES).over(so_far).alias(f"{t}_ids") for t in ("input", "output")])
    return merged.select("run_id", "mark", "input_rows", "output_rows", F.theta_sketch_estimate("input_ids").alias("input_ids"),
                         F.theta_sketch_estimate(F.theta_difference("input_ids", "output_ids")).alias("outstanding"),
                         F.theta_sketch_estimate(F.theta_difference("output_ids", "input_ids")).alias("unexpected"))


def delivery_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Every ten seconds of a map run, the records that its output still owes."""
    store = f"{new_work_dir(spark, 'delivery-backlog')}/ids"
    inputs = decoded_input_records(spark, folder, "timestamp")
    outputs = lt.parsed_output(tb.read_table(spark, folder, "output_log"))
    runs = tb.runs(spark, folder).where(F.col("operator") == "map").select("run_id")
    runs = runs.join(tb.read_table(spark, folder, "input_log").select("run_id").distinct(), "run_id", "left_semi")
    (id_summaries(inputs, "input", epoch_millis(F.col("timestamp"))).unionByName(id_summaries(outputs, "output", F.col("output_ts")))
     .join(runs, "run_id", "left_semi").write.parquet(store))
    return backlog(spark.read.parquet(store))
