"""Checks of the synthetic source against its configuration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lane_rates(trials: DataFrame, log: DataFrame) -> DataFrame:
    """Offered load of every source lane, against its share of the configured rate.

    Lanes that emitted nothing are listed too, and so are lanes or trials that only the log knows.
    Repeated log rows (same trial and id) count once. Rates are null where they can't be told.
    """
    emitted = (log.dropDuplicates(["trial_id", "data"]).groupBy("trial_id", "lane")
               .agg(F.count(F.lit(1)).alias("records"), F.min("input_ts").alias("first_ts"), F.max("input_ts").alias("last_ts")))
    lanes = (trials.where(F.col("parallelism") > 0)
             .select("trial_id", F.explode(F.sequence(F.lit(0), F.col("parallelism") - 1)).alias("lane")))
    seconds = (F.col("stopped_at") - F.col("started_at")) / 1000
    limits = trials.select("trial_id", F.when(seconds > 0, seconds).alias("seconds"), F.when(
        (F.col("target_throughput") >= 0) & (F.col("parallelism") >= 1), F.expr("target_throughput div parallelism")).alias("configured_rate"))
    records = F.coalesce("records", F.lit(0))
    found = (lanes.join(emitted, ["trial_id", "lane"], "full_outer").join(limits, "trial_id", "left")
             .withColumn("records", records).withColumn("offered_rate", F.col("records") / F.col("seconds")))
    ratio = F.when(F.col("configured_rate") > 0, F.col("offered_rate") / F.col("configured_rate"))
    return found.select("trial_id", "lane", "records", "first_ts", "last_ts", "offered_rate", "configured_rate", ratio.alias("ratio"))
