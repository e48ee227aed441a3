"""Transit latency over live topics: each output record joined to its input record as both arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewatch.functions.codec import decode_input_rows, epoch_millis
from tidewatch.operators import latency as lt

_OUTPUT = ["run_id", "partition", "offset", "data", "input_ts", "output_ts"]


def start_transit_latency(output_topic: DataFrame, input_topic: DataFrame, work: str, max_transit: str = "10 minutes",
                          delay: str = "10 minutes", available_now: bool = True) -> StreamingQuery:
    """Match output records to input records appended up to ``max_transit`` before or after them.

    Both topics may be ``delay`` behind the newest record seen. Beyond these times Spark drops a record from the join's state,
    and an output record that found no source is emitted without one.
    """
    outputs = (lt.parsed_output(output_topic).withWatermark("timestamp", delay)
               .select(*_OUTPUT, F.col("timestamp").alias("output_time")))
    inputs = (decode_input_rows(input_topic.select("run_id", "value", "timestamp")).where("rec.reason is null")
              .withWatermark("timestamp", delay)
              .select(F.col("run_id").alias("source_run"), F.col("rec.data").alias("source_data"), F.col("timestamp").alias("source_time")))
    apart = F.expr(f"INTERVAL {max_transit}")
    same = ((F.col("run_id") == F.col("source_run")) & (F.col("data") == F.col("source_data"))
            & (F.col("source_time") >= F.col("output_time") - apart) & (F.col("source_time") <= F.col("output_time") + apart))
    matched = outputs.join(inputs, same, "left_outer").select(*_OUTPUT, "source_time")
    w = (matched.writeStream.format("parquet").option("path", f"{work}/matches").outputMode("append")
         .option("checkpointLocation", f"{work}/checkpoints/transit"))
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 second")).start()


def read_transit_latency(spark: SparkSession, work: str) -> DataFrame:
    """The latencies so far, one row for each output record, with the first of its sources.

    Output records that still wait for a source in the join's state are reported without one.
    """
    waiting = (spark.read.format("statestore").option("joinSide", "left").load(f"{work}/checkpoints/transit")
               .select("value.*").select(*_OUTPUT, F.lit(None).cast("timestamp").alias("source_time")))
    rows = spark.read.parquet(f"{work}/matches").unionByName(waiting)
    return lt.split_at_source(rows.groupBy(*_OUTPUT).agg(F.min("source_time").alias("_appended")), epoch_millis(F.col("_appended")))
