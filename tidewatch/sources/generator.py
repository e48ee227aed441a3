"""The job's parallel sequence source and the producers that fill the input topic.

Lane ``l`` of ``p`` emits ``data = counter*p + l``, so ids are unique and a
record's lane is ``data mod p``. In shuffle mode the source rekeys the record
with f; in forward mode the key is local to the lane. Creation time is the
current time, or a supplied clock column so that replays are reproducible.
Ids are 64-bit and derived from Spark's own row ids (batch) or the rate
source's offsets (streaming), which are checkpointed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.codec import encode_input
from tidewatch.functions.keys import local_key, rekey


def _keyed(df: DataFrame, p: int, n: int, shuffle: bool) -> DataFrame:
    lane = F.pmod(F.col("data"), F.lit(p)).cast("int")
    key = rekey(F.col("data"), p * n) if shuffle else local_key(F.col("data"), lane, n)
    return df.withColumn("lane", lane).withColumn("key", key)


def generate_messages(spark: SparkSession, p: int, n: int, shuffle: bool, rows: int,
                      start_ms: int = 0, step_ms: int = 1, clock: Column | None = None) -> DataFrame:
    """A bounded replay of the sequence source: ``rows`` records over ``p`` lanes.

    ``input_ts`` is ``start_ms + data * step_ms`` unless ``clock`` is given.
    """
    d = spark.range(0, rows, numPartitions=max(p, 1)).select(F.col("id").alias("data"))
    ts = clock if clock is not None else F.lit(start_ms) + F.col("data") * F.lit(step_ms)
    d = d.withColumn("input_ts", ts.cast("long")).withColumn("seq", F.col("data"))
    return _keyed(d, p, n, shuffle).select("input_ts", "data", "key", "lane", "seq")


def message_stream(spark: SparkSession, p: int, n: int, shuffle: bool,
                   rows_per_second: int | None = None) -> DataFrame:
    """The sequence source as a stream (Spark's rate source). ``None`` means as
    fast as the source allows; the rate is shared evenly by the lanes."""
    reader = spark.readStream.format("rate").option("numPartitions", max(p, 1))
    reader = reader.option("rowsPerSecond", rows_per_second or 1_000_000)
    d = reader.load().select(F.col("value").alias("data"),
                             F.unix_millis(F.col("timestamp")).alias("input_ts"))
    return _keyed(d.withColumn("seq", F.col("data")), p, n, shuffle)


def write_load(spark: SparkSession, rate: int, seconds: int, producers: int,
               partitions: int, start_ms: int = 0) -> DataFrame:
    """Input-topic rows as the producers write them: each producer writes
    ``(rate div producers) * seconds`` records at an even pace, and the value
    is ``"<input_ts> <data>"``. Each producer is one Spark partition."""
    per = (rate // producers) * seconds
    d = spark.range(0, per * producers, numPartitions=producers).select(
        F.col("id").alias("data"), F.floor(F.col("id") / F.lit(per)).cast("int").alias("producer"))
    pace = F.lit(start_ms) + F.floor((F.col("data") % per) * 1000 / F.lit(max(rate // producers, 1)))
    d = d.withColumn("input_ts", pace.cast("long"))
    return d.select(F.pmod(F.col("data"), F.lit(partitions)).cast("int").alias("partition"),
                    "producer", encode_input(F.col("input_ts"), F.col("data")).alias("value"),
                    "input_ts", "data")
