"""Topic sources: the benchmark's Kafka topics, or files with the same columns.

A Kafka-shaped DataFrame has ``value binary, partition int, offset long,
timestamp timestamp`` (plus ``topic`` and ``key``). Captured topics are kept
as Parquet; a folder of such files can be replayed as a stream, each new file
being new data, which is how topic logs are tested without a broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewatch.sources.tables import table_path


def table_stream(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int = 1000) -> DataFrame:
    """Replay one table of ``folder`` as a stream, from its start.

    The table may be a single file or a folder of part files; the pattern in
    the path matches both. ``max_files_per_trigger`` bounds a micro-batch.
    """
    path = table_path(folder, name)
    return (spark.readStream.format("parquet").schema(spark.read.parquet(path).schema)
            .option("maxFilesPerTrigger", max_files_per_trigger).load(f"{path[:-1]}[t]"))


def folder_stream(spark: SparkSession, path: str, schema,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay every Parquet file of ``path`` as a stream, oldest first."""
    reader = spark.readStream.format("parquet").schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def kafka_topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                       max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Read a topic from the earliest offset (needs the Kafka connector on the
    classpath). Progress is saved in the query's checkpoint."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic).option("startingOffsets", "earliest"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load()


def topic_source(spark: SparkSession, location: str, topic: str | None = None,
                 fmt: str = "parquet", streaming: bool = False, schema=None,
                 max_per_trigger: int | None = None) -> DataFrame:
    """Read a topic from its earliest offset, as a table or a stream.

    ``fmt="kafka"``: ``location`` is the bootstrap servers and ``topic`` the
    topic. Otherwise ``location`` is a folder of captured topic files with the
    same columns; a stream replays them file by file (``schema`` required).
    """
    if fmt == "kafka":
        if streaming:
            return kafka_topic_stream(spark, location, topic, max_per_trigger)
        return (spark.read.format("kafka").option("kafka.bootstrap.servers", location)
                .option("subscribe", topic).option("startingOffsets", "earliest").load())
    if streaming:
        if schema is None:
            schema = spark.read.format(fmt).load(location).schema
        reader = spark.readStream.format(fmt).schema(schema)
        if max_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_per_trigger)
        return reader.load(location)
    return spark.read.format(fmt).load(location)
