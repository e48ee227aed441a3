"""Reports computed by streaming queries over a replay of the captured topics.

Each function starts its query on the table file (read as a stream from the
start), runs it until the available input is processed, completes the
bounded replay and returns what the query's sink holds. Work folders are new
for every call and live under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.session import new_work_dir
from tidewatch.sources import tables as tb
from tidewatch.sources.topics import table_stream
from tidewatch.streaming import auctions as sau
from tidewatch.streaming import map_job
from tidewatch.streaming import topic_jobs as tj
from tidewatch.streaming import topic_windows as tw
from tidewatch.streaming.graph_job import read_graph_job, start_graph_job
from tidewatch.streaming.runner import run_to_end
from tidewatch.streaming.state_versions import read_state_versions, start_state_versions
from tidewatch.streaming.winning_bids import read_winning_bids, start_winning_bids


def streaming_output_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The at-least-once output topic read as a stream, each record once."""
    work = new_work_dir(spark, "output-dedup")
    run_to_end(tj.start_dedup(table_stream(spark, folder, "output_log"), work))
    return tj.read_dedup(spark, work)


def committed_output_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the transactional output topic streamed once their batch commits."""
    work = new_work_dir(spark, "committed-output")
    q = tj.start_committed_reader(table_stream(spark, folder, "output_log"),
                                  table_stream(spark, folder, "batch_commits"), work)
    run_to_end(q)
    return spark.read.parquet(f"{work}/rows").select(
        "run_id", "partition", "offset", "batch_id", "commit_ts", "value_text")


def streaming_latency_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, mean and maximum latency per run and one-second tick, over a stream."""
    work = new_work_dir(spark, "latency-ticks")
    run_to_end(tj.start_latency_ticks(table_stream(spark, folder, "output_log"), work))
    return tj.read_latency_ticks(spark, work)


def auction_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The auction event stream split into person, auction and bid tables and
    a quarantine; returns the catalogue of every distinct event."""
    work = new_work_dir(spark, "auction-ingest")
    run_to_end(sau.start_ingest(table_stream(spark, folder, "auction_events"), work))
    return sau.read_catalogue(spark, work)


def start_window_job(topic: DataFrame, params: DataFrame, windows: DataFrame, work: str) -> list:
    """Start all parts of the window job over an input topic: the windows, the state of the
    depth - 1 maps before them (keys in shuffle mode, slots in forward mode) and the quarantine."""
    maps = params.where(F.col("depth") > 1).withColumn("depth", F.col("depth") - 1)
    return [tw.start_topic_windows(topic, windows, work),
            map_job.start_state_query(topic, maps.where("shuffle"), f"{work}/keys"),
            map_job.start_state_query(topic, maps.where("not shuffle"), f"{work}/slots", forward=True),
            map_job.start_quarantine_query(topic, work)]


def topic_window_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole window job from input topic to output topic, for every run in its own time notion."""
    work = new_work_dir(spark, "topic-windows")
    params = tb.run_params(spark, folder)
    windows = tw.topic_window_params(params, tb.read_table(spark, folder, "input_log"))
    for query in start_window_job(table_stream(spark, folder, "input_log"), params, windows, work):
        run_to_end(query)
    tw.close_topic(spark, windows, work)
    return tw.read_topic_windows(spark, work)


def stage_state_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The key and state version that every record meets at each stateful stage of its run."""
    work = new_work_dir(spark, "state-versions")
    run_to_end(start_state_versions(table_stream(spark, folder, "messages"), tb.run_params(spark, folder), work))
    return read_state_versions(spark, work)


def winning_bids(spark: SparkSession, folder: str) -> DataFrame:
    """The winning bid of every auction that has closed by the last event."""
    work = new_work_dir(spark, "winning-bids")
    run_to_end(start_winning_bids(table_stream(spark, folder, "auction_events"), work))
    last = tb.read_table(spark, folder, "auction_events").agg(F.max("event_time")).first()[0]
    return read_winning_bids(spark, work, until=last)


def graph_only_job(spark: SparkSession, folder: str) -> DataFrame:
    """The in-graph job over every trial of the synthetic source: what reached the sink, and the state left behind."""
    work = new_work_dir(spark, "graph-job")
    trials = tb.read_table(spark, folder, "generator_trials")
    run_to_end(start_graph_job(table_stream(spark, folder, "generator_log"), trials, work))
    return read_graph_job(spark, trials, work)
