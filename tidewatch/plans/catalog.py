"""Name -> plan function for every report and pipeline the library provides."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidewatch.plans import auctions, latency, pipelines, runs, streams, summaries, telemetry, throughput

Plan = Callable[[SparkSession, str], DataFrame]

_MODULES = (pipelines, latency, throughput, telemetry, runs, streams, summaries, auctions)

#: Plans exposed by name; each takes (spark, folder of table files).
PLAN_NAMES = (
    "keyed_map_job", "forward_map_job", "keyed_window_job", "global_window_job",
    "latest_reduce_exact", "watermark_trace", "late_row_drops", "key_state_summary",
    "replay_stable_columns", "key_skew_report", "malformed_input_report", "slot_state_summary",
    "append_latency_job", "visible_latency_job", "sampled_latency_table", "stride_latency_table",
    "steady_state_latency", "latency_summary", "approx_latency_percentiles",
    "approx_delivered_ids", "latency_around_kill", "batch_commit_delay", "output_reordering",
    "duplicates_after_kill", "output_downtime",
    "throughput_job", "mean_active_throughput", "steady_state_mean", "offered_vs_target",
    "sustainable_throughput", "topic_tick_throughput", "topic_lag", "recovery_time_job",
    "recovery_by_parameter", "source_rate", "metric_latency_summary", "throughput_around_kill",
    "network_counters", "counter_rates", "committed_offsets", "input_commit_rate",
    "standby_transfer_bytes", "task_placement", "kill_target_check", "standby_workers",
    "failed_tasks", "job_health", "active_outputs", "failure_timeline",
    "delivery_audit_job", "committed_delivery_audit", "run_config_validation", "run_summary",
    "auction_stream_ingest", "local_item_suggestion", "category_average_price", "hot_items",
    "new_user_activity", "streaming_output_dedup", "committed_output_stream",
    "streaming_latency_ticks", "topic_transit_latency", "output_content_audit",
    "source_generator_check", "recovery_curve", "delivery_backlog",
    "topic_window_job", "stage_state_versions", "winning_bids", "graph_only_job",
)


def plan(name: str) -> Plan:
    for module in _MODULES:
        fn = getattr(module, name, None)
        if fn is not None and name in PLAN_NAMES:
            return fn
    raise KeyError(f"unknown plan {name!r}")


def plans() -> dict[str, Plan]:
    return {name: plan(name) for name in PLAN_NAMES}
