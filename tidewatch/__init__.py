"""tidewatch: keyed stateful stream pipelines and recovery analytics on Spark.

Two halves:

* pipelines — the keyed/forward map job and the sliding-window "latest record"
  job of a stream-recovery benchmark, as DataFrame transforms that run over a
  bounded replay (batch) or a live stream (Structured Streaming);
* analytics — Spark jobs that turn topic logs and run telemetry into latency,
  throughput, recovery-time, delivery and cluster-health reports, grouped by
  ``run_id`` so one job analyses many runs.

Every public query function takes ``(spark, folder)`` where ``folder`` holds
one Parquet file per table (``runs.parquet``, ``messages.parquet`` ...).
"""

__version__ = "0.1.0"
