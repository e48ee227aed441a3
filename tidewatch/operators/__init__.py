"""DataFrame operators: ordered scans, percentiles, windows, state, latency, throughput,
telemetry, delivery audits, auction queries and pipeline composition."""
