-- Truncated mean of the strictly positive total rates per run and topic.
{{mean_active_throughput}}
