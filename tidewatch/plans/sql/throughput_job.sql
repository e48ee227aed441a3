-- Per poll: partition rates of end-offset growth and their total, both topics.
{{throughput}}
