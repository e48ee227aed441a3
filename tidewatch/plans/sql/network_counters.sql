-- Cumulative bytes received and sent on eth0 per snapshot line.
{{network_counters}}
