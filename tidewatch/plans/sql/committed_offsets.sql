-- Offset commits of each run's last benchmark consumer group.
{{committed_offsets}}
