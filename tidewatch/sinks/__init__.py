"""Outputs: exactly-once, at-least-once and discard sinks, and run-partitioned reports."""
