"""Structured Streaming forms of the jobs and the stream readers of the output topic."""
