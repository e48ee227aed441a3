"""Inputs: benchmark tables, topic sources (files or Kafka), the sequence generator and
saved result folders."""
