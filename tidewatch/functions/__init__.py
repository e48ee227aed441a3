"""Column functions: rekey map and its powers, lane-local keys, topic codecs, hash draws."""
