"""Structured Streaming jobs: continuous CSV ingest and running counters.

Every job keeps its progress (source files seen, aggregation state) in a
checkpoint folder and writes each micro-batch through a committed table, so
it can be stopped and restarted at any point without losing or repeating
rows.
"""
